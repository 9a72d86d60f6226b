"""Sources and sinks: the given tables, landed CSV pages, the paged remote
service and the versioned table store."""
