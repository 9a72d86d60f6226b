"""DataFrame -> DataFrame operators of the layers, marts and checks."""
