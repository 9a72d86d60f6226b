"""Plans of whole runs: what an extract must fetch, and how a full build
replaces every layer."""
