"""Table readers, loaders and sinks."""
