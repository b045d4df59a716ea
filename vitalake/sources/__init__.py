"""Data sources and sinks: extract directories, databases, file exports and the warehouse."""
