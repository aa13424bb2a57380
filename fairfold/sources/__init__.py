"""Data sources and sinks: input tables, raw files, scratch storage and results."""
