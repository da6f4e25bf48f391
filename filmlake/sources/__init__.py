"""Data sources and sinks: input tables, uploaded files, the data lake and SQL databases."""
