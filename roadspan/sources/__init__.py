"""Data sources and sinks: input tables, message topics, stored tables and CSV files."""
