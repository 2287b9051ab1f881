"""Data sources and sinks: topics, tables, CSV exports and scratch storage."""
