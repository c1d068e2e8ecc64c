"""Data sources and sinks for reading tables and publishing results."""
