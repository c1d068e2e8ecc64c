"""Test-floor data: ingestion, durations, yield and load."""
