"""Regression forests for job quantities, job lead times and test durations."""
