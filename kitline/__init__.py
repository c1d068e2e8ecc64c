"""Material planning, demand forecasting and test-floor analytics on Apache Spark."""

__version__ = "0.1.0"
