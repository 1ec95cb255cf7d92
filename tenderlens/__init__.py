"""Risk analytics for public procurement on Apache Spark."""

__version__ = "0.1.0"
