"""Build a validated star schema from monthly taxi trip files with Spark."""

__version__ = "0.1.0"
