"""A subscription and payments warehouse on Spark."""

__version__ = "0.1.0"
