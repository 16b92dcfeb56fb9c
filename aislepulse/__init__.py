"""Clickstream analytics for web shops on PySpark."""

__version__ = "0.1.0"
