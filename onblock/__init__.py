"""PySpark flight punctuality lakehouse: star schema and analytics from monthly arrival reports."""

__version__ = "0.1.0"
