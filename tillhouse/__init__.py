"""A retail sales lakehouse on PySpark: from CSV exports to a tested star schema and its reports."""

__version__ = "0.1.0"
