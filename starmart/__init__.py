"""A retail star-schema warehouse on PySpark: loads, audits, maintenance, reports and models."""

__version__ = "0.1.0"
