"""Feature engineering and default-risk scoring on related tables, built on PySpark."""

__version__ = "0.1.0"
