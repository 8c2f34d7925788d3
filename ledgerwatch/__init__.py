"""A bank card data warehouse on Spark: daily loads, versioned history tables and fraud reports."""

__version__ = "0.1.0"
