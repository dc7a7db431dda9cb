"""Drift monitoring and automatic retraining for large sensor tables and streams, on PySpark."""

__version__ = "0.1.0"
