"""Tidebook: a Spark data warehouse for a network of wealth-management offices."""

__version__ = "0.1.0"
