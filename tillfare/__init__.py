"""Retail, mobility and supply-chain analytics on Spark: from raw CSV to clean tables, dashboards and plans."""

__version__ = "0.1.0"
