"""Sync, repair and analyse a ledger of numbered resource offers with Apache Spark."""

__version__ = "0.1.0"
