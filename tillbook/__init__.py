"""Tillbook: PySpark jobs for a multi-currency account ledger, exchange rates and interest."""

__version__ = "0.1.0"
