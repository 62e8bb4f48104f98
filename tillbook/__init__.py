"""Consolidate regional branch sales feeds into audited USD tables with Spark."""

__version__ = "0.1.0"
