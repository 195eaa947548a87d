"""Consolidate sharded databases with PySpark."""
