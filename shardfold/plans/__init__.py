"""Whole-database merges: per-table merge rules and strategies for deploying the result."""
