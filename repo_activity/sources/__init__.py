"""Declared schemas, table scans and the partitioned event table."""
