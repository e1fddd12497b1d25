"""Spark column functions: geometry over WKB and grid cell ids."""
