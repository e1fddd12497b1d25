"""Readers and writers for layers, tables and files."""
