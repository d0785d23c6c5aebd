"""Readers and writers for named tables, CSV files, mutable tables and file streams."""
