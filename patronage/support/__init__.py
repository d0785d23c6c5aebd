"""Spark utilities with no business logic: shared storage, size-aware joins and small tables."""
