"""Schemas, readers and writers of the lakehouse tables."""
