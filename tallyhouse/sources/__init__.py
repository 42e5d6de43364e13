"""Schemas, readers and writers for the election tables."""
