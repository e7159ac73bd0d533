"""Schemas, readers and writers for the archive, JSON files, CSV reports and stored tables."""
