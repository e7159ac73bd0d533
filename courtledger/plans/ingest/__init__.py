"""Ingest raw pages and files into landing-zone JSON and stored tables."""
