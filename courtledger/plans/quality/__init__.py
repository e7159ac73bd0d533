"""Data quality checks for the feed and the report built from it."""
