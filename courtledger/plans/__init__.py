"""Batch jobs, grouped by subject area.

Entry points that take ``(spark, archive)`` run a job over an entire archive directory with default
settings, and write any output to a new directory in the shared workspace. Each wraps a function
that takes DataFrames, settings and output directories; use that function to build new pipelines.
"""
