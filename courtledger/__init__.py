"""Spark jobs that turn a basketball results feed into match reports and season analytics."""

__version__ = "0.1.0"
