"""Structured Streaming jobs that incrementally update stored tables from the feed.

The feed can correct a record weeks later, so no job uses a watermark or drops late data. Job state
therefore grows with the feed, and is stored in range-partitioned Parquet tables rather than in
executor memory.
"""
