"""Structured Streaming jobs over incoming export files and the live position feed.

Flights and reports can arrive days late and must still be counted, which rules out watermarks. To avoid unbounded
state on the executors, the jobs store their state in tables partitioned by day or hour, and each micro-batch reads and
rewrites only the affected partitions.
"""
