"""Structured Streaming jobs that incrementally update tables as files arrive.

Trips can arrive months late or have outlier timestamps, so no job here sets a watermark. The target
table holds the state: each micro-batch is aggregated to counts and merged into affected partitions.
"""
