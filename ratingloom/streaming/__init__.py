"""Structured Streaming jobs that incrementally update stored tables.

Reading log rows can arrive months late and none may be dropped, so a watermark cannot be used to evict state.
State is kept in tables instead, and a micro-batch's cost depends on the data it touches. Each batch writes partial
aggregates, which the table combines. Events are partitioned by week, and a batch reads only the weeks it needs.
"""
