"""Structured Streaming jobs.

Changes can arrive days late and must not be dropped, so watermarks cannot be used to evict state. The
jobs instead keep their state in tables on shared storage and apply each micro-batch with
order-independent merges.
"""
