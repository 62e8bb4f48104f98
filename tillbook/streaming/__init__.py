"""Structured Streaming implementations of the jobs.

No query sets a watermark, because corrections arrive weeks late and must never be dropped.
"""
