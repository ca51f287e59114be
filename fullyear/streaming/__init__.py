"""Structured Streaming jobs that incrementally update stored tables.

Supplemental data can arrive months late and must still be included, so no stream uses a watermark.
Results are independent of input order and batching. State is kept at panel-row granularity or
coarser, never per sales line.
"""
