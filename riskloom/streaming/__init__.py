"""Structured Streaming jobs.

Results are independent of micro-batch boundaries, restarts and arrival order. Dropping rows behind
a watermark is therefore opt-in: by default, events that arrive days late are still processed.
"""
