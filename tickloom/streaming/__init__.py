"""Structured Streaming jobs.

All streams run incrementally rather than continuously: each run processes the records added since
its checkpoint and then stops. Schedule runs as often as results are needed.
"""
