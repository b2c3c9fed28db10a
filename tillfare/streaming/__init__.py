"""Structured Streaming jobs that incrementally update stored tables as staged rows arrive.

No job uses a watermark: corrections and duplicates may arrive months late and must not be dropped. Final
results are therefore independent of arrival order, micro-batch boundaries and restarts.
"""
