"""Structured Streaming jobs that incrementally update tables as files and deliveries arrive.

No job uses a watermark, because corrections arrive months late and must still be applied.
"""
