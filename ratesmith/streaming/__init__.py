"""Structured Streaming jobs that incrementally update tables from streams of claims, periods and quotes.

Each job stores its checkpoint and output table in its own directory and restarts from there with exactly-once
semantics. No job sets a watermark by default, because claims and bookings must be counted however late they arrive.
"""
