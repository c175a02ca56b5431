"""Structured Streaming jobs that update tables incrementally as data arrives.

Spark's checkpoint tracks source offsets, and every write is keyed by its batch ID, so a job can
stop at any point and resume without losing or duplicating rows. Old and late-arriving rows are
never dropped.
"""
