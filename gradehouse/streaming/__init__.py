"""Structured Streaming jobs that update tables incrementally as new data arrives.

Every job takes a ``checkpoint`` directory and resumes from it. Without an ``interval``, a job
processes the available data and stops, which suits scheduled runs. With a trigger interval such as
``"5 minutes"``, it keeps running. No job uses a watermark, because a transcript may arrive years
late and must still be processed.
"""
