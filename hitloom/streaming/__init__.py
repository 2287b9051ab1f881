"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame, an output and a ``StreamConfig``, and returns
a running ``StreamJob``. A job restarted with the same checkpoint resumes where it stopped.
"""
