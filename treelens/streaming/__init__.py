"""Structured Streaming jobs.

Each job takes an `output` folder, stores its checkpoint there and returns the running query. By default it
processes all available data and stops; given a trigger `interval` such as "1 minute", it keeps running.
When restarted with the same folder, it resumes from the checkpoint.
"""
