"""Structured Streaming jobs.

Each module has a `start_...` function that keeps tables under a root folder up to date, and a job that
runs it over all available input in a data folder. A stream restarted on the same root resumes from its
checkpoint. Results do not depend on restarts or on how the input is split into micro-batches.
"""
