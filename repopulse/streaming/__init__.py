"""Structured Streaming jobs over the topics and tables.

Each ``start_*`` function starts a query from a source to a sink with a
checkpoint folder and returns the running ``StreamingQuery``; the caller picks
the trigger.  Progress lives in the checkpoint, so a stopped or failed query
restarted on the same checkpoint resumes where it left off.
"""
