"""Structured Streaming jobs that incrementally update tables as listens and requests arrive.

Each job takes a streaming DataFrame and a directory for its tables and checkpoint. When restarted
with the same directory, it resumes from the checkpoint.
"""
