"""Structured Streaming jobs that incrementally update stored tables.

Each `start_` function takes a stream and an output folder, checkpoints to that folder and
returns the running query. Restarting with the same folder resumes the query. No job uses a watermark:
purchases can arrive months late and must still be counted, so state is retained indefinitely.
"""
