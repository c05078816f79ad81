"""Structured Streaming jobs that incrementally update tables as emails arrive.

Each `start_*` function returns a running query that checkpoints to its output folder, so calling it
again resumes from the checkpoint. No job uses a watermark: emails can arrive months late, a bad clock can
produce a timestamp in 2038, and neither may cause a row to be dropped.
"""
