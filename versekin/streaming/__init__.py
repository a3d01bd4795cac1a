"""Structured Streaming jobs.

Each ``start_*`` function runs one job on a streaming DataFrame and stores its tables and checkpoint
in one folder; restarting with that folder resumes from the checkpoint. Each ``stream_*`` query runs
such a job over all available input in a data folder's table, then returns the output table.

No job sets a watermark, because late-arriving rows must be processed regardless of their delay.
"""
