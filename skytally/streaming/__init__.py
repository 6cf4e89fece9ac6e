"""Structured Streaming jobs.

Each function starts a query and returns it. By default the query processes all available data and
stops; with ``poll_seconds`` it keeps running. The checkpoint is stored in the output folder, so a
restarted query resumes where it left off. Results don't depend on arrival order, batch sizes or
restarts.

None of the jobs uses a watermark, because reports can arrive months late and must not be dropped.
"""
