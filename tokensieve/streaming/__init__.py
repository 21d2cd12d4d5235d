"""Structured Streaming jobs.

Each job watches a folder of feed files and incrementally updates tables in ``output``. Results are independent of
micro-batch boundaries, and a job restarted with the same ``output`` resumes where it stopped.
"""
