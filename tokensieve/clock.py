"""Durations in seconds and default reference timestamps in epoch seconds.

Jobs take ``now`` as an argument and never read the wall clock, so every run is reproducible.
"""

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Default ``now`` for store-only jobs: the store export timestamp, 2025-03-03 20:00 UTC.
EXPORT_TIME = 1_741_032_000

# Default ``now`` for jobs that ingest a feed: the end of the post-export backlog.
BACKLOG_END = EXPORT_TIME + 5 * HOUR
