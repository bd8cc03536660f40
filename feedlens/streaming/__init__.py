"""Streaming jobs that update results incrementally as files land.

Each ``update_*`` function takes a landing folder and an output folder. It processes the files added
since its last run and exits, so it can be scheduled as often as needed. Each has a companion job
that backfills the result by replaying a stored table in several deliveries.
"""
