"""Structured Streaming jobs over arriving prediction rows and score files.

Every job keeps its progress in a checkpoint folder and writes its output with
``foreachBatch`` into an append-only changelog: each micro-batch adds its
output under ``batch_id=<n>``.  Spark replays an unfinished micro-batch after
a restart with the same input and the same state, so a replay writes rows
identical to the first attempt's; readers resolve the changelog to the newest
batch per key, which makes the result exactly-once without deleting anything.
"""

#: Spark skips landed files that are older than this against the newest one.
#: Backfills and copies keep old timestamps, so nothing may ever be too old.
MAX_FILE_AGE = "36500d"
