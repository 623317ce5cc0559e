"""Structured Streaming jobs: landing-file ingest, current order state, daily revenue.

Each job reads new input files as a stream, processes every micro-batch
with `foreachBatch`, and writes its result so that replaying a batch after
a restart neither loses nor duplicates rows: the file source's checkpoint
records which files were taken; the landing ingest overwrites one folder
per micro-batch id, and the order-state and revenue jobs merge each batch
into month-partitioned tables (an idempotent merge, tagged with the batch
id so a committed batch is skipped on replay).
"""
