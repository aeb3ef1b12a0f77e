"""Structured Streaming jobs for inputs that keep arriving.

Every job reads a folder as a file stream, keeps its progress in a
checkpoint folder, and writes with exactly-once guarantees: appends go to a
parquet file sink (its commit log hides partial files), and upserts go to an
append-only change table whose micro-batches are committed by an atomic
folder rename and resolved to the latest row per key on read.  Runs use the
``availableNow`` trigger, so a run processes everything that has arrived and
stops; the next run resumes from the checkpoint.
"""
