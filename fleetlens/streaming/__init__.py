"""Structured Streaming jobs: continuous forms of the batch reports.

Every job reads a folder of Parquet exports as a stream, sets a watermark on
event time, and writes through ``foreachBatch`` into one folder per batch id.
A replayed batch overwrites its own folder, so a restart from the checkpoint
neither loses nor repeats output; readers resolve the newest version of each
key, which is how windows still open when the input ends are included.
"""
