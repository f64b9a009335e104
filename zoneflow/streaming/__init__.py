"""Structured Streaming versions of the load and of the feed monitors.

Staged files are read as a file stream in arrival order, one file per
micro-batch by default.  Writes go through ``foreachBatch`` into a folder per
batch id, overwritten when Spark replays a batch after a restart, so each
file is applied exactly once.
"""
