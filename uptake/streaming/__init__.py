"""Structured Streaming versions of the live adoption views.

Every stream reads the raw event feed with its fixed schema, validates it
as the batch loader does, and writes through ``foreachBatch`` into tables
whose files are keyed by the micro-batch id.  A restarted query replays an
unfinished micro-batch into the same folder, replacing what it wrote
before, and the checkpoint keeps the source offsets and operator state, so
rows are neither lost nor counted twice.
"""
