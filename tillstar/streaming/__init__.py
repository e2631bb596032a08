"""Structured Streaming jobs over the arriving transaction feed.

The feed arrives as Parquet files in a folder. Every job writes through a
checkpoint so that a stopped job resumes where it left off, with no row lost
or written twice:

* ``foreachBatch`` sinks overwrite one folder per micro-batch id, so a batch
  replayed after a failure replaces its own earlier output;
* stateful jobs keep their state in the checkpoint and bound it with
  event-time timeouts on the arrival time.
"""
