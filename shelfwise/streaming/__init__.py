"""Incremental versions of the jobs on Structured Streaming.

Landed extract files arrive as a file stream.  A file replaces every earlier
file of its country and period, so each stream keeps, per country and
period, only the current file's contribution in a table partitioned by
country and period; a newer file overwrites exactly its partition, which
retracts the older file's contribution.  Every query keeps a checkpoint, and
each micro-batch's writes are partition overwrites, so replaying a batch
after a restart changes nothing.
"""
