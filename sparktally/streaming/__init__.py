"""The reports kept up to date with Structured Streaming.

Counting state lives in Spark's checkpointed state store, so every input row is
counted exactly once across stops and restarts.  Rows that are only routed (records,
quarantines, late rows, lookup answers) go to Spark's file sink, which is
exactly-once as well.  Aggregated results are published after every micro-batch as
a snapshot folder named by the batch id (see :mod:`sparktally.streaming.snapshots`).
"""
