"""Structured Streaming jobs: continuous ingest, change feed and running counters.

Micro-batches are written with ``foreachBatch`` into partitions or slots keyed
by the batch id, so a batch replayed after a failure overwrites its own
output; the streaming checkpoint records which files or rows were consumed.
"""
