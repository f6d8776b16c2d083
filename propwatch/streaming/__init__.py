"""Incremental versions of the daily jobs on Structured Streaming.

Each stream reads landed rows with a file source and hands every micro-batch to a
``foreachBatch`` sink that merges it into a partitioned state table: only the
partitions the batch touches are re-read, merged (latest row per key wins) and
rewritten.  Merges are idempotent, so a batch replayed after a restart from the
streaming checkpoint gives the same tables: nothing is dropped or repeated.
"""
