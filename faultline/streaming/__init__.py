"""Streaming jobs that update tables incrementally as logs arrive.

Logs can arrive days late, so no job uses a watermark to drop rows. Without a watermark, Spark's state store could
never evict state, so the jobs keep their state in partitioned warehouse tables instead. Each micro-batch appends only
deltas, which :meth:`faultline.sources.warehouse.Warehouse.read` merges on read and which are compacted
periodically. Batch boundaries, arrival order and restarts never affect the final result.

Each job returns a ``DataStreamWriter`` with its checkpoint set: choose a trigger and ``start()`` it, or pass
it to :func:`faultline.streaming.batches.run_available_now`.
"""
