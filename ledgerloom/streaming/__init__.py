"""Structured Streaming jobs over the bank's live feed and the landing directory.

Results must not depend on arrival order, and messages can be days late, so no job uses a watermark,
which would drop late rows. Without one, Spark's state store could never evict a message.
Per-message state is therefore kept in partitioned tables, and each micro-batch reads only the
partitions that its messages fall in. See :mod:`.runner`.

Writes are append-only and limited to each micro-batch's own changes: new row versions or aggregate
deltas. Each job's ``read`` function returns the current state of its table.
"""
