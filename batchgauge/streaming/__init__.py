"""Structured Streaming jobs that update tables incrementally as data arrives.

Plant data can arrive days late and must still be included, which rules out watermarks; without them Spark's state store
would grow without bound. These jobs keep their state in tables partitioned by date and micro-batch instead. Each
micro-batch appends the rows that it changes, and rows are merged on read with idempotent, order-independent operations.
As a result, output does not depend on micro-batch boundaries, replaying a micro-batch after a restart has no effect,
and I/O per micro-batch does not grow with the history.
"""
