"""Structured Streaming versions of the incremental jobs.

Each job reads its input with ``readStream``, keeps its own checkpoint (so a
restart resumes without losing or repeating input), and writes through
``foreachBatch`` with writes that are idempotent per micro-batch: a batch that
is replayed after a failure overwrites exactly what its first attempt wrote.
"""
