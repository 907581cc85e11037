"""Structured Streaming jobs over arrival files landing in a folder.

* :mod:`~urbanpulse.streaming.per_batch`: batch analyses per micro-batch
  (``foreachBatch``), no state between batches;
* :mod:`~urbanpulse.streaming.triggered`: stateful counts per trigger with a
  zero-delay watermark on trigger time, appended to a delimited sink;
* :mod:`~urbanpulse.streaming.ingest`: line-level validation and typing of
  raw files as they land, restartable from its checkpoint;
* :mod:`~urbanpulse.streaming.runner` and :mod:`~urbanpulse.streaming.suite`:
  starting, resuming and stopping them.
"""
