"""Structured Streaming versions of the feed jobs.

The listing feed is read as a stream of files in arrival order.  Per-listing
state lives in Spark's state store: streaming ``max_by`` aggregation and
``dropDuplicates`` where the JVM operators suffice, and ``applyInPandasWithState``
where an old version must be taken back when a newer one arrives.  A restart
from the checkpoint resumes where it stopped; every micro-batch writes its
result into its own ``batch_id=<n>`` folder with overwrite, so replaying a batch
after a stop replaces its earlier attempt instead of adding rows twice.
"""
