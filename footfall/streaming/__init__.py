"""Structured Streaming versions of the activity jobs.

Each job reads the log as a file stream from a landing folder, keeps its
progress and state in a checkpoint folder, and runs with an
``availableNow`` trigger: it processes everything that has landed, in as
many micro-batches as the source limits allow, and stops.  Restarting with
the same checkpoint resumes after the last committed batch.
"""

from footfall.streaming.changes import stream_activity_after_change

__all__ = [
    "stream_activity_after_change",
]
