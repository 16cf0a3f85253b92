"""Run a streaming query to the end of its available input, with a checkpoint.

``trigger(availableNow=True)`` takes everything present when the query starts,
in as many micro-batches as the source's limits allow, and then stops.  The
checkpoint records the source offsets and operator state, so starting the same
query again with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available_now(df: DataFrame, checkpoint: str, path: str | None = None,
                      fmt: str = "parquet", mode: str = "append",
                      foreach_batch: Callable[[DataFrame, int], None] | None = None,
                      timeout_s: float | None = None) -> StreamingQuery:
    """Start ``df`` on a file sink at ``path`` or on ``foreach_batch``; wait until it ends."""
    if not df.isStreaming:
        raise ValueError("expected a streaming DataFrame")
    writer = (df.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(mode).trigger(availableNow=True))
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path)
    query = writer.start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError("streaming query did not finish in time")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
