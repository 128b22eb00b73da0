"""Starting a streaming query over everything available and waiting for it."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


# Session setting: a processing-time trigger interval (for example "3 seconds")
# makes stream jobs keep running instead of processing what is available now.
PROCESSING_TIME_CONF = "retailflow.streaming.processingTime"


def run_available(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", name: str | None = None,
                  continuous: bool | None = None, trigger_interval: str | None = None
                  ) -> StreamingQuery:
    """Run ``df`` into ``sink`` with checkpoints in ``checkpoint``.

    By default processes all input available now (in as many micro-batches
    as the source limits ask for) and returns when done.  With
    ``continuous`` (or the session setting ``retailflow.streaming.processingTime``)
    the query keeps running on a processing-time trigger: it is returned
    once what is available now has been processed, and goes on with files
    that arrive later.  Stop it with ``query.stop()`` or through
    ``spark.streams``; read the sink again for its newer state.
    """
    configured = df.sparkSession.conf.get(PROCESSING_TIME_CONF, None)
    if continuous is None:
        continuous = configured is not None
    writer = (df.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if continuous:
        query = writer.trigger(processingTime=trigger_interval or configured or "3 seconds").start()
        query.processAllAvailable()
        return query
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
