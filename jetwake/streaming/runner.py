"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jetwake.sources.store import Store


def start(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[Store, DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch`` and commits its writes.

    ``folder`` holds both the store and the checkpoint. With a trigger ``interval``, such as ``"1 minute"``, the query
    runs indefinitely; otherwise it processes the available data and stops.

    Spark replays a batch after a failure. An uncommitted batch has no visible effect, but a committed one may also be
    replayed, so ``process_batch`` must be idempotent. All jobs in this package achieve that by merging on a key.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Scoped to the stream's own session. Without this, even a tiny cached batch keeps all shuffle partitions.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
        )
        store = Store(batch_df.sparkSession, folder)
        process_batch(store, batch_df)
        store.commit()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_progress"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(commit_batch).start()
