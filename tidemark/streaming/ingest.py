"""Structured Streaming ingest of the change feed.

Raw change records are read as a file stream with a declared schema. Each micro-batch runs
:func:`tidemark.plans.ingest.ingest_batch`: it is decoded once and fanned out to every decoded
table, the history, the three rollup partials and the dead-letter table, all written under the
micro-batch id and committed last. The stream's checkpoint stores the source position; the store
makes every batch idempotent, so a batch replayed after a failure replaces its own output.

No watermark is set: a late change is never dropped. Repeats are removed against the change keys
already stored (an anti-join), which works however late the repeat arrives.

Optional followers run after each committed batch, inside the same ``foreachBatch``:
:class:`LatestStateFollower` keeps a compacted current-order table and :class:`BurstAlertFollower`
keeps the card-testing alert table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.ingest import ingest_batch
from tidemark.plans.store import Store
from tidemark.sources import stream_table
from tidemark.specs import DEFAULT_INCLUDE

Follower = Callable[[SparkSession, Store, int], None]


def start_ingest(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    followers: Sequence[Follower] = (),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    include=DEFAULT_INCLUDE,
) -> StreamingQuery:
    """Start the ingest stream over the raw record files at ``source``."""
    stream = stream_table(spark, source, "cdc_messages", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ingest_batch(session, batch, store, batch_id, include)
        for follow in followers:
            follow(session, store, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(spark: SparkSession, source: str, store: Store, checkpoint: str, **kw) -> Store:
    """Process everything available at ``source`` and stop (resumable from ``checkpoint``)."""
    query = start_ingest(spark, source, store, checkpoint, available_now=True, **kw)
    query.awaitTermination()
    return store
