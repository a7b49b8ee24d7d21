"""Raw change records from a message broker, in the columns that Spark's Kafka source gives.

The mapping works on batch and streaming DataFrames alike, so a live source needs no other change:
``from_broker(spark.readStream.format("kafka")...load())`` feeds the same ingest as landed files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.decode import source_raw
from tidemark.operators.monitoring import committed_positions
from tidemark.specs import DEFAULT_INCLUDE


def from_broker(records: DataFrame) -> DataFrame:
    """Broker records (key and value as bytes) as raw change records; text is kept byte for byte."""
    return records.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("message"),
        F.col("timestamp").alias("received_at"),
    )


def resume_group(records: DataFrame, offsets: DataFrame, group: str = "analytics-ingest",
                 include: Iterable[str] = DEFAULT_INCLUDE) -> DataFrame:
    """Raw change records that a consumer group has not read yet, each offset once.

    A partition is read from the group's latest commit on, or from its start without one.
    """
    # One row for each topic partition, so the broadcast is bounded by the broker's configuration.
    start = F.broadcast(committed_positions(offsets, group))
    unread = (
        from_broker(records).join(start, ["topic", "partition"], "left")
        .filter(F.col("offset") >= F.coalesce("current_offset", F.lit(0)))
    )
    return source_raw(unread, include)
