"""Declared schemas of the raw inputs and readers that never infer them.

The raw inputs are what a Spark job receives from a shop's change-data-capture setup: the change
topics themselves (``cdc_messages``), exports of two source tables taken at the snapshot, the
consumer-offset commit log, the connector's dead-letter topic and a merchant product feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CDC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CUSTOMER_ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("stock_qty", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

DEAD_LETTERS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("message", T.StringType()),
])

CATALOG_FEED = T.StructType([
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("stock_qty", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "cdc_messages": CDC_MESSAGES,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "product_catalog": PRODUCT_CATALOG,
    "consumer_offsets": CONSUMER_OFFSETS,
    "dead_letters": DEAD_LETTERS,
    "catalog_feed": CATALOG_FEED,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one raw input with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of Parquet files with the declared schema of ``name``.

    ``path`` is a folder that files land in, or a single Parquet file (or folder-style table such
    as ``<dir>/cdc_messages.parquet``) to replay as a stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A single table: the file source anchors partition discovery at a non-glob path, which
        # must be a folder, so the table is named through a one-name glob instead.
        folder, _, leaf = path.rpartition("/")
        path = f"{folder}/{{{leaf}}}"
    return reader.parquet(path)
