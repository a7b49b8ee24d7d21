"""Parquet table store with idempotent batch writes and generation switching.

Layout under one root folder (a shared folder in a cluster):

* ``<table>/batch_id=N/[yyyymm=M/]part-*.parquet`` - every target written by ingest batch N.
  Batches are written with dynamic partition overwrite, so a retried batch replaces exactly its
  own output and never doubles it.
* ``_commits/batch_id=N/`` - written after every target of batch N. Readers join against the
  commit table, so a half-written batch is invisible.
* ``_replaced/<table>/batch_id=N/`` - keys of rows that batch N stored anew. Readers leave out what
  earlier batches hold under these keys.
* ``<table>/generation=G/`` - rewritten tables (compaction); readers use the newest complete
  generation and the previous one stays readable while the next is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix`` (via the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None when the folder is missing or holds no data file yet."""
    if not _exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def with_month(df: DataFrame, column: str) -> DataFrame:
    """Add ``yyyymm`` (year * 100 + month, UTC) of a timestamp column."""
    return df.withColumn("yyyymm", (F.year(column) * 100 + F.month(column)).cast("int"))


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---- batch-scoped targets ----------------------------------------------------------------

    def write_batch(self, df: DataFrame, name: str, batch_id: int, month_of: str | None = None,
                    sort_by: Sequence[str] = (), split_by: Sequence[str] = ()) -> None:
        """Write one batch of a target; a rewrite of the same batch replaces it.

        Each month (of the column ``month_of``) and each value of ``split_by`` has its own folder.
        """
        out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        folders = list(split_by)
        if month_of:
            out = with_month(out, month_of)
            folders.append("yyyymm")
        # Rows of one folder are brought together, in more tasks the more there are, so the number of
        # files follows the size of the data. Within a file rows are sorted by key, so row-group
        # statistics can skip by key.
        if folders:
            out = out.hint("rebalance", *[F.col(c) for c in folders])
        if sort_by or folders:
            out = out.sortWithinPartitions(*folders, *sort_by)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", *folders)
            .parquet(self.path(name))
        )

    def commit(self, batch_id: int) -> None:
        marker = self.spark.range(1).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), F.current_timestamp().alias("committed_at"))
        marker.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self.path("_commits"))

    def committed(self) -> DataFrame:
        if not _exists(self.spark, self.path("_commits")):
            return self.spark.createDataFrame([], "batch_id bigint")
        return self.spark.read.parquet(self.path("_commits")).select("batch_id").distinct()

    def next_batch_id(self) -> int:
        ids = [int(n.split("=")[1]) for n in _fs_children(self.spark, self.path("_commits"), "batch_id=")]
        return max(ids) + 1 if ids else 0

    def _scan(self, name: str) -> DataFrame | None:
        """The table's files, or None while it has none (a batch with no rows writes no file)."""
        if not _exists(self.spark, self.path(name)):
            return None
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as err:
            if "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def replace_earlier(self, keys: DataFrame, name: str, batch_id: int) -> None:
        """Once ``batch_id`` is committed, rows of earlier batches of a target with one of ``keys`` are gone."""
        self.write_batch(keys.distinct(), f"_replaced/{name}", batch_id)

    def replaced(self, name: str, apart_from: int | None = None) -> DataFrame | None:
        """Keys that committed batches replaced in a target, with the ``batch_id`` that did."""
        return self.read(f"_replaced/{name}", apart_from, with_replaced=True)

    def read(self, name: str, apart_from: int | None = None, with_replaced: bool = False) -> DataFrame | None:
        """Rows of committed batches of a target (with its batch and partition columns).

        Nothing that the batch ``apart_from`` did shows. ``with_replaced`` keeps replaced rows.
        """
        df = self._scan(name)
        if df is None:
            return None
        committed = self.committed()
        if apart_from is not None:
            committed = committed.filter(F.col("batch_id") != apart_from)
        df = df.join(F.broadcast(committed), "batch_id", "left_semi")
        gone = None if with_replaced else self.replaced(name, apart_from)
        if gone is None:
            return df
        same = [F.col(k).eqNullSafe(F.col(f"`gone {k}`")) for k in gone.columns if k != "batch_id"]
        gone = gone.select(*[F.col(k).alias(f"gone {k}") for k in gone.columns])
        return df.join(gone, [*same, F.col("batch_id") < F.col("`gone batch_id`")], "left_anti")

    def one_batch(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """What one batch wrote of a target, committed or not."""
        path = f"{self.path(name)}/batch_id={batch_id}"
        if not _exists(self.spark, path):  # a batch with no rows writes no folder
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def files(self, name: str) -> DataFrame:
        """Per stored row, the data file holding it and the file's size (committed batches only)."""
        df = self._scan(name)
        if df is None:
            return self.spark.createDataFrame([], "file_path string, file_size bigint")
        df = df.select("batch_id", F.col("_metadata.file_path").alias("file_path"),
                       F.col("_metadata.file_size").alias("file_size"))
        return df.join(F.broadcast(self.committed()), "batch_id", "left_semi").drop("batch_id")

    def read_data(self, name: str) -> DataFrame | None:
        df = self.read(name)
        if df is None:
            return None
        return df.drop("batch_id", "yyyymm")

    # ---- generations -------------------------------------------------------------------------

    def write_generation(self, df: DataFrame, name: str) -> str:
        """Write a new generation of a rewritten table; readers switch once it is complete."""
        gens = [int(n.split("=")[1]) for n in _fs_children(self.spark, self.path(name), "generation=")]
        path = f"{self.path(name)}/generation={max(gens) + 1 if gens else 0}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def current_generation(self, name: str) -> DataFrame | None:
        gens = sorted(
            (int(n.split("=")[1]) for n in _fs_children(self.spark, self.path(name), "generation=")), reverse=True
        )
        for g in gens:
            path = f"{self.path(name)}/generation={g}"
            if _exists(self.spark, f"{path}/_SUCCESS"):
                try:
                    return self.spark.read.parquet(path)
                except AnalysisException as err:
                    if "UNABLE_TO_INFER_SCHEMA" in str(err):
                        return None
                    raise
        return None


def without_known(rows: DataFrame, known: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key ``known`` lacks; nulls equal each other, so a change without a version counts once."""
    known = known.select(*[F.col(k).alias(f"known {k}") for k in key])
    same = [F.col(k).eqNullSafe(F.col(f"`known {k}`")) for k in key]
    return rows.join(known, same, "left_anti")


def append_new(spark: SparkSession, df: DataFrame, path: str, key: Sequence[str], month_of: str,
               sort_by: Sequence[str] = ()) -> None:
    """Append rows whose key is not stored yet to a month-partitioned table (idempotent append).

    Only the months the new rows fall in are read back for the check, so the anti-join is pruned
    to those partitions.
    """
    rows = with_month(df, month_of)
    existing = read_parquet(spark, path)
    if existing is not None:
        months = [r.yyyymm for r in rows.select("yyyymm").distinct().collect()]
        touched = F.col("yyyymm").isin([m for m in months if m is not None])
        stored = existing.filter(touched | F.col("yyyymm").isNull() if None in months else touched)
        rows = without_known(rows, stored, key)
    rows.sortWithinPartitions("yyyymm", *sort_by).write.mode("append").partitionBy("yyyymm").parquet(path)


def scan_months(spark: SparkSession, path: str, months: Sequence[int] | None = None, schema=None) -> DataFrame:
    """Read a month-partitioned table; a month list becomes a partition filter (pruned scan).

    ``schema`` (with ``yyyymm``) answers for a table that has no data file yet.
    """
    df = read_parquet(spark, path)
    if df is None:
        if schema is None:
            raise FileNotFoundError(path)
        df = spark.createDataFrame([], schema)
    if months is not None:
        df = df.filter(F.col("yyyymm").isin([int(m) for m in months]))
    return df
