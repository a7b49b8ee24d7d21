"""From raw documents to shuffled training shards, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written as Parquet and read
again as the next one's ``docs``. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language_id, mixing, sharding, simhash
from tidemark.llm.common import documents, stored, word_count
from tidemark.llm.queries import SHARDS, benchmark


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a letter. A missing language is filled in, unless no document tells what languages look like."""
    known = F.col("lang_pred") != language_id.UNDETERMINED
    found = language_id.identify(docs, language_id.fit(docs)).where(known | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies: three-word shingles, at most three differing bits."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark passages."""
    return decontamination.find_contamination(docs, benchmark(spark, data_dir)).where("not contaminated").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources mixed by weight; a document is there as often as the mix takes it."""
    return mixing.mix(docs, word_count(F.col("text")))


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows in random order in shards of equal size, with columns shard and slot."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language", with_language),
    ("near_copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
