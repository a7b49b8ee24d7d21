"""Small helpers that several corpus operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read again.

    Cuts the lineage: a lost executor costs a read of the written files, not the work before them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def names_besides(df: DataFrame, *taken: str) -> list[str]:
    """Quoted names of the columns of ``df`` that an operation does not write itself."""
    return [f"`{c.replace('`', '``')}`" for c in df.columns if c.lower() not in taken]


def add_columns(df: DataFrame, found: Column, *names: str) -> DataFrame:
    """``df`` with the fields of the struct ``found``, called ``names``, in place of columns so called."""
    own = names_besides(df, *names)
    return df.select(*own, found.alias("new columns")).select(*own, "`new columns`.*")
