"""Mixing of sources to target weights by systematic sampling.

Every document of a source is expected to appear target / size times in the mix. The expected copies
are summed along the source, a random offset is added, and a document is taken once for each whole
number that its part of the sum crosses. Documents are lined up by size, so that the words taken
come close to the target whatever the offset. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import names_besides

#: Expected copies are counted in steps of 1 / STEPS, so that sums along a source are exact.
STEPS = 1 << 24


def source_targets(sizes: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """Share the summed ``size`` among sources by ``weight``, up to ``max_repeat`` times their own size.

    ``sizes`` has one row for each source: source, size, weight. What a source cannot take is shared
    again among the others. Adds ``target``. One task orders the sources, one row each.
    """
    everyone = Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    # Sources fill up in the order of room per weight; the level that the rest reach is the highest
    # level found on the way.
    left = F.sum("size").over(everyone) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    return (
        sizes.withColumn("room", F.col("size") * F.lit(float(max_repeat)))
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("target", F.least("room", F.max("level").over(everyone) * F.col("weight")))
        .drop("room", "level")
    )


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating along the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def copies_for_mix(df: DataFrame, size: Column, weigh=cyclic_weights, source: str = "source",
                   max_repeat: int = 3, seed: int = 0, buckets: int = 64) -> DataFrame:
    """Add how often the mix takes each row: ``size``, ``source_size``, ``target`` and ``copies``.

    ``weigh`` adds a column weight to a table of sources (source, size). No row is taken more than
    ``max_repeat`` times. Columns of ``df`` with the four names are replaced. Null sources are one
    source; rows of size 0 are sampled like others and add nothing; equal rows are
    interchangeable; an empty table gives an empty result. The same rows and seed give the same mix.

    A source is lined up in cells of similar size and equal hash, so a source with a third of all
    rows is ordered by many tasks. Only the cells' counts are summed along the source.
    """
    own = names_besides(df, "size", "source_size", "target", "copies")
    rows = df.select(
        F.struct(*own).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("of"),
        size.cast("long").alias("size"),
        F.xxhash64(F.lit(seed), *own).alias("random"),
    ).withColumns({
        "class": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"),
        "bucket": F.pmod("random", F.lit(buckets)).cast("int"),
    })
    cell = ["of", "class", "bucket"]
    cells = rows.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sizes = cells.groupBy("of").agg(F.sum("words").alias("size")).withColumn(
        "source", F.when(F.col("of") != "", F.expr("substring(of, 2)")))
    targets = source_targets(weigh(sizes), max_repeat).select(
        "of", F.col("size").alias("source_size"), "target",
        F.coalesce(F.floor(F.try_divide("target", "size") * STEPS), F.lit(0)).alias("rate"))
    along = Window.partitionBy("of").orderBy("class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    lined = cells.withColumn("start", F.coalesce(F.sum("n").over(along), F.lit(0))).drop("n", "words").join(targets, "of")

    offset = F.pmod(F.xxhash64(F.lit(seed), "of"), F.lit(STEPS))
    place = F.col("start") + F.row_number().over(Window.partitionBy(*cell).orderBy("size", "random")) - 1
    crossed = F.expr(f"(place * rate + rate + offset) div {STEPS} - (place * rate + offset) div {STEPS}")
    return (
        rows.join(lined, cell)
        .withColumns({"place": place, "offset": offset})
        .select("row.*", "size", "source_size", "target", crossed.alias("copies"))
    )


def mix(df: DataFrame, size: Column, source: str = "source", **options) -> DataFrame:
    """The mixed table itself: every row of ``df`` as often as the mix takes it."""
    wrapped = df.select(F.struct(*names_besides(df)).alias("document"), F.col(source).alias("source"), size.alias("words"))
    return (
        copies_for_mix(wrapped, F.col("words"), **options)
        .select(F.explode(F.expr("array_repeat(document, int(copies))")).alias("document"))
        .select("document.*")
    )
