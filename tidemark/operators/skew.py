"""Joins on references that a few keys dominate, such as a guest account or a flash-sale product.

A join sends all rows of a key to one task. The heavy keys are found first, by a sketch of frequent values in one
pass. Their rows are then spread over many parts, and the matching row of the other side is repeated for each part.
All other keys are joined as usual, so the repeated rows are few.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that the sketch of frequent values follows at once; its counts are off by less than 1 / 1,000 of the rows.
TRACKED = 8_192
#: Parts that the rows of a heavy key are spread over.
PARTS = 64


def heavy_keys(df: DataFrame, keys: Mapping[str, Column], share: float = 0.005) -> dict[str, list]:
    """For each named key its values that hold at least ``share`` of the rows with one, found in one pass.

    At most 1 / ``share`` values for each key come to the driver. Nulls match nothing and are never heavy.
    """
    named = df.select(*[column.alias(name) for name, column in keys.items()])
    most = int(1 / share) + 2  # null is one of the counted values
    row = named.agg(*[F.expr(f"approx_top_k(`{name}`, {most}, {TRACKED})").alias(name) for name in keys],
                    *[F.count(F.col(name)).alias(f"n {name}") for name in keys]).first()
    return {name: sorted(x["item"] for x in row[name] or [] if x["item"] is not None and x["count"] >= share * row[f"n {name}"])
            for name in keys}


def join_spread(rows: DataFrame, parents: DataFrame, key: str, how: str, heavy: Sequence, parts: int = PARTS) -> DataFrame:
    """Join many ``rows`` with ``parents`` on ``key``; the rows of ``heavy`` keys are spread over ``parts`` tasks.

    ``how`` is one of inner, left, left_semi and left_anti. Gives the rows of the plain join, whatever keys are called heavy.
    """
    if not heavy:
        return rows.join(parents, key, how)
    hot = F.col(key).isin(list(heavy))
    part = F.when(hot, F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")).otherwise(F.lit(0))
    repeated = F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))))
    return rows.withColumn("join part", part).join(parents.withColumn("join part", repeated), [key, "join part"], how).drop("join part")
