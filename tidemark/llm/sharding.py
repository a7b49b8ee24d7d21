"""Uniform shuffle of a table into shards of exact size.

The rows of every input partition are dealt to the shards by a communication matrix: entry (p, s)
says how many rows partition p sends to shard s. Drawn from the multivariate hypergeometric law, its
columns add up to the shard sizes, so the counts are exact before any row moves. Rows are permuted
within their partition, sent in one exchange, and permuted again where they arrive.

No task holds the matrix. A binary tree over the input partitions splits the shard sizes between its
halves, with random numbers that depend on the node alone; a task walks down to its own row.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import names_besides, stored

#: numpy draws exactly from populations below this size.
NUMPY_POPULATION = 1_000_000_000


def large_hypergeometric(rng: np.random.Generator, good: int, total: int, drawn: int) -> int:
    """How many of ``good`` marked rows are among ``drawn`` of ``total``, for any total.

    Rejection under the bound that holds for every log-concave law with a known mode.
    """
    low, high = max(0, drawn - (total - good)), min(good, drawn)

    def log_weight(k: int) -> float:
        return -sum(map(lgamma, (k + 1, good - k + 1, drawn - k + 1, total - good - drawn + k + 1)))

    scale = sum(map(lgamma, (good + 1, total - good + 1, drawn + 1, total - drawn + 1))) - lgamma(total + 1)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    at_mode = log_weight(mode)
    peak = min(1.0, exp(at_mode + scale))
    width = 1 + peak / 2
    while True:
        u, v, w = 1 - rng.random(3)
        away = v * width / peak if u <= width / (1 + width) else (width - log(v)) / peak
        k = mode + (1 if rng.random() < 0.5 else -1) * round(away)
        if low <= k <= high and log(w) + min(0.0, width - peak * away) <= log_weight(k) - at_mode:
            return k


def split_rows(rng: np.random.Generator, room: np.ndarray, drawn: int) -> np.ndarray:
    """How many of ``drawn`` rows go to each cell when the cells of size ``room`` are filled at random."""
    total = int(room.sum())
    if total < NUMPY_POPULATION:
        return rng.multivariate_hypergeometric(room, drawn, method="marginals")
    out = np.zeros_like(room)
    for i, size in enumerate(room.tolist()):
        out[i] = large_hypergeometric(rng, size, total, drawn)
        total, drawn = total - size, drawn - int(out[i])
    return out


def matrix_row(origin: int, rows: np.ndarray, room: np.ndarray, seed: int) -> np.ndarray:
    """Rows that partition ``origin`` sends to each cell; over all partitions they fill ``room``."""
    before, first, last = np.concatenate([[0], np.cumsum(rows)]), 0, len(rows)
    while last - first > 1:
        middle = (first + last) // 2
        left = split_rows(np.random.default_rng([seed, first, last]), room, int(before[middle] - before[first]))
        room, first, last = (left, first, middle) if origin < middle else (room - left, middle, last)
    return room


def equal_parts(total: int, parts: int) -> np.ndarray:
    """Sizes of ``parts`` parts of ``total`` rows, at most one apart."""
    return total // parts + (np.arange(parts) < total % parts)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, rows_per_cell: int = 100_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Every order of the rows is equally likely; shard sizes differ by one row at most. Columns of
    ``df`` named shard or slot are replaced. Nulls, repeated rows and texts of any length are
    dealt like any other row; an empty table gives an empty result, and fewer rows than shards leave
    the last shards empty.

    The rows are first written with the partition they came from and their place in it. They are counted and
    dealt by these, so it does not matter how the written files are split between tasks when they are read
    again. A shard is cut into cells of about ``rows_per_cell`` rows, each permuted by
    one task, so a large shard is the work of many tasks. The driver sees one count per partition.
    """
    # The partition is in the upper bits, the place of the row within it in the lower 33.
    held = stored(df.select(F.struct(*names_besides(df, "shard", "slot")).alias("row"), F.monotonically_increasing_id().alias("at")), "rows")
    counted = held.select(F.shiftright("at", 33).alias("origin")).groupBy("origin").count().collect()
    rows = np.zeros(max((r.origin for r in counted), default=0) + 1, dtype=np.int64)
    for r in counted:
        rows[r.origin] = r["count"]
    sizes = equal_parts(int(rows.sum()), shards)
    per_shard = max(1, -(-int(sizes[0]) // rows_per_cell))
    room = np.concatenate([equal_parts(int(n), per_shard) for n in sizes])
    starts = np.concatenate([np.cumsum(part) - part for part in room.reshape(shards, per_shard)])

    def drawn(origin: int) -> tuple[np.ndarray, np.ndarray]:
        """Cell and random place there of every row of a partition."""
        rng = np.random.default_rng([seed, origin])
        mine = matrix_row(origin, rows, room, seed)
        return rng.permutation(np.repeat(np.arange(len(mine)), mine)), rng.integers(0, 2**63 - 1, mine.sum())

    @F.pandas_udf("shard int, start long, place long")
    def deal(ids: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        now, last = None, -1
        for batch in ids:
            at = batch.to_numpy(np.int64)
            cells, places = np.zeros((2, len(at)), np.int64)
            for origin in np.unique(at >> 33).tolist():
                if origin != last:
                    now, last = drawn(origin), origin
                own = at >> 33 == origin
                cells[own], places[own] = (x[at[own] & (1 << 33) - 1] for x in now)
            yield pd.DataFrame({"shard": (cells // per_shard).astype("int32"), "start": starts[cells], "place": places})

    cell = Window.partitionBy("to.shard", "to.start").orderBy("to.place")
    return (
        held.select("row", deal("at").alias("to"))
        .select("row.*", F.col("to.shard").alias("shard"), (F.col("to.start") + F.row_number().over(cell) - 1).alias("slot"))
    )
