"""Whitening of embeddings onto their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. A block of vectors is multiplied by the
covariance again and again, each time in one distributed pass over the centred data; the passes are combined by
the recurrence of a Chebyshev polynomial, which damps the part of the spectrum below the block. Orthogonalisation and a
Rayleigh-Ritz step then turn the block towards the eigenvectors, until their residuals are down to rounding.
The driver holds the block alone, dimensions times a few columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import names_besides, stored

#: Entries that one step of a pass turns into floating-point numbers.
STEP = 4_000_000
#: Entries are kept below this size, so that they fit a long.
LIMIT = 2.0**62


def to_steps(vectors: pa.Array, levels: float) -> list[bytes | None]:
    """Each vector in whole steps of 1 / ``levels``, as 64-bit numbers without the zeros at the end.

    None for a vector that is null or holds null or non-finite entries.
    """
    lists = vectors.cast(pa.list_(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    finite = np.isfinite(values)
    bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes), ~finite, len(sizes)) > 0
    bad |= lists.is_null().to_numpy(zero_copy_only=False)
    steps = np.clip(np.floor(levels * np.where(finite, values, 0)), -LIMIT, LIMIT).astype("<i8").tobytes()
    ends = 8 * np.cumsum(sizes)
    return [None if b else steps[end - 8 * n:end].rstrip(b"\0") for b, n, end in zip(bad.tolist(), sizes.tolist(), ends.tolist())]


def matrix(steps: list[bytes], dims: int) -> np.ndarray:
    """One row for each vector, filled up with zeros."""
    return np.frombuffer(b"".join(v.ljust(8 * dims, b"\0") for v in steps), "<i8").reshape(-1, dims)


def summed(fit: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of what ``part`` gives for some of them, in one pass."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, step = None, max(1, STEP // dims)
        for batch in batches:
            for start in range(0, len(batch), step):
                found = part(matrix(batch["steps"].slice(start, step).to_pylist(), dims))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["at", "value"])

    found = fit.mapInArrow(partial, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(len(found))
    out[found["at"].to_numpy()] = found["value"].to_numpy()
    return out


def exact_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the sum of each dimension."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch["steps"].to_pylist()
            x = matrix(steps, -(-max(map(len, steps), default=0) // 8) or 1)
            # In two halves, since the sum of many longs may not fit one.
            high, low = (x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist()
            values = [len(steps), *((h << 32) + n for h, n in zip(high, low))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int32()), pa.array(map(Decimal, values), pa.decimal128(38, 0))], ["at", "value"])

    rows = fit.mapInArrow(partial, "at int, value decimal(38,0)").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    values = [int(r["value"]) for r in rows]
    return (values[0], values[1:]) if values else (0, [])


def chebyshev_filter(multiply: Callable, block: np.ndarray, cut: float, top: float, degree: int) -> np.ndarray:
    """``block`` times a polynomial of the covariance that is small between 0 and ``cut`` and about 1 at ``top``."""
    half = cut / 2
    first = scale = half / (top - half)
    before, now = block, (multiply(block) - half * block) * (scale / half)
    for _ in range(1, degree):
        after = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - half * now) * (2 * after / half) - scale * after * before
        scale = after
    return now


def leading_components(multiply: Callable, dims: int, wanted: int, seed: int = 0, most: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and their unit eigenvectors of the covariance that ``multiply`` applies to a block."""
    width = min(dims, 8 * wanted)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, width)))[0]
    before = np.inf
    for _ in range(most):
        image = multiply(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        # Certified: the residuals are at most so large, and more work does not lower them.
        if width == dims or residual <= 1e-11 * values[0] and residual > before / 8:
            return values[:wanted], block[:, :wanted]
        before = residual
        top, cut = values[0], max(values[-1], 1e-12 * values[0])
        growth = np.arccosh(np.maximum(1, 2 * values[[0, wanted - 1]] / cut - 1))
        # The first component may outgrow the last wanted one, but not so far that rounding hides the latter.
        degree = int(np.clip(23 / max(growth[0] - growth[1], 1e-9), 2, 20))
        block = np.linalg.qr(chebyshev_filter(multiply, block, cut, max(top, 1.001 * cut), degree))[0]
    raise RuntimeError(f"the components did not settle in {most} rounds")


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over the dimensions of (n * x - sums) squared, exactly; None where a long cannot hold it."""
    most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if most * most * len(sums) < 2**63 else object
    found = ((x.astype(kind) * n - np.array(sums, kind)) ** 2).sum(axis=1).tolist()
    return [v if v < 2**63 else None for v in found]


def whiten(df: DataFrame, vector: str = "embedding", components: int = 4, levels: float = 256.0) -> DataFrame:
    """Replace ``vector`` by its place on the leading components, each with variance 1.

    Entries are first rounded down to whole steps of 1 / ``levels``. Mean and covariance are those of the distinct
    vectors, so copies weigh nothing. Rows whose vector is null, or holds null or non-finite entries, are left out. Vectors shorter than the longest go on with zeros.

    Adds n (distinct vectors), deviation (exact squared distance from the mean in steps, times n squared; null where a long cannot
    hold it), whitened and explained (one entry for each component, at most one for each dimension; explained is its
    share of the variance) and identity_error (how far the covariance of the whitened vectors is from the
    identity). A component without variance has null in whitened. Equal eigenvalues give any of their
    eigenvectors. Columns of ``df`` with these names are replaced; an empty table gives an empty result.
    """
    def distinct_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([v for v in to_steps(batch[0], levels) if v is not None], pa.binary())], ["steps"])

    quoted = f"`{vector.replace('`', '``')}`"
    fit = stored(df.select(quoted).mapInArrow(distinct_steps, "steps binary").distinct(), "vectors")
    n, sums = exact_sums(fit)
    dims = len(sums)
    wanted = min(components, dims)
    mean = np.array([s / n for s in sums])
    share, axes, error = np.zeros(wanted), np.zeros((dims, wanted)), 0.0
    spread = float(summed(fit, dims, lambda x: np.square(x - mean).sum(keepdims=True))[0]) / n if n > 1 else 0.0
    if spread:
        def multiply(block: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ block)
            return summed(fit, dims, part).reshape(block.shape) / n

        values, found = leading_components(multiply, dims, wanted)
        varies = values > 1e-12 * values[0]
        share = np.where(varies, values, 0) / spread
        axes[:, varies] = found[:, varies] / np.sqrt(values[varies])

        def part(x: np.ndarray) -> np.ndarray:
            placed = (x - mean) @ axes[:, varies]
            return placed.T @ placed

        error = float(np.abs(summed(fit, dims, part) / n - np.eye(int(varies.sum())).ravel()).max())
    flat = (share == 0).tolist()

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def place(vectors: pa.Array) -> pa.Array:
        steps = to_steps(vectors, levels)
        x = matrix([v for v in steps if v is not None], dims)
        placed = ([None if f else p for f, p in zip(flat, row)] for row in ((x - mean) @ axes).tolist())
        rows = ({"deviation": d, "whitened": p} for d, p in zip(deviations(x, n, sums), placed))
        return pa.array([None if v is None else next(rows) for v in steps],
                        pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))

    own = names_besides(df, vector.lower(), "n", "deviation", "whitened", "explained", "identity_error")
    placed = place.asNondeterministic()(F.col(quoted)) if n else F.lit(None).cast("struct<deviation: long, whitened: array<double>>")
    return df.select(*own, placed.alias("new columns")).where("`new columns` is not null").select(
        *own, F.lit(n).cast("long").alias("n"), "`new columns`.*",
        F.array(*map(F.lit, share.tolist())).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
