"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has a bit for each majority vote of the hashes of a text's word shingles. To find all
pairs within a few differing bits, fingerprints are keyed by structured masks: each bit has a nonzero
vector, and a mask holds the bits whose vector has an odd product with the mask's own. Any ``radius``
vectors leave a mask that is orthogonal to all of them, so two fingerprints that differ in at most
``radius`` bits agree under some mask. No pair within the radius is missed.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import names_besides, stored
from tidemark.llm.components import connected_components
from tidemark.operators.skew import heavy_keys, join_spread

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42


def fingerprint_of(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint; 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), ">u8", n)
    ones = sum(np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for at in range(0, n, 65_536))
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of the lower-cased text; null counts as a text without words."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return of.asNondeterministic()(text.cast("binary"))


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits``, one of which avoids any ``radius`` of them."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << b for i, b in enumerate(bits) if (1 + i % vectors & v).bit_count() % 2) for v in range(1, vectors + 1)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links_within(prints: np.ndarray, nodes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints as all pairs within ``radius`` would, one less than members."""
    links, rest = [], np.argsort(nodes, kind="stable")
    while len(rest):
        root, reached, rest = nodes[rest[0]], [rest[0]], rest[1:]
        while reached and len(rest):
            near = np.bitwise_count(prints[rest] ^ prints[reached.pop()]) <= radius
            reached += rest[near].tolist()
            links += [(int(n), int(root)) for n in nodes[rest[near]]]
            rest = rest[~near]
    return links


def near_duplicates(prints: DataFrame, radius: int = 3, crowded: int = 4_096) -> DataFrame:
    """Components of fingerprints that are linked by at most ``radius`` differing bits.

    ``prints`` has columns doc_id (a number) and fingerprint, repeats allowed, and should be stored:
    it is read twice. Adds ``component_id``, the smallest doc_id reachable. Rows without a doc_id take
    the component of their fingerprint. It is null if no row with that very fingerprint has a doc_id, and links nothing then.

    Equal fingerprints are one node, so copies are never paired. A bucket of more than ``crowded``
    fingerprints is split by a second set of masks over the bits that the first left free; what is
    left agrees in all but a quarter of the bits. Within a bucket one task finds the links, and gives
    one for each member, not one for each pair.
    """
    whole = (1 << 64) - 1
    first = covering_masks(list(range(64)), radius)
    second = [[signed(m | n) for n in covering_masks([b for b in range(64) if not m >> b & 1], radius)] for m in first]
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    keyed = nodes.where("node is not null").select(
        "node", "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(signed(m & whole))) for m in first])).alias("mask", "key"))
    finer = F.array(*[F.array(*[F.lit(m) for m in masks]) for masks in second])
    buckets = (
        keyed.withColumn("n", F.count("*").over(Window.partitionBy("mask", "key"))).where("n > 1")
        .select("node", "fingerprint", "mask", F.posexplode(F.when(
            F.col("n") > crowded, F.transform(finer[F.col("mask")], lambda m: F.col("fingerprint").bitwiseAND(m)),
        ).otherwise(F.array("key"))).alias("finer", "key"), (F.col("n") > crowded).alias("split"))
        .groupBy("mask", "split", "finer", "key")
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("node").alias("nodes"))
        .where(F.size("nodes") > 1)
    )

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def linked(prints: pa.Array, nodes: pa.Array) -> pa.Array:
        found = [links_within(np.array(p.as_py(), np.int64).view(np.uint64), np.array(n.as_py(), np.int64), radius) for p, n in zip(prints, nodes)]
        return pa.array([[{"a": a, "b": b} for a, b in x] for x in found], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    links = buckets.select(F.explode(linked.asNondeterministic()("prints", "nodes")).alias("link")).select("link.*").distinct()
    roots = connected_components(links).withColumnRenamed("id", "node")
    labels = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    heavy = heavy_keys(prints, {"fingerprint": F.col("fingerprint")})["fingerprint"]  # of texts with very many copies
    return join_spread(prints, labels, "fingerprint", "inner", heavy)


def document_components(df: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and component of every document: doc_id, fingerprint, component_id.

    One row for each row of ``df``, which needs columns doc_id and text. Null and empty texts have
    fingerprint 0 and are linked like any other; an empty table gives an empty result.
    """
    prints = stored(df.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    return near_duplicates(prints, radius).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(df: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest doc_id of every component; one row of repeated ones.

    Rows without a doc_id are kept, since nothing names them.
    """
    removed = (
        document_components(df, shingle, radius).where("doc_id is not null")
        .groupBy("doc_id").agg(F.min((F.col("doc_id") != F.col("component_id")).cast("int")).alias("copy"))
        .where("copy = 1").select("doc_id")
    )
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (
        df.withColumn("unnamed row", unnamed).join(removed, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "unnamed row"]).select(*names_besides(df))
    )
