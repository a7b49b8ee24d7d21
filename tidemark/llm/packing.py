"""Packing of tokenised documents into as few training sequences as possible.

Documents are turned into token ids and cut where they are longer than a sequence. The pieces are packed by a grouping
genetic algorithm, whose genes are whole sequences: a child takes well-filled sequences from one parent, loses
what holds the same pieces, and gets the displaced pieces back by best fit. Random blocks of pieces are packed side by side.
Each block has several islands of parents, whose best ones migrate to the next island between rounds. A
block is done once its number of sequences is proven least, which best fit alone often reaches.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import reduce
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import names_besides, stored

#: Words whose ids a task remembers at once.
REMEMBERED = 1_000_000
POPULATION = "block int, island int, items binary, sizes binary, bins binary, used int, least int"


#: Byte -> the character that stands for it in vocabularies of bytes: itself if it prints, else one from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
STAND_INS = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(PRINTED)))}
#: Marks that may follow a word without belonging to it.
MARKS = b".,;:!?%&$#*)"


class WordIds(dict):
    """UTF-8 word -> its ids as 32-bit numbers, looked up in the tokenizer once.

    For tokenizers that lower the case, drop white space and never join letters or digits with other characters.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(MARKS)
        text = core.decode()
        lower = text if text.islower() else "".join(map(str.lower, text))  # letter by letter, whatever stands beside it
        if core != word and text[-1:].isalnum():
            ids = self[core] + self[word[len(core):]]
        elif core == word and lower.isalpha() and max(lower) < "\u0530" and is_normalized("NFC", lower):
            # European letters alone need none of the tokenizer's steps before the merges.
            ids = self[lower.encode()] if lower != text else array(
                "I", [t.id for t in self.merge(word.decode("latin-1").translate(STAND_INS))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids


def tokenize(df: DataFrame, tokenizer: str, longest: int = 4096, end: int = 1) -> DataFrame:
    """Token ids of every text, with ``end`` after the last, cut into pieces of at most ``longest``.

    ``df`` has doc_id and text. Returns doc_id, piece (from 0), start (ids of the document before the piece), length and ids, as
    little-endian 32-bit numbers. Null and empty texts have the end alone; every row has its own pieces, also where rows repeat.
    ``tokenizer`` is the path of a vocabulary file as ``WordIds`` describes it; only this process reads it.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    last, size = np.array([end], "<u4").tobytes(), 4 * longest
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(vocabulary)
        for batch in batches:
            rows, piece, ids = [], [], []
            for row, text in enumerate(batch["text"]):
                data = b"".join(map(known.__getitem__, (text.as_py() or b"").split())) + last
                for n, at in enumerate(range(0, len(data), size)):
                    rows.append(row)
                    piece.append(n)
                    ids.append(data[at:at + size])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array([n * longest for n in piece], pa.int64()),
                pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], names)

    kind = dict(df.dtypes)["doc_id"]
    return df.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fewest(sizes: np.ndarray, room: int) -> int:
    """Bins of size ``room`` that ``sizes`` need at least: pieces over half a bin never share one."""
    counts = np.bincount(sizes, minlength=room + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(room + 1))
    half, small = room // 2, np.arange(1, room // 2 + 1)
    # Beside the large pieces of up to room - small there is space for pieces from small to half a bin.
    large, filled = number[room - small] - number[half], total[room - small] - total[half]
    over = total[half] - total[small - 1] - (large * room - filled)
    return max(-(-int(total[-1]) // room), int(number[-1] - number[half]) + max(0, -(-int(over.max(initial=0)) // room)))


def best_fit(sizes: list[int], free: list[int], room: int) -> list[int]:
    """Put each size into the bin where it leaves the least space; bins beyond those with ``free`` space are new."""
    with_space: list[list[int]] = [[] for _ in range(room + 1)]
    for at, space in enumerate(free):
        with_space[space].append(at)
    spaces = sum(1 << n for n, found in enumerate(with_space) if found)
    out, used = [], len(free)
    for size in sizes:
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            at = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, at, used = room, used, used + 1
        with_space[space - size].append(at)
        spaces |= 1 << space - size
        out.append(at)
    return out


def packed(order: np.ndarray, sizes: np.ndarray, bins: np.ndarray, room: int) -> np.ndarray:
    """``bins`` with the pieces of ``order`` put in by best fit; those are -1 before, and empty bins vanish."""
    kept = bins >= 0
    numbers, bins[kept] = np.unique(bins[kept], return_inverse=True)
    free = room - np.bincount(bins[kept], sizes[kept], len(numbers)).astype(np.int64)
    bins[order] = best_fit(sizes[order].tolist(), free.tolist(), room)
    return bins


def large_first(rng: np.random.Generator, sizes: np.ndarray, chosen: np.ndarray, noise: float) -> np.ndarray:
    return chosen[np.argsort(-sizes[chosen] * (1 + noise * rng.random(len(chosen))), kind="stable")]


def crossed(rng: np.random.Generator, sizes: np.ndarray, one: np.ndarray, two: np.ndarray, room: int) -> np.ndarray:
    """A child: ``one`` with some of the well-filled bins of ``two`` in place of all bins that share pieces with them."""
    fill = np.bincount(two, sizes)
    good = fill >= np.quantile(fill, 0.5)
    moved = (good & (rng.random(len(fill)) < rng.choice([0.05, 0.2, 0.5])))[two]
    gone = np.zeros(one.max() + 1, bool)
    gone[one[moved]] = True
    # The least filled bins are emptied as well, to give their pieces a new chance.
    left = room - np.bincount(one, sizes)
    gone |= left > np.quantile(left, 1 - rng.choice([0.02, 0.1, 0.3]))
    child = np.where(gone[one], -1, one)
    child[moved] = two[moved] + len(gone)
    return packed(large_first(rng, sizes, np.flatnonzero(child < 0), rng.choice([0.0, 0.2, 1.0, 5.0])), sizes, child, room)


def worth(sizes: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better, then uneven filling, which leaves space in one place."""
    fill = np.bincount(bins, sizes)
    return len(fill), -float(np.square(fill).sum())


def evolve(rng: np.random.Generator, sizes: np.ndarray, parents: list[np.ndarray], room: int, least: int, size: int, children: int) -> list[np.ndarray]:
    """The best packings among ``parents`` and ``children`` of theirs, best first."""
    everyone = np.arange(len(sizes))
    while len(parents) < size:
        parents.append(packed(large_first(rng, sizes, everyone, 0.3), sizes, np.full(len(sizes), -1), room))
    ranked = sorted(((worth(sizes, p), n, p) for n, p in enumerate(parents)), key=lambda x: x[:2])
    for n in range(children):
        if ranked[0][0][0] <= least:
            break
        one, two = (ranked[min(rng.integers(len(ranked), size=2))][2] for _ in range(2))
        child = crossed(rng, sizes, one, two, room)
        value = worth(sizes, child)
        if value < ranked[-1][0] and all(value != r[0] for r in ranked):
            ranked[-1] = value, len(parents) + n, child
            ranked.sort(key=lambda x: x[:2])
    return [p for _, _, p in ranked]


def _rows(block: int, items: bytes, sizes: bytes, least: int, found: list[tuple[int, np.ndarray]]) -> pa.Table:
    return pa.table({
        "block": pa.array([block] * len(found), pa.int32()), "island": pa.array([i for i, _ in found], pa.int32()),
        "items": pa.array([items] * len(found), pa.binary()), "sizes": pa.array([sizes] * len(found), pa.binary()),
        "bins": pa.array([b.astype("<i4").tobytes() for _, b in found], pa.binary()),
        "used": pa.array([int(b.max()) + 1 for _, b in found], pa.int32()), "least": pa.array([least] * len(found), pa.int32())})


def _packed_blocks(items: DataFrame, room: int, seed: int, islands: int, rounds: int, parents: int, children: int) -> DataFrame:
    """The best packing found for each block of ``items`` (block, item, size): one row for each block."""

    def begin(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("item")
        sizes = rows["size"].to_numpy()
        first = packed(np.argsort(-sizes, kind="stable"), sizes, np.full(len(sizes), -1), room)
        least = fewest(sizes, room)
        alone = first.max() < least
        return _rows(rows["block"][0].as_py(), rows["item"].to_numpy().astype("<i8").tobytes(), sizes.astype("<i4").tobytes(), least,
                     [(i, first) for i in range(1 if alone else islands)])

    def improve(turn: int):
        def run(rows: pa.Table) -> pa.Table:
            block, island, items, sizes, _, _, least = (c[0].as_py() for c in rows.columns)
            found = evolve(np.random.default_rng([seed, turn, block, island]), np.frombuffer(sizes, "<i4").astype(np.int64),
                           [np.frombuffer(b, "<i4").astype(np.int64) for b in sorted(rows["bins"].to_pylist())], room, least, parents, children)
            # The best stay; the very best also moves on to the next island.
            return _rows(block, items, sizes, least, [*((island, p) for p in found[:2]), ((island + 1) % islands, found[0])])
        return run

    population = stored(items.groupBy("block").applyInArrow(begin, POPULATION), "packings")
    for turn in range(rounds):
        open_blocks = population.groupBy("block").agg(F.min(F.col("used") - F.col("least")).alias("over")).where("over > 0").select("block")
        if open_blocks.isEmpty():
            break
        better = population.join(open_blocks, "block").select(population.columns).groupBy("block", "island").applyInArrow(improve(turn), POPULATION)
        population = stored(better.unionByName(population.join(open_blocks, "block", "left_anti")), "packings")
    return population.groupBy("block").agg(F.min_by(F.struct("items", "sizes", "bins"), F.struct("used", "island", "bins")).alias("best")).select("block", "best.*")


def pack(df: DataFrame, size: str = "length", room: int = 4096, seed: int = 0, per_block: int = 20_000,
         islands: int = 4, rounds: int = 3, parents: int = 8, children: int = 24) -> DataFrame:
    """Add sequence_id and offset to every row: rows of one sequence follow each other without gaps and fill at most ``room``.

    ``size`` names a column of whole numbers from 1 to ``room``. Columns named sequence_id and offset are replaced; repeated
    rows are packed one by one, and an empty table gives an empty result. ``df`` is read once and stored.

    A block has about ``per_block`` rows. The emptiest sequence of each block is opened again, and what was in
    it is packed together with the others' in a further pass, so that blocks leave no space between them.
    """
    at = f"`{size.replace('`', '``')}`"
    own = names_besides(df, "sequence_id", "offset")
    rows = stored(df.select(F.monotonically_increasing_id().alias("item"), F.struct(*own).alias("row"), F.col(at).cast("long").alias("size")), "rows")
    full = rows.where(F.col("size") == room).select("row.*", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    def places(level: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, items, sizes, bins in zip(*(c.to_pylist() for c in batch.columns)):
                    items, sizes, bins = np.frombuffer(items, "<i8"), np.frombuffer(sizes, "<i4").astype(np.int64), np.frombuffer(bins, "<i4").astype(np.int64)
                    order = np.argsort(bins, kind="stable")
                    items, sizes, bins = items[order], sizes[order], bins[order]
                    before = np.cumsum(sizes) - sizes
                    begin = np.flatnonzero(np.diff(bins, prepend=-1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(items), pa.array(sizes), pa.array(bins + (block << 24) + (level << 56)), pa.array(before - before[begin][bins]),
                         pa.array(bins == np.bincount(bins, sizes).argmin())], ["item", "size", "sequence_id", "offset", "emptiest"])
        return run

    left, placed = rows.where(F.col("size") < room).select("item", "size"), []
    while True:
        blocks = -(-left.count() // per_block)
        if not blocks:
            break
        dealt = left.select(F.pmod(F.xxhash64(F.lit(seed), "item"), F.lit(blocks)).cast("int").alias("block"), "item", "size")
        found = stored(_packed_blocks(dealt, room, seed, islands, rounds, parents, children).mapInArrow(
            places(len(placed)), "item long, size long, sequence_id long, offset long, emptiest boolean"), "places")
        if blocks == 1:
            placed.append(found)
            break
        placed.append(found.where("not emptiest"))
        left = found.where("emptiest").select("item", "size")
    if not placed:
        return full
    everything = reduce(DataFrame.unionByName, placed).select("item", "sequence_id", "offset")
    return rows.join(everything, "item").select("row.*", "sequence_id", "offset").unionByName(full)


def sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id and ids, from packed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids"))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
