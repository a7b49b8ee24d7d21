"""Benchmark passages in documents, found by a prefix-filtered join of word windows.

Every run of 13 words of a benchmark item is a window. A document contains a window only if it
contains the window's rarest word, so the rarest word alone is looked up: it is the window's necessary
prefix when words are ordered by rarity. Its place in the window says where the window would have to
start, the document's length whether it fits there, and the words themselves whether it is there.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import add_columns

#: Letters A-Z in lower case, digits and all bytes of other characters stay; the rest separates words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def item_blocks(items: DataFrame, words_per_block: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with their words, in blocks of bounded size."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        if found := words_of(text):
            block.append((item, found))
            size += len(found)
        if size >= words_per_block:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_counts(texts: DataFrame, block: list[tuple[str, list[bytes]]]) -> dict[bytes, int]:
    """How often all ``texts`` (one binary column) have each word of the block's items."""
    wanted = sorted({w for _, words in block for w in words})
    shared = texts.sparkSession.sparkContext.broadcast(dict(zip(wanted, range(len(wanted)))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, total = shared.value, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for text in batch.column(0):
                for word, n in Counter(filter(place.__contains__, words_of(text.as_py()))).items():
                    total[place[word]] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    rows = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {wanted[r.word]: r.n for r in rows}


def rarest_words(block: list[tuple[str, list[bytes]]], counts: dict[bytes, int], window: int) -> dict[bytes, list]:
    """Windows of the block's items by their rarest word: (place in the window, words, item)."""
    index = defaultdict(list)
    for item, words in block:
        for start in range(max(1, len(words) - window + 1)):
            part = words[start:start + window]
            place = min(range(len(part)), key=lambda i: (counts.get(part[i], 0), part[i]))
            if counts.get(part[place]):  # else no document has the word
                index[part[place]].append((place, part, item))
    return dict(index)


def hits(words: list[bytes], index: dict[bytes, list]) -> tuple[np.ndarray, set[str]]:
    """Which words lie in an occurrence of a window, and the items of those windows."""
    hit, items = np.zeros(len(words), bool), set()
    if not index.keys().isdisjoint(words):
        for at, word in enumerate(words):
            for place, part, item in index.get(word, ()):
                start = at - place
                if start >= 0 and start + len(part) <= len(words) and words[start:start + len(part)] == part:
                    hit[start:start + len(part)] = True
                    items.add(item)
    return hit, items


def find_contamination(df: DataFrame, items: DataFrame, text: str = "text", window: int = 13,
                       least_percent: int = 5, words_per_block: int = 2_000_000) -> DataFrame:
    """Add to every row ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``items`` has two columns: item id and text. A document word is hit if it lies in any occurrence
    of a window of ``window`` consecutive words of an item; an item of fewer words, but not none, is
    one window. ``items`` lists the item ids as sorted strings without repeats. A document is
    contaminated if at least ``least_percent`` percent of its words are hit, and one at least. Null
    and empty texts have no words and are clean; items without id or words are ignored. Columns of
    ``df`` with the four names are replaced.

    Benchmark windows go to the executors in blocks of at most about ``words_per_block`` words, one in
    memory at a time, so their number is not limited. A benchmark of one block, the usual case, costs
    one look at each document.
    """
    context = df.sparkSession.sparkContext
    named = items.toDF("item", "text").select(F.col("item").cast("string"), F.col("text").cast("binary")).dropna()
    texts = df.select(F.col(text).cast("binary"))
    blocks: list[Broadcast] = [
        context.broadcast(rarest_words(block, word_counts(texts, block), window))
        for block in item_blocks(named, words_per_block)
    ]
    names = ["n_words", "n_hit", "items"]

    @F.arrow_udf("struct<n_words: long, n_hit: long, items: array<string>>")
    def look(texts: pa.Array) -> pa.Array:
        documents = [words_of(t.as_py()) for t in texts]
        hit, found = [np.zeros(len(words), bool) for words in documents], [set() for _ in documents]
        for block in blocks:
            index = block.value
            for i, words in enumerate(documents):
                more, which = hits(words, index)
                hit[i] |= more
                found[i] |= which
            if len(blocks) > 1:
                del index, block._value  # the next batch reads it from disk again
        return pa.StructArray.from_arrays([
            pa.array([len(words) for words in documents], pa.int64()),
            pa.array([int(h.sum()) for h in hit], pa.int64()),
            pa.array([sorted(x) for x in found], pa.list_(pa.string())),
        ], names)

    found = add_columns(df, look.asNondeterministic()(F.col(text).cast("binary")), *names)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words")))
