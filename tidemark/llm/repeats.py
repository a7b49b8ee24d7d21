"""Passages that repeat across documents, removed from all but the document with the smallest id.

A passage is any byte string of a given length. Each document is cut into snippets by content: the
smallest hash of the short strings inside a passage is its anchor, and neighbours with the same
anchor are one snippet. Equal passages have equal anchors, so text whose anchor no other document has
cannot repeat and stays where it is. The other snippets travel to the bins of their anchors, where equal passages meet. There
the passages are put in order, so that equal ones form a run; the index holds one entry for each run, the
smallest document id in it. Streaming the passages past the index marks those that an earlier document has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lookup import ASKED, answered, ask_bins, bins_for, bins_of, pack, questions, stored_chunks, unpack, with_answers

#: Length of the short strings whose hashes decide bins.
ANCHOR = 16
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def eights(data: bytes) -> np.ndarray:
    """The 8 bytes from each position as a number; positions past the end read zeros."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,)).copy()


def mixed(value: np.ndarray, factor: np.uint64) -> np.ndarray:
    value = value * factor
    value ^= value >> np.uint64(31)
    return value


def hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes (8 at least) from each position where so many are left."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i, at in enumerate([*range(0, length - 8, 8), length - 8]):
        out = mixed(out + words[at:at + n] * ODD[i % 3], ODD[3])
    return mixed(out, ODD[1])


class Snippets:
    """Content-defined snippets of a chunk of texts, ordered by bin.

    ``starts`` and ``passages``: where each begins and how many passages begin in it. ``owner``: id of its text.
    ``anchors`` lists the distinct anchors, ``of`` gives for every snippet its place there, ``common`` tells which of them several ids have.
    """

    def __init__(self, texts: list[bytes], ids: np.ndarray, length: int, bins: int):
        self.length, self.bins = length, bins
        self.data = b"".join(texts)
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        low = hashes(eights(self.data), ANCHOR)
        # Smallest hash among the anchors of each passage, by doubling the span.
        span, wanted = 1, length - ANCHOR + 1
        while span < wanted:
            step = min(span, wanted - span)
            low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
            span += step
        inside = np.zeros(len(low) + 1, np.int8)
        whole = self.sizes >= length
        np.add.at(inside, self.offsets[whole], 1)
        np.add.at(inside, (self.offsets + self.sizes - length + 1)[whole], -1)
        valid = np.cumsum(inside[:-1]) > 0
        new = valid.copy()
        new[1:] &= (low[1:] != low[:-1]) | ~valid[:-1]
        new[self.offsets[whole]] = True
        starts = np.flatnonzero(new)
        ends = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True)) + 1 if len(low) else starts
        keys = mixed(low[starts], ODD[2])
        order = np.argsort(keys, kind="stable")  # bins are ranges of keys
        keys = keys[order]
        self.starts, self.passages = starts[order], (ends - starts)[order]
        self.owner = ids[np.searchsorted(self.offsets, self.starts, side="right") - 1] if len(ids) else ids
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else starts
        self.anchors, self.of = keys[first], np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        self.common = np.minimum.reduceat(self.owner, first) < np.maximum.reduceat(self.owner, first) if len(first) else np.zeros(0, bool)
        self.anchor_edges = self.edges_of(self.anchors)

    def edges_of(self, keys: np.ndarray) -> np.ndarray:
        """Where each bin begins in the ordered ``keys``."""
        return np.searchsorted(bins_of(keys, self.bins), np.arange(self.bins + 1))

    def keep(self, shared: np.ndarray) -> None:
        """Go on with the snippets whose anchor is ``shared``. Equal ones are sent once.

        ``sent`` lists the first of each, ``same`` gives for every snippet its place in that list, ``least`` the smallest id among the
        equal ones. ``edges`` are those of the bins in ``sent``.
        """
        kept = shared[self.of]
        self.starts, self.passages, self.owner, self.of = self.starts[kept], self.passages[kept], self.owner[kept], self.of[kept]
        places: dict[bytes, int] = {}
        ends = (self.starts + self.passages + self.length - 1).tolist()
        self.same = np.fromiter((places.setdefault(self.data[a:b], len(places)) for a, b in zip(self.starts.tolist(), ends)), np.int64, len(ends))
        self.parts = list(places)
        self.sent = np.unique(self.same, return_index=True)[1]
        self.least = np.full(len(self.sent), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.same, self.owner)
        self.edges = self.edges_of(self.anchors[self.of[self.sent]])


def remove_repeats(df: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    ``df`` has doc_id (a number) and text. Returns one row for each of its rows: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the
    UTF-8 bytes that are left. Strings never cross documents and are judged on the input, not on what is left.
    Null texts are empty; rows without a doc_id count as later than all others; rows that share
    a doc_id do not remove each other's text. An empty table gives an empty result. A text is held by one task, however
    long it is.
    """
    last = np.iinfo(np.int64).max

    def texts_of(rows: pa.Table) -> list[bytes]:
        return [t or b"" for t in rows["text"].to_pylist()]

    def snippets_of(rows: pa.Table, bins: int) -> Snippets:
        return Snippets(texts_of(rows), rows["doc_id"].fill_null(last).to_numpy(), length, bins)

    def ask_anchors(rows: pa.Table, bins: int) -> list[bytes | None]:
        cut = snippets_of(rows, bins)
        # 40 bits of each, besides those that choose the bin. Anchors that are taken to be equal only send more text.
        short = (cut.anchors >> np.uint64(8)).view(np.uint8).reshape(-1, 8)[:, :5]
        return [pack(short[a:b], np.packbits(cut.common[a:b])) if b > a else None for a, b in zip(cut.anchor_edges, cut.anchor_edges[1:])]

    def answer_anchors(values: list[bytes]) -> tuple[list[bytes], list[int]]:
        keys, common = [], []
        for short, flags in map(unpack, values):
            key = np.zeros((len(short) // 5, 8), np.uint8)
            key[:, :5] = np.frombuffer(short, np.uint8).reshape(-1, 5)
            keys.append(key.view(np.uint64).ravel())
            common.append(np.unpackbits(np.frombuffer(flags, np.uint8), count=len(key)))
        # An anchor that a chunk has in one text only counts once, so two make it shared.
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        shared = (np.bincount(at, 1.0 + np.concatenate(common)) > 1)[at]
        return [np.packbits(part).tobytes() for part in np.split(shared, np.cumsum(list(map(len, keys)))[:-1])], []

    def shared_snippets(rows: pa.Table, found: dict[int, bytes]) -> Snippets:
        """Snippets of a chunk whose anchors other texts have, by the answers about its anchors."""
        cut = snippets_of(rows, bins)
        shared = np.zeros(len(cut.anchors), bool)
        for b, flags in found.items():
            part = slice(cut.anchor_edges[b], cut.anchor_edges[b + 1])
            shared[part] = np.unpackbits(np.frombuffer(flags, np.uint8), count=part.stop - part.start)
        cut.keep(shared)
        return cut

    def ask(number: int, rows: pa.Table, found: dict[int, bytes]) -> pa.Table:
        cut = shared_snippets(rows, found)
        passages = cut.passages[cut.sent].astype(np.int32)
        return questions(number, [
            pack(np.diff(cut.least[a:b], prepend=0), passages[a:b], b"".join(cut.parts[a:b])) if b > a else None
            for a, b in zip(cut.edges, cut.edges[1:])])

    def answer(values: list[bytes]) -> tuple[list[bytes], list[int]]:
        asked = [unpack(v) for v in values]
        counts = [np.frombuffer(a[1], np.int32).astype(np.int64) for a in asked]
        passages = np.concatenate(counts)
        ids = np.concatenate([np.cumsum(np.frombuffer(a[0], np.int64)) for a in asked])
        words = eights(b"".join(a[2] for a in asked))
        first = np.cumsum(passages + length - 1) - (passages + length - 1)
        at = np.repeat(first - (np.cumsum(passages) - passages), passages) + np.arange(passages.sum())
        owner = np.repeat(ids, passages)
        key = hashes(words, length)[at]
        order = np.argsort(key)
        key = key[order]
        new = np.append(True, key[1:] != key[:-1])
        # Equal hashes are compared byte by byte; if any pair differs, the bytes themselves give the order.
        same = np.flatnonzero(~new)
        one, two = at[order[same]], at[order[same - 1]]
        if any((words[one + i] != words[two + i]).any() for i in [*range(0, length - 8, 8), length - 8]):
            columns = [words[at + i] for i in [*range(0, length - 8, 8), length - 8]]
            order = np.lexsort(columns)
            new = np.append(True, np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0))
        runs = np.flatnonzero(new)
        smallest = np.minimum.reduceat(owner[order], runs)
        repeated = np.zeros(len(at), bool)
        repeated[order] = np.repeat(smallest, np.diff(np.append(runs, len(at)))) < owner[order]
        return [pack(np.packbits(part)) for part in np.split(repeated, np.cumsum([c.sum() for c in counts])[:-1])], []

    def finish(_: int, rows: pa.Table, found: dict[int, bytes]) -> pa.Table:
        # Answers about anchors stand behind those about passages.
        cut = shared_snippets(rows, {b - bins: v for b, v in found.items() if b >= bins})
        answers = {b: v for b, v in found.items() if b < bins}
        cover = np.zeros(len(cut.data) + 1, np.int32)
        # An earlier text of the chunk has the whole snippet.
        later = cut.owner > cut.least[cut.same]
        np.add.at(cover, cut.starts[later], 1)
        np.add.at(cover, (cut.starts + cut.passages + length - 1)[later], -1)
        # For the others the bins tell which passages an earlier text has.
        sent = cut.passages[cut.sent]
        begin = np.cumsum(sent) - sent
        marks = np.zeros(int(sent.sum()), bool)
        for b, value in answers.items():
            part = slice(cut.edges[b], cut.edges[b + 1])
            n = int(sent[part].sum())
            marks[begin[part][0]:begin[part][0] + n] = np.unpackbits(np.frombuffer(unpack(value)[0], np.uint8), count=n)
        marked = np.add.reduceat(marks, begin, dtype=np.int64) > 0 if len(sent) else marks
        judged = np.flatnonzero(~later & marked[cut.same])
        n = cut.passages[judged]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = (np.repeat(cut.starts[judged], n) + inside)[marks[np.repeat(begin[cut.same[judged]], n) + inside]]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + length, -1)
        removed = np.cumsum(cover[:-1]) > 0
        data, out = np.frombuffer(cut.data, np.uint8), []
        for start, size in zip(cut.offsets, cut.sizes):
            gone = removed[start:start + size]
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((size, int(gone.sum()), spans, data[start:start + size][~gone].tobytes() if spans else cut.data[start:start + size]))
        columns = list(zip(*out)) or [()] * 4
        return pa.table({"doc_id": rows["doc_id"], **{name: pa.array(c, pa.int64()) for name, c in zip(("n_bytes", "n_removed", "n_spans"), columns)},
                         "kept": pa.array(columns[3], pa.binary())})

    bins = bins_for(df, 12)
    chunks = stored_chunks(df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")), 4_000_000)
    anchors = answered(ask_bins(chunks, ask_anchors, bins), answer_anchors)
    passages = answered(with_answers(chunks, anchors, ask, ASKED), answer)
    both = passages.unionByName(anchors.withColumn("bin", F.col("bin") + bins))
    return with_answers(chunks, both, finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
