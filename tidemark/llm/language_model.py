"""Language-model scores: a weighted backoff automaton over word n-grams.

Its states are the word sequences seen in training. From a state, a word that followed there before has
an arc; any other word takes the failure arc to the state of the shorter sequence, at a price. Weights are
smoothed so that those of all next words add up to one. A text is read once from left to right, and the
log-probabilities of its arcs add up.

The whole automaton is never in one place: each chunk of texts gets the counts of the n-grams that it
contains. From these the states and arcs are built that its texts can come to.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lookup import bins_of, look_up, pack, pack_keys, unpack, unpack_keys

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END, START = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Keys of several words keep 56 bits, which saves a sixth of what travels. Of a trillion n-grams one in 70,000 shares its key.
LONGER = np.uint64(0xFFFFFFFFFFFFFF00)


def ngram_keys(rows: pa.Table, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams that end at each token, one array for each length, and tokens per text."""
    words = [(t or b"").translate(LOWER).split() for t in rows["text"].to_pylist()]
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    tokens = np.full(lengths.sum(), END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[np.cumsum(lengths) - 1] = False
    tokens[is_word] = np.fromiter((h for w in words for h in map(xxhash.xxh64_intdigest, w, repeat(1))), np.uint64, is_word.sum())
    first = np.cumsum(lengths) - lengths
    keys = [tokens]
    for _ in range(1, order):
        before = np.roll(keys[-1], 1)
        before[first] = START
        mixed = (before ^ before >> np.uint64(29)) * MIX + tokens
        keys.append((mixed ^ mixed >> np.uint64(32)) * MIX & LONGER)
    return keys, lengths


class Automaton:
    """States and arcs for the n-grams of a chunk, whose tokens are numbered through.

    ``keys`` and ``lengths`` are those of :func:`ngram_keys`; ``counts`` has, for each length of n-gram, how often the distinct ones were
    seen in training. State 0 knows nothing of what came before, state 1 is the start of a text.
    """

    def __init__(self, keys: list[np.ndarray], lengths: np.ndarray, counts: list[np.ndarray], texts: int, unseen: float, weight: float):
        first = np.cumsum(lengths) - lengths
        begins = np.zeros(len(keys[0]), bool)
        begins[first] = True
        self.bounds = [*first.tolist(), len(begins)]
        place = np.arange(len(begins)) - np.repeat(first, lengths)
        base, states, seen = 2, [], []
        for n, (each, found) in enumerate(zip(keys, counts), 1):
            _, at = np.unique(each, return_inverse=True)
            seen.append(found[at])
            # After each token the state of this length, if there is one. The start of the text counts as a token.
            states.append(np.where((seen[-1] > 0) & (place + 2 >= n), at + base, 0))
            base += len(found)
        order = len(keys)
        size = base - len(counts[-1]) if order > 1 else 2
        times, self.shorter, self.length = np.zeros(size), np.zeros(size, np.int64), np.zeros(size, np.int64)
        times[1], self.length[1] = texts, 1
        for n, (after, count) in enumerate(zip(states[:-1], seen), 1):
            times[after], self.length[after] = count, n
            self.shorter[after] = states[n - 2] if n > 1 else 0
        times[0] = self.length[0] = self.shorter[0] = 0
        # What the failure arc of each state costs.
        self.failure = np.log10(weight / (times + weight))
        # For each length of state and each token: the weight of its arc and where it leads; no arc leads to -1.
        chance = (seen[0] + 1) * unseen
        self.weights, self.targets = [np.log10(chance)], [states[0] if order > 1 else np.zeros(len(begins), np.int64)]
        for n in range(1, order):
            before = np.roll(states[n - 1], 1)
            before[begins] = 1 if n == 1 else 0
            chance = np.where(before > 0, (seen[n] + weight * chance) / (times[before] + weight), chance)
            self.weights.append(np.log10(chance))
            self.targets.append(np.where((seen[n] > 0) & (before > 0), states[min(n, order - 2)], -1))

    def read(self) -> list[float]:
        """Log10 probability of each text."""
        length, failure, shorter = self.length.tolist(), self.failure.tolist(), self.shorter.tolist()
        scores, start = [], min(1, len(self.weights) - 1)
        for begin, end in zip(self.bounds, self.bounds[1:]):
            state, total = start, 0.0
            weights, targets = ([x[begin:end].tolist() for x in each] for each in (self.weights, self.targets))
            for token in range(end - begin):
                n = length[state]
                while (target := targets[n][token]) < 0:
                    total += failure[state]
                    state = shorter[state]
                    n = length[state]
                total += weights[n][token]
                state = target
            scores.append(total)
        return scores


def score_texts(df: DataFrame, order: int = 3, weight: float = 12.0) -> DataFrame:
    """Score the texts of ``df``: doc_id, text and train (whether the model may learn from the row).

    Returns doc_id, train, n_tokens, n_known, train_tokens, base_score and score. Tokens are the lower-cased words
    and one end. ``base_score`` is the log10 probability of single tokens with one added to
    each count, ``score`` that of the automaton over up to ``order`` tokens. A state seen n times gives its
    failure arc weight / (n + weight). Null and empty texts have the end alone; repeated rows are learned from and scored one by
    one; a text is read by one task, however long it is. With nothing to learn from, every token is unseen.
    """

    def ask(rows: pa.Table, bins: int) -> list[bytes | None]:
        keys, lengths = ngram_keys(rows, order)
        learn = np.repeat(rows["train"].to_numpy(zero_copy_only=False).astype(bool), lengths)
        out = [[] for _ in range(bins)]
        for each in keys:
            found, at = np.unique(each, return_inverse=True)
            counts = np.bincount(at[learn], minlength=len(found)).astype(np.int32)
            edges = np.searchsorted(bins_of(found, bins), np.arange(bins + 1))
            for b in range(bins):
                part = slice(edges[b], edges[b + 1])
                out[b] += [pack_keys(found[part]), counts[part]]
        return [pack(*parts) if sum(map(len, parts)) else None for parts in out]

    def answer(values: list[bytes]) -> tuple[list[bytes], list[int]]:
        asked, numbers, replies = [unpack(v) for v in values], [], [[] for _ in values]
        for k in range(order):
            keys = [unpack_keys(a[2 * k]) for a in asked]
            every, at = np.unique(np.concatenate(keys), return_inverse=True)
            counts = np.bincount(at, np.concatenate([np.frombuffer(a[2 * k + 1], np.int32) for a in asked]), len(every)).astype(np.int64)
            if k == 0:
                numbers = [int((counts > 0).sum()), int(counts.sum()), int(counts[every == END].sum())]
            for reply, part in zip(replies, np.split(counts[at], np.cumsum([len(x) for x in keys])[:-1])):
                reply.append(part)
        return [pack(*r) for r in replies], numbers

    def finish(rows: pa.Table, bins: int, answers: dict[int, bytes], totals: list[int]) -> pa.Table:
        distinct, all_tokens, texts = totals
        keys, lengths = ngram_keys(rows, order)
        parts = [unpack(answers[b]) for b in sorted(answers)]
        counts = [np.concatenate([np.frombuffer(p[k], np.int64) for p in parts]) for k in range(order)]
        seen = counts[0][np.unique(keys[0], return_inverse=True)[1]]
        unseen = 1 / (all_tokens + distinct + 1)
        add = lambda x: np.add.reduceat(x, np.cumsum(lengths) - lengths)
        return pa.table({
            "doc_id": rows["doc_id"], "train": rows["train"], "n_tokens": lengths, "n_known": add((seen > 0).astype(np.int64)),
            "train_tokens": np.full(len(rows), all_tokens, np.int64), "base_score": add(np.log10((seen + 1) * unseen)),
            "score": Automaton(keys, lengths, counts, texts, unseen, weight).read()})

    schema = f"doc_id {dict(df.dtypes)['doc_id']}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return look_up(df.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce("train", F.lit(False)).alias("train")),
                   ask, answer, finish, schema, sums=3)
