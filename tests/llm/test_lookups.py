"""Repeated passages and language-model scores against plain counts over all documents."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest

from tidemark.llm import language_model, repeats


def brute_removal(rows, length):
    """Removed bytes of each row, by looking every string up in all rows."""
    first = {}
    for i, text in rows:
        data, i = (text or "").encode(), math.inf if i is None else i
        for k in range(len(data) - length + 1):
            first[data[k:k + length]] = min(i, first.get(data[k:k + length], i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = {j for k in range(len(data) - length + 1) if first[data[k:k + length]] < (math.inf if i is None else i) for j in range(k, k + length)}
        spans = sum(j - 1 not in gone for j in gone)
        out.append((str(i), len(data), len(gone), spans, bytes(b for j, b in enumerate(data) if j not in gone)))
    return sorted(out)


def test_repeats(spark, tmp_path):
    rng = random.Random(6)
    parts = ["".join(rng.choices("ab é", k=rng.randint(10, 130))) for _ in range(12)]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 5))) + str(rng.random())) for i in range(70)]
    rows += [(None, parts[0] * 2), (None, parts[1]), (3, rows[3][1]), (80, None), (81, ""), (82, "x" * 50), (83, "x" * 49), (84, "x" * 400),
             (85, "x" * 50), (86, "long " * 20_000), (-5, parts[2])]
    rng.shuffle(rows)
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int").repartition(3).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    got = repeats.remove_repeats(df).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == brute_removal(rows, 50)
    assert repeats.remove_repeats(df.where("false")).collect() == []


def test_scores(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(["A", "b", "c\tÉ", "d", f"x{i}"], k=rng.randint(0, 30))), i % 5 > 0) for i in range(120)]
    rows += [(None, None, True), (7, "", None), (7, "a b", False), (200, "b " * 60_000, True)]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, train boolean, score string").write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    split = lambda t: [w.lower() if w.isascii() else w for w in (t or "").split()] + [None]
    one, two, states = collections.Counter(), collections.Counter(), collections.Counter()
    for _, text, train in rows:
        if train:
            tokens = split(text)
            one.update(tokens)
            two.update(zip(["start", *tokens], tokens))
            states.update(["start", *tokens[:-1]])
    total, distinct, weight = sum(one.values()), len(one), 12.0
    chance = lambda w: (one[w] + 1) / (total + distinct + 1)
    want = []
    for i, text, train in rows:
        tokens = split(text)
        score = sum(math.log10((two[p, w] + weight * chance(w)) / (states[p] + weight)) for p, w in zip(["start", *tokens], tokens))
        want.append((str(i), len(tokens), sum(one[w] > 0 for w in tokens), total, sum(math.log10(chance(w)) for w in tokens), score))
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in language_model.score_texts(df, order=2).collect())
    for a, b in zip(got, sorted(want), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:])
    assert language_model.score_texts(df.where("false")).collect() == []
    untaught = language_model.score_texts(df.selectExpr("doc_id", "text", "false as train")).collect()
    assert all(r.score == r.base_score == 0 for r in untaught)
    # From any state the next words' probabilities add up to one, with one word standing for all unseen ones.
    assert sum((two["b", w] + weight * chance(w)) / (states["b"] + weight) for w in [*one, "unseen"]) == pytest.approx(1)


def test_other_file_splits_between_reads(spark, tmp_path):
    rows = [(i, f"{i % 7} " * 40 + f"text {i}") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(str(tmp_path / "t"))
    left = repeats.remove_repeats(spark.read.parquet(str(tmp_path / "t")))
    scores = language_model.score_texts(spark.read.parquet(str(tmp_path / "t")).selectExpr("doc_id", "text", "true as train"))
    want = {r.doc_id: r.score for r in scores.collect()}
    # From here on Spark puts all files into one partition, as it may when executors have left.
    changed = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k, None) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        got = left.collect()
        again = {r.doc_id: r.score for r in scores.select("*").collect()}
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == brute_removal(rows, 50)
    assert again == pytest.approx(want)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_follow_the_automaton(spark, order):
    """A plain traversal with dictionaries: longest known state first, at a price for each word given up."""
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choices("a a a b b c d".split() + [f"x{i % 9}"], k=rng.randint(0, 12))), i % 4 > 0) for i in range(150)]
    grams, weight = collections.Counter(), 12.0
    tokens = lambda text: ["<", *text.split(), ">"]
    for _, text, train in rows:
        if train:
            words = tokens(text)
            grams.update(tuple(words[i:j]) for j in range(len(words) + 1) for i in range(max(0, j - order), j))
    known = [g[0] for g in grams if len(g) == 1 and g != ("<",)]
    total = sum(grams[w,] for w in known)

    def chance(state, word):
        """Probability of a word and the state after it."""
        if not state:
            return (grams[word,] + 1) / (total + len(known) + 1)
        return (grams[*state, word] + weight * chance(state[1:], word)) / (grams[state] + weight)

    def score(text):
        state, log = ("<",) if order > 1 else (), 0.0
        for word in tokens(text)[1:]:
            while state and not grams[*state, word]:
                log += math.log10(weight / (grams[state] + weight))
                state = state[1:]
            log += math.log10(chance(state, word))
            state = (*state, word)[-(order - 1):] if order > 1 and grams[word,] else ()
        return log

    df = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    got = {r.doc_id: r.score for r in language_model.score_texts(df, order=order).collect()}
    assert got == pytest.approx({i: score(text) for i, text, _ in rows})
    for state in [(), *(g for g in grams if len(g) < order and g[-1] != ">")]:
        assert sum(chance(state, word) for word in [*known, "never seen"]) == pytest.approx(1)


def test_equal_snippets_of_a_chunk_are_sent_once():
    texts = [b"The same words stand at the end of each of these letters, as always."] * 50
    cut = repeats.Snippets(texts, np.arange(50, 0, -1), 50, 8)
    once = repeats.Snippets(texts[:1], np.array([1]), 50, 8)
    assert len(cut.starts) == 50 * len(once.starts)
    # One text alone shares no anchor, so nothing of it would travel.
    assert cut.common.all() and not once.common.any()
    for each in (cut, once):
        each.keep(np.ones(len(each.anchors), bool))
    assert sorted(cut.parts) == sorted(once.parts) and set(cut.least) == {1}
