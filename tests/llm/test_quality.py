"""Quality rules against a plain count, and the learned score."""

from __future__ import annotations

import collections
import random
import re

from tidemark.llm import quality


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(spark):
    rng = random.Random(5)
    common, junk = "the of and été in to".split(), "buy#1 now$$ <b> off%".split()
    good = [" ".join(rng.choices(common + [f"w{rng.random()}"], k=60)) for _ in range(150)]
    bad = [" ".join(rng.choices(junk, k=60)) for _ in range(30)]
    odd = [None, "", " \n\x0b\x85 x", "a b c d e a b c d e", "one\ntwo\none\n \n \none \n\U0001f600 $", "z " * 9, "q r s t u v w " * 9_000,
           "a b c d e f a b c d e a b c d e"]
    texts = good + bad + odd
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(None, good[0], "old")], "doc_id long, text string, kept string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 150, 2)] + [(None,), (0,)], "doc_id long")
    out = quality.judge(df, trusted).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        counts = brute(good[0] if r.doc_id is None else texts[r.doc_id])
        assert tuple(r[c] for c in quality.COUNTS) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.kept and r.base_failed)
    scores = {r.doc_id: r.score for r in out}
    assert min(scores[i] for i in range(150)) > 0 > -0.07 > max(scores[i] for i in range(150, 180))
    assert quality.judge(df.where("false"), trusted).collect() == []
    assert {r.score for r in quality.judge(df, trusted.where("false")).collect()} == {0.0}
