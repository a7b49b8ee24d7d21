"""Secrets, benchmark passages and languages in whole texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language_id, secret_scan


def brute_spans(text):
    """Every pattern as stated, with the length checks afterwards."""
    out = []
    patterns = [
        ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    for rank, (kind, pattern, group, least) in enumerate(patterns):
        out += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(out)]


def test_secrets(spark):
    # All credentials here are made up by the generator below.
    rng = random.Random(1)
    token = lambda n, letters="0123456789abcdef": "".join(rng.choices(letters, k=n))
    texts = [f"é {rng.choice(['token', 'API_KEY', 'Passwd'])} = \"{token(40)}\" end" for _ in range(60)]
    texts += [None, "", "secret=token: abcdefghijklmnop", "passwordpassword=short", "AKIAAKIA" + "Z" * 9, "AKIA" + "Z" * 14,
              "aa " * 50_000 + token(16), f"lost {token(40)[:-2]}XY", "word-without-any-digit-at-all", "toKen=abcdefghijklmnop"]
    df = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string").withColumn("secrets", F.lit(1))
    out = secret_scan.find_secrets(df).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        assert [tuple(s) for s in r.secrets if s.kind != "format"] == brute_spans(texts[r.doc_id])
    assert secret_scan.find_secrets(df.where("false")).collect() == []


def test_learned_format_tells_credentials_from_other_tokens():
    rng = random.Random(2)  # made-up credentials: two letters, a dash, 20 digits
    make = lambda: "pk-" + "".join(rng.choices("0123456789", k=20))
    automaton = secret_scan.Automaton([make() for _ in range(300)])
    assert len(automaton.arcs[0]) == 1
    good = min(automaton.score(make()) for _ in range(50))
    assert good > 1 > max(map(automaton.score, ["pk-internationalisation1", "7f3kQz81LmNw02xYbV5t", "20 1 2 3 4 5 6"]))


def test_bare_credentials_stand_out_from_ordinary_words(spark):
    rng = random.Random(4)  # made-up credentials of 12 random characters, and made-up long words
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    credential = lambda: "".join(rng.choices(letters, k=12))
    word = lambda: "".join(rng.choices(["ation", "inter", "ment", "con", "able", "under", "stand", "ing"], k=4))
    texts = [f"password={credential()} for {word()} and {word()}." for _ in range(300)]
    bare = [credential() for _ in range(40)]
    texts += [f"{word()} {b}. {word()}" for b in bare]
    out = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = [texts[r.doc_id][s.start:s.end] for r in out for s in r.secrets if s.kind == "format"]
    assert len(set(found) & set(bare)) >= 36 and set(found) <= set(bare)


def brute_contamination(text, items, window=13):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hit, found = set(), set()
    for item, body in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in body or ""))
        size = min(window, len(own))
        for a in range(len(own) - size + 1 if own else 0):
            for b in range(len(words) - size + 1):
                if words[b:b + size] == own[a:a + size]:
                    hit |= set(range(b, b + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("words_per_block", [10**6, 25])
def test_contamination(spark, words_per_block):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choices("the of a Un été x1 rare".split(), k=n))
    items = [(i, some(rng.choice([1, 5, 13, 14, 30]))) for i in range(8, 14)] + [(2, None), (3, " ,. ")]
    items += [items[0]]
    bodies = [some(rng.choice([0, 3, 20, 60])) + "; " + rng.choice(items[:6])[1].upper() * rng.randint(0, 2) + ", " + some(9) for _ in range(60)]
    bodies += [None, "", items[3][1], "the " * 40_000]
    df = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string").withColumn("items", F.lit("old"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = decontamination.find_contamination(df, benchmark, words_per_block=words_per_block).collect()
    assert len(out) == len(bodies)
    for r in out:
        if r.doc_id < len(bodies) - 1:
            assert (r.n_words, r.n_hit, r["items"]) == brute_contamination(bodies[r.doc_id], items)
            assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)
    assert not any(r.n_hit for r in decontamination.find_contamination(df, benchmark.where("false")).collect())


def test_languages(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    model = language_id.fit(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1 and n_chars > 40")
    out = language_id.identify(held_out, model).collect()
    assert sum(r.lang == r.lang_pred for r in out) >= 0.97 * len(out)
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ !",), ("Q",), ("the " * 300_000,)], "text string")
    got = language_id.identify(odd, model).collect()
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and got[4].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got)
    untaught = language_id.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language_id.identify(odd, untaught).collect()} == {"und"}
