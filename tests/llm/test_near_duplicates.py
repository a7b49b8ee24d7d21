"""Fingerprints, covering masks and components against brute force."""

from __future__ import annotations

import collections
import itertools
import random

import xxhash

from tidemark.llm import components, simhash


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, radius):
    """Smallest id of each connected group of (id, fingerprint)."""
    group = {i: i for i, _ in values}
    changed = True
    while changed:
        changed = False
        for (i, a), (j, b) in itertools.combinations(values, 2):
            if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return group


def test_fingerprints(spark):
    texts = [None, "", " \n ", "One", "one TWO", "a b c", "Été À la mer", "x y z " * 30_000, "a\x1cb \x85 c d e"]
    for t in texts:
        assert simhash.fingerprint_of((t or "").encode()) % 2**64 == brute_fingerprint(t)


def test_every_pair_within_the_radius_shares_a_mask():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(list(range(0, 64, 2)), radius)
        assert all(any(not m & sum(1 << b for b in bits) for m in masks)
                   for bits in itertools.combinations(range(0, 64, 2), radius))


def test_components_match_all_pairs(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = [(i, rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))) for i in range(260)]
    values += [(300 + i, values[i][1]) for i in range(40)]  # exact copies
    df = spark.createDataFrame([(i, simhash.signed(v)) for i, v in values], "doc_id long, fingerprint long")
    want = brute_components(values, 3)
    for crowded in (4_096, 3):
        got = {r.doc_id: r.component_id for r in simhash.near_duplicates(df, 3, crowded).collect()}
        assert got == want


def test_long_chains_join(spark):
    links = [(i + 1, i) for i in range(70)] + [(100, 101), (7, 7)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 71)}, 101: 100}


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(400)]
    near = " ".join(words[:200] + ["other"] + words[201:])
    rows = [(5, " ".join(words)), (3, near), (9, near), (9, near), (1, "quite different text of its own"),
            (None, "no id"), (None, "no id"), (7, None), (8, "")]
    df = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, unnamed string")
    kept = collections.Counter(r.doc_id for r in simhash.keep_one_of_each(df).collect())
    found = {r.doc_id: r.component_id for r in simhash.document_components(df).collect()}
    assert found[7] == found[8] == 7 and found[1] == 1
    assert kept == {None: 2, 1: 1, 7: 1, **{i: 1 for i in (3, 5, 9) if found[i] == i}}
    assert simhash.keep_one_of_each(df.where("false")).collect() == []
