"""Shuffling into shards of exact size, and mixing sources to target weights."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing, sharding

SCHEMA = "doc_id long, text string, source string, slot string, row int"


def table(spark, n=997, parts=7):
    rows = [(i if i % 50 else None, None if i % 11 == 0 else "x" * (i % 40) * (1 + 500 * (i == 5)), None if i % 3 else f"s{i % 4}", "old", 1)
            for i in range(n)]
    return spark.createDataFrame(rows + rows[:20], SCHEMA).repartition(parts).sortWithinPartitions("doc_id", "text")


@pytest.mark.parametrize("rows_per_cell", [100_000, 30])
def test_shards_are_exact_and_slots_gapless(spark, tmp_path, rows_per_cell):
    table(spark).write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    out = sharding.shuffle_into_shards(df, 5, rows_per_cell=rows_per_cell).collect()
    slots = collections.defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    sizes = sorted(map(len, slots.values()))
    assert len(out) == 1017 and sizes[-1] - sizes[0] <= 1 and len(sizes) == 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    key = lambda r: (str(r.doc_id), str(r.text), str(r.source))
    assert sorted(map(key, out)) == sorted(map(key, df.collect()))
    again = sharding.shuffle_into_shards(df, 5, rows_per_cell=rows_per_cell).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))


def test_shards_stay_when_files_are_split_anew(spark):
    """As when executors are lost between counting the rows and dealing them."""
    df = table(spark)
    plain = sorted(map(str, sharding.shuffle_into_shards(df, 5).collect()))
    out = sharding.shuffle_into_shards(df, 5)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        again = out.select("*")
        assert again.rdd.getNumPartitions() > 0 and sorted(map(str, again.collect())) == plain
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_few_and_no_rows(spark):
    df = table(spark, 3).limit(3).coalesce(1)
    assert sharding.shuffle_into_shards(df.where("false"), 4).collect() == []
    assert [r.shard for r in sharding.shuffle_into_shards(spark.range(2), 4).orderBy("shard").collect()] == [0, 1]


def test_matrix_rows_fill_the_shards():
    rows, room = np.array([5, 0, 12, 40, 1]), sharding.equal_parts(58, 4)
    matrix = np.array([sharding.matrix_row(i, rows, room, 3) for i in range(len(rows))])
    assert (matrix.sum(axis=1) == rows).all() and (matrix.sum(axis=0) == room).all()


def test_every_row_is_as_likely_in_every_shard():
    rows = np.array([3, 5])
    seen = np.array([sharding.matrix_row(0, rows, np.array([4, 4]), seed) for seed in range(4_000)])[:, 0]
    # Of 8 rows 3 are from the first partition: C(3,k) C(5,4-k) / C(8,4) send k of them to the first shard.
    assert np.bincount(seen, minlength=4) / 4_000 == pytest.approx([5 / 70, 30 / 70, 30 / 70, 5 / 70], abs=0.03)


def test_large_populations_follow_the_same_law():
    rng = np.random.default_rng(1)
    got = [sharding.large_hypergeometric(rng, 20, 50, 10) for _ in range(6_000)]
    want = np.random.default_rng(2).hypergeometric(20, 30, 10, 60_000)
    assert np.bincount(got, minlength=11) / 6_000 == pytest.approx(np.bincount(want, minlength=11) / 60_000, abs=0.025)
    huge = [sharding.large_hypergeometric(rng, 10**9, 4 * 10**10, 4 * 10**9) for _ in range(200)]
    assert np.mean(huge) == pytest.approx(10**8, rel=1e-4) and 5e3 < np.std(huge) < 1.3e4
    parts = sharding.split_rows(rng, np.array([2 * 10**9, 10**9]), 10**9)
    assert parts.sum() == 10**9


def fill(sizes, weights, total):
    """Targets by the rule itself: share, cap at three times the size, share the rest again."""
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        level = (total - sum(target[i] for i in range(len(sizes)) if i not in open_)) / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > 3 * sizes[i]}
        if not full:
            for i in open_:
                target[i] = level * weights[i]
            break
        for i in full:
            target[i] = 3.0 * sizes[i]
        open_ -= full
    return target


def test_targets_are_shared_until_none_is_above_its_limit(spark):
    sizes = [5000, 10, 2000, 0, 700, 30]
    rows = [(s if s < "f" else None, n) for s, n in zip("abcdef", sizes)]
    out = mixing.source_targets(mixing.cyclic_weights(spark.createDataFrame(rows, "source string, size long"))).collect()
    got = {r.source: r.target for r in out}
    assert [got[s if s < "f" else None] for s in "abcdef"] == pytest.approx(fill(sizes, [1, 2, 3, 1, 2, 3], sum(sizes)))


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(0)
    rows = [(int(i), int(n), ["a", "b", "c", None][int(rng.integers(4)) * (i % 3 > 0)], i)
            for i, n in enumerate(rng.lognormal(5, 1, 6_000).astype(int))]
    df = spark.createDataFrame(rows + rows[:50], "doc_id long, words long, source string, size int")
    out = mixing.copies_for_mix(df, F.col("words")).collect()
    assert len(out) == 6_050 and all(0 <= r.copies <= 3 for r in out)
    taken, targets = collections.Counter(), {}
    for r in out:
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in out))
    assert all(taken[s] == pytest.approx(t, rel=0.02) for s, t in targets.items())
    assert sorted(map(str, out)) == sorted(map(str, mixing.copies_for_mix(df.repartition(5), F.col("words")).collect()))
    mixed = mixing.mix(df, F.col("words"))
    assert mixed.columns == df.columns
    words = collections.Counter()
    for r in mixed.collect():
        words[r.source] += r.words
    assert all(words[s] == pytest.approx(t, rel=0.02) for s, t in targets.items())


def test_mix_of_odd_tables(spark):
    df = spark.createDataFrame([(None, None), (0, "a")], "words long, source string")
    assert [r.copies for r in mixing.copies_for_mix(df, F.coalesce("words", F.lit(0))).collect()] == [0, 0]
    assert mixing.copies_for_mix(df.where("false"), F.col("words")).collect() == []
