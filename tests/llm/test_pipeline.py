"""All stages over the sample and the odd-row tables."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, data_root, folder):
    data_dir = str(data_root / folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, data_dir).collect()
    known = {r.doc_id: r.text for r in docs.collect()}
    assert 0 < len({r.doc_id for r in out}) < len(known)
    assert all(known[r.doc_id] == r.text for r in out)
    sizes = [sum(r.shard == s for r in out) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1 and {r.slot for r in out} == set(range(max(sizes)))


def test_no_documents(spark, data_root, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet")).where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_documents_without_languages(spark):
    rows = [(1, "Plain text.", None), (2, "été", None), (3, "12 + 3 = 15", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.with_language(spark, docs, "").collect())) == rows[:2]
