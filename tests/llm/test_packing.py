"""Packing: exact token ids, gapless sequences, and the genetic algorithm against best fit alone."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import packing
from tidemark.llm.queries import packed_documents

#: Made up for the test: cases, contractions, joined marks, special tokens, accents, other scripts and white space.
ODD = ["Hello, World! it's don't I'M", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "ÅNGSTRÖM Å İstanbul ΣΑΣ.", "x y z\x1fw\t\n q",
       "price: $3,14!!! (a.b) C++?! 12th 3.", "日本語の文章。 مرحبا", "é É. ́ ,́", "...", "_a_ -b- 'S 'll", "", None, "word " * 9000]


def encoded(texts):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_ids_are_those_of_whole_texts(spark, sample_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sample_dir}/documents.parquet").select("text").collect()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = defaultdict(list)
    for r in packing.tokenize(df, packing.default_tokenizer(), longest=1000).orderBy("doc_id", "piece").collect():
        assert r.start == len(found[r.doc_id]) == 1000 * r.piece and 0 < r.length <= 1000
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert len(found[r.doc_id]) == r.start + r.length
    assert [found[n] for n in range(len(texts))] == encoded(texts)


def test_sample_table(spark, sample_dir):
    """Every piece is somewhere, sequences have no gaps, and there are hardly more than the tokens need."""
    rows, sequences = packed_documents(spark, sample_dir).collect(), defaultdict(list)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()}
    ids = dict(zip(texts, encoded(texts.values())))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *(a + b for a, b in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= packing.fewest(np.array([r.length for r in rows]), 4096) + 1


def test_several_blocks(spark):
    """Blocks leave no half-filled sequences between them; full pieces, repeated rows and other columns stay."""
    rng = np.random.default_rng(1)
    sizes = [*rng.integers(1, 60, 3000).tolist(), 100, 100]
    df = spark.createDataFrame([(n // 2, s, "x") for n, s in enumerate(sizes)], "id long, length long, Offset string")
    found = packing.pack(df, room=100, per_block=200).collect()
    fill = defaultdict(int)
    for r in found:
        fill[r.sequence_id] += r.length
    assert sorted(r.length for r in found) == sorted(sizes) and max(fill.values()) == 100
    assert len(fill) <= packing.fewest(np.array(sizes), 100) + 3
    assert packing.pack(df.limit(0)).collect() == [] and len(packing.pack(df.where("length = 100"), room=100).collect()) == 2


def test_sequences_put_pieces_together(spark):
    df = spark.createDataFrame([(1, "one two three"), (2, None), (3, "four")], "doc_id long, text string")
    found = packing.sequences(packing.pack(packing.tokenize(df, packing.default_tokenizer()))).collect()
    first, second, third = encoded(["one two three", "", "four"])
    ids = np.frombuffer(found[0].ids, "<u4").tolist()
    assert len(found) == 1 and sorted(ids) == sorted(first + second + third)


def test_evolution_beats_best_fit():
    """Sizes between a seventh and two thirds of a bin, for which best fit alone leaves bins half empty."""
    rng, gained = np.random.default_rng(7), 0
    for _ in range(5):
        sizes = rng.integers(20, 101, 500)
        first = packing.packed(np.argsort(-sizes, kind="stable"), sizes, np.full(len(sizes), -1), 150)
        best = packing.evolve(rng, sizes, [first], 150, packing.fewest(sizes, 150), 12, 300)[0]
        assert np.bincount(best, sizes).max() <= 150
        assert packing.fewest(sizes, 150) - 1 <= best.max() < first.max()


def test_fewest_is_a_lower_bound():
    assert packing.fewest(np.array([60, 60, 60]), 100) == 3
    assert packing.fewest(np.array([50, 50, 50]), 100) == 2
    assert packing.fewest(np.array([70, 70, 40, 40]), 100) == 3
    assert packing.fewest(np.array([10]), 100) == 1
