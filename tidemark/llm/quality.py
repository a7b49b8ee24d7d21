"""Quality of documents: counting rules, and likeness to a trusted collection.

Words and pairs of neighbours are hashed into a fixed number of buckets. One multinomial over the
buckets is counted from trusted documents, one from the whole corpus. A document's score is its mean
log-likelihood ratio between the two, so long and short documents are judged alike, and everything
below a threshold goes. All of it is DataFrame expressions.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, names_besides, stored

BUCKETS = 1 << 14
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words(text: Column) -> Column:
    """Words of a text; a plain separator splits much faster than a pattern."""
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text of every row by the counts of the rules and by ``grams``, its hashed words and word pairs.

    ``word_chars``: characters in words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``:
    lines with a word that equal an earlier line; ``n_repeat_words``: words in windows of five that the
    text has twice or more, the first included. Null and empty texts have no words.
    """
    own = names_besides(df, *COUNTS, "grams", text.lower())
    text = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    # Hashes of neighbours: pairs from words, fours from pairs two apart, fives from fours and a word.
    joined = "zip_with({0}, slice({1}, {2}, greatest(size({0}) - {3}, 0)), (a, b) -> xxhash64(a, b))".format
    cut = "slice({0}, 1, greatest(size({0}) - {1}, 0))".format
    rows = (
        df.select(F.struct(F.lit(0).alias("at"), *own).alias("row"), text.alias("text")).withColumn("words", words(F.col("text")))
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("w"),
        )
        .withColumn("pairs", F.expr(joined(cut("w", 1), "w", 2, 0)))
        .withColumn("fours", F.expr(joined(cut("pairs", 2), "pairs", 3, 0)))
        .withColumn("windows", F.expr(joined(cut("fours", 1), "w", 5, 0)))
    )
    # Most texts repeat no window; only the others are sorted to find where the repeats are.
    repeats = "size(array_distinct(windows)) < size(windows)"
    placed = rows.withColumn("sorted", F.expr(f"if({repeats}, sort_array(transform(windows, (h, i) -> struct(h, i))), null)"))
    places = placed.withColumn("places", F.expr("""
        sort_array(transform(filter(sequence(0, size(sorted) - 1), k ->
            (k > 0 and sorted[k].h = sorted[greatest(k - 1, 0)].h)
            or (k < size(sorted) - 1 and sorted[k].h = sorted[least(k + 1, size(sorted) - 1)].h)), k -> sorted[k].i))"""))
    repeated = f"""if(places is null, 0L, {WINDOW} + aggregate(sequence(1, size(places) - 1), 0L,
        (n, k) -> n + least({WINDOW}, places[k] - places[k - 1])))"""
    return places.withColumn("n_repeat_words", F.expr(repeated)).select(
        "row.*", *COUNTS, F.expr(f"transform(concat(w, pairs), h -> smallint(h & {BUCKETS - 1}))").alias("grams")).drop("at")


def learn_weights(measured: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", most_trusted: int = 20_000) -> list[float]:
    """Log ratio of trusted to corpus probability for each bucket.

    The corpus multinomial counts all rows of ``measured``; the trusted one those whose id is in the
    only column of ``trusted``, at most ``most_trusted`` ids, chosen by hash. That bounds the
    broadcast; the result has one number for each bucket. Without a trusted document all are 0.
    """
    ids = trusted.toDF("trusted id").dropna().distinct().orderBy(F.xxhash64("trusted id"), "trusted id").limit(most_trusted)
    counts = (
        measured.join(F.broadcast(ids), F.col(doc_id) == F.col("trusted id"), "left")
        .select(F.col("trusted id").isNotNull().cast("long").alias("trusted"), F.explode("grams").alias("bucket"))
        .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.count("*").alias("n")).collect()
    )
    good, every = sum(r.trusted for r in counts), sum(r.n for r in counts)
    weights = [0.0] * BUCKETS
    for r in counts:
        weights[r.bucket] = log((r.trusted + 1) / (good + BUCKETS)) - log((r.n + 1) / (every + BUCKETS)) if good else 0.0
    return weights


def judge(df: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = -0.07) -> DataFrame:
    """Replace the text of every row by the counts of the rules, ``base_failed``, ``score`` and ``kept``.

    A text fails the rules with fewer than 10 words or more than a fifth of them repeated; so null and
    empty texts fail. ``kept`` needs a ``score`` of ``threshold`` besides. Columns of ``df`` with these
    names are replaced. The texts are read once; their counts and hashed words and pairs are written.
    """
    measured = stored(measure(df, text), "measured")
    table = F.from_json(F.lit(json.dumps(learn_weights(measured, trusted, doc_id))), "array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda sum_, gram: sum_ + table[gram])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.withColumns({"base_failed": failed, "score": total / F.greatest(F.size("grams"), F.lit(1))}).drop("grams")
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    )
