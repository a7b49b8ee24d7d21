"""Language identification: known words first, then shorter and shorter character n-grams.

A word that the model knows is scored by its log frequency in each language. An unseen word is
scored by its longest character n-grams that the model knows. The scores of all words of a text add
up; the language with the highest sum wins.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import add_columns

#: Returned for texts without a letter.
UNDETERMINED = "und"
LONGEST = 5
LETTERS = re.compile(r"[^\W\d_]+")


class Scores(dict):
    """Row of ``table`` for each word; rows of unseen words are worked out when first asked for.

    ``table`` holds one log frequency for each language. Rows of unseen words are a cache that is
    emptied when it is full.
    """

    CACHE = 400_000

    def __init__(self, words: list[str], grams: dict[str, int], table: np.ndarray):
        super().__init__(zip(words, range(len(words))))
        self.words, self.grams, self.known = words, grams, len(table)
        self.table = np.vstack([table, np.zeros((self.CACHE, table.shape[1]), table.dtype)])
        self.used = self.known

    def __missing__(self, word: str) -> int:
        padded = f"<{word}>"
        for n in range(LONGEST, 0, -1):
            found = [g for i in range(len(padded) - n + 1) if (g := self.grams.get(padded[i:i + n])) is not None]
            if found:
                break
        row = self.used
        self.table[row] = self.table[found].mean(axis=0) if found else 0
        self.used += 1
        self[word] = row
        return row

    def of(self, words: list[str]) -> np.ndarray:
        """Summed scores of ``words`` for each language."""
        total = np.zeros(self.table.shape[1])
        for at in range(0, len(words), 100_000):
            part = words[at:at + 100_000]
            if self.used + len(part) > len(self.table):
                self.clear()
                self.update(zip(self.words, range(len(self.words))))
                self.used = self.known
            total += self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(axis=0)
        return total


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", documents_per_language: int = 500) -> dict:
    """Word and n-gram log frequencies of each language, from a bounded sample of labelled texts.

    About ``documents_per_language`` texts of each language are chosen by hash, so the model's size does not depend
    on the data's. Every word and n-gram of theirs is kept. Rows without text or language are ignored; repeated texts are chosen
    or left out together. Without any labelled text the model knows no language.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {"languages": [], "words": [], "grams": {}, "table": np.zeros((0, 0), np.float32)}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, documents_per_language / n))])
    chosen = labelled.where(F.abs(F.xxhash64("text") / F.lit(2.0**63)) <= share[F.col("lang")])
    words = (
        chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("gram")).where("gram != ''")
        .groupBy("lang", "gram").agg(F.count("*").alias("n")).withColumn("kind", F.lit(0))
    )
    padded = F.concat(F.lit("<"), "gram", F.lit(">"))
    pieces = F.expr(f"""flatten(transform(sequence(1, {LONGEST}), n ->
        transform(sequence(1, greatest(length(padded) - n + 1, 1)), i -> struct(n as kind, substring(padded, i, n) as gram))))""")
    grams = (
        words.withColumn("padded", padded).select("lang", "n", F.explode(pieces).alias("piece"))
        .where(F.length("piece.gram") == F.col("piece.kind"))
        .groupBy("lang", F.col("piece.gram").alias("gram"), F.col("piece.kind").alias("kind")).agg(F.sum("n").alias("n"))
    )
    per_kind = Window.partitionBy("lang", "kind")
    kept = (
        words.select("lang", "gram", "kind", "n").unionByName(grams)
        .withColumn("total", F.sum("n").over(per_kind)).toPandas()
    )
    languages = sorted(sizes)
    kept["column"] = kept["lang"].map({k: i for i, k in enumerate(languages)})
    totals = np.ones((LONGEST + 1, len(languages)))
    totals[kept["kind"], kept["column"]] = kept["total"]
    entries = kept[["kind", "gram"]].drop_duplicates().sort_values(["kind", "gram"]).reset_index(drop=True)
    at = kept.merge(entries.reset_index(), on=["kind", "gram"])
    # What a language never shows counts as half an occurrence there.
    table = np.log(0.5 / totals)[entries["kind"]]
    table[at["index"], at["column"]] = np.log(at["n"] / at["total"])
    n_words = int((entries["kind"] == 0).sum())
    return {
        "languages": languages,
        "words": entries["gram"][:n_words].tolist(),
        "grams": {g: n_words + i for i, g in enumerate(entries["gram"][n_words:])},
        "table": table.astype(np.float32),
    }


def identify(df: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text alone.

    ``score`` is the probability of the language among those learned, if all are as likely
    beforehand. A text that is null or has no letter is ``und`` with score 0, as is every text when
    the model knows no language. Ties go to the first language by name. Columns of ``df`` with the
    two names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # its size is bounded by fit()
    cached: list[Scores] = []

    def predict(value: str | None) -> tuple[str, float]:
        found = LETTERS.findall(value.lower()) if value else []
        languages = shared.value["languages"]
        if not languages or not any(c.isalpha() for w in found for c in w):
            return UNDETERMINED, 0.0
        if not cached:
            cached.append(Scores(*(shared.value[k] for k in ("words", "grams", "table"))))
        sums = cached[0].of(found)
        best = int(sums.argmax())
        return languages[best], float(1 / np.exp(sums - sums[best]).sum())

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        pairs = [predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.float64())],
            ["lang_pred", "score"])

    return add_columns(df, predicted.asNondeterministic()(F.col(text)), "lang_pred", "score")
