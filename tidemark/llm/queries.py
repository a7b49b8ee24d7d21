"""The corpus operations over the tables of a data folder, with the parameters used in production.

Each function takes ``(spark, data_dir)`` and gives one row for each document, unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language_id, language_model, mixing, packing, quality, repeats, secret_scan, sharding, simhash, whitening
from tidemark.llm.common import documents, word_count

SHARDS = 24


def fold(parts: int) -> Column:
    """Part of a document in a split of the corpus by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 24 shards whose row counts differ by one at most, with its place there."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    narrow = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(narrow, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes when sources are weighted 1, 2, 3, repeating."""
    docs = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mixing.copies_for_mix(docs, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = secret_scan.find_secrets(documents(spark, data_dir).select("doc_id", "text"))
    count = lambda kind: F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed("filter(secrets, s -> s.kind != 'format')"), 256).alias("base_sha256"), _listed("secrets").alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id that near-copies link it to."""
    found = simhash.document_components(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet").select("item_id", "text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in 13-word passages of the benchmark, and the items they are from."""
    found = decontamination.find_contamination(documents(spark, data_dir).select("doc_id", "text"), benchmark(spark, data_dir))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", (fold(3) == 1).alias("held_out"))
    model = language_id.fit(docs.where("not held_out"))
    return language_id.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the quality rules for every document, and whether it is like the trusted ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return quality.judge(docs, labels.where("quality = 1").select("doc_id")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six sevenths of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", (fold(7) != 2).alias("train"))
    return language_model.score_texts(docs).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when 50-byte passages of documents with smaller ids are removed."""
    left = repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every embedding on the four leading components, one row for each of them."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return whitening.whiten(vectors).select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in pieces of at most 4096 tokens, packed into sequences of that length."""
    pieces = packing.tokenize(documents(spark, data_dir).select("doc_id", "text"), packing.default_tokenizer())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
