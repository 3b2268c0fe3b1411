"""The corpus operators with production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    archives,
    classifier,
    decontamination,
    extraction,
    interactions,
    licenses,
    neardup,
    packing,
    pii,
    quality,
    secrets,
    tokens,
    whitening,
)
from roadpulse.llm.tables import keep, read
from roadpulse.session import work_dir


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the quality verdict of every document."""
    judged = quality.judge(read(spark, folder, "documents"), carry=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    found = licenses.scan(read(spark, folder, "documents"), carry=["doc_id"])
    label = lambda *hits: F.array_join(F.array_sort(F.array_distinct(F.flatten(F.array(*[
        F.coalesce(F.transform(h, lambda x: x["label"]), F.array().cast("array<string>")) for h in hits])))), ",")
    count = lambda hits: F.coalesce(F.size(hits), F.lit(0)).cast("bigint")
    start = F.transform("names", lambda x: x["start"].cast("bigint"))
    return found.select(
        "row.doc_id", "n_words", F.when(F.col("names").isNull(), F.lit(0)).otherwise(count("names")).cast("bigint").alias("n_base"),
        F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
        label("names").alias("base_labels"), label("names", "notices").alias("labels"),
        F.coalesce(F.array_max(F.transform(F.concat("names", "notices"), lambda x: x["score"])), F.lit(0.0)).alias("score"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by pattern and by randomness."""
    found = secrets.find(read(spark, folder, "documents"), carry=["doc_id"])
    kinds = (*[k for k, *_ in secrets.KINDS], "random")
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{kinds[k]}")
    return found.select("row.doc_id", count(0), count(1), count(2),
                        F.sha2(secrets.written(F.col("found"), kinds), 256).alias("base_sha256"),
                        secrets.written(F.col("spans"), kinds).alias("spans"))


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context of 512 tokens."""
    counted = tokens.count_tokens(read(spark, folder, "documents"), tokenizer_file(), carry=["doc_id"])
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, each window in the corpus's own mixture of sources."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer_file(), carry=["doc_id"])
    return pieces.select("row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: pattern counts, and all spans with those of repeated mentions."""
    found = pii.find(read(spark, folder, "documents"), carry=["doc_id"])
    names = F.array(*[F.lit(k) for k in pii.KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{pii.KINDS[k]}")
    counts = [count(k) for k in range(len(pii.KINDS))]
    return found.select("row.doc_id", *counts, F.sha2(written("found"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share they cover."""
    found = decontamination.matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"), carry=["doc_id"])
    return found.select("row.doc_id", "item_id", "n_common", "n_words", (F.col("n_common") / F.col("n_words")).alias("coverage"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id, which is kept."""
    grouped = keep(neardup.group(read(spark, folder, "documents"), carry=["doc_id"]).select(
        "row.doc_id", "n_shingles", "group"), "near-duplicates")
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group").select("doc_id", "n_shingles", "component_id",
                                                  (F.col("doc_id") == F.col("component_id")).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = extraction.extract(read(spark, folder, "pages"), carry=["page_id", "url"])
    return texts.select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from archives written here, equal payloads stored once."""
    path = work_dir(spark, "archives")
    archives.write(read(spark, folder, "pages"), path)
    return archives.read(spark, path).where("record_type <> 'quarantined'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model of four fifths of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    scored = classifier.classify(read(spark, folder, "documents"), read(spark, folder, "labels"), held_out, carry=["doc_id"])
    return scored.select("row.doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every source, in every order of applying them."""
    return interactions.audit(read(spark, folder, "documents"), read(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components, at unit variance."""
    found = whitening.whiten(read(spark, folder, "embeddings"), carry=["vec_id"])
    return found.select("row.vec_id", "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"),
                        "whitened", "explained", "identity_error")
