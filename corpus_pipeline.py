"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (session, documents, folder of tables). It works on
all that the stage before it kept, and its result is written before the next
one starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import decontamination, neardup, packing, quality, secrets
from roadpulse.llm.queries import tokenizer_file
from roadpulse.llm.tables import keep, read


def pass_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return quality.clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, with texts linked from a similarity of 0.8."""
    return neardup.distinct(docs, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.clean(docs, read(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secrets.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack(docs, tokenizer_file(), carry=["doc_id"]).select(
        "row.doc_id", "source", "start", "length", "ids", "sequence_id", "offset")


STAGES = [
    ("quality rules", pass_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder of tables."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
