"""Prepares a document corpus for training: each stage works on the documents
that the one before it kept.

Run it with ``run(spark, folder)``, where the folder holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, decontaminate, lines, quality, simhash
from marquee.llm.common import read_table, stored
from marquee.llm.queries import tokenizer_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.drop_poor(docs, read_table(spark, location, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Lines that occur earlier go, and with them documents of which nothing is left."""
    cleaned = lines.dedupe_lines(docs)
    emptied = F.col("removed").isNotNull() & (F.col("text") == "")
    return cleaned.where(~emptied).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Of every group of near copies, one document stays."""
    return simhash.keep_one(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents with benchmark passages in at least a twentieth of their words go."""
    return decontaminate.drop_contaminated(docs, read_table(spark, location, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Every document that is left, with its token ids."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to
    the shared work folder and read again by the next."""
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
