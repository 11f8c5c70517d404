"""The operators applied to whole tables: each function takes the session and
the folder that holds the tables, and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    bpe,
    decontaminate,
    divergence,
    html,
    kdtree,
    languages,
    lines,
    merkle,
    phrases,
    quality,
    simhash,
    urls,
)
from marquee.llm.common import read_table


def simhash_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Each document's SimHash and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, location, "documents"))


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Each document without the lines that an earlier place already has."""
    cleaned = lines.dedupe_lines(read_table(spark, location, "documents").select("doc_id", "text"))
    return cleaned.withColumn("n_removed", F.coalesce(F.size("removed"), F.lit(0)))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Each document's quality score, learned from the labelled documents."""
    scored = quality.score_documents(
        read_table(spark, location, "documents"), read_table(spark, location, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= quality.REJECT_BELOW).cast("int"))


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontaminate.find_passages(
        read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"), "longest")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file, in ``folder`` or where TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document as token ids and back; digests stand for both."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_path()).drop("text")
    return bpe.decode(encoded, tokenizer_path()).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def fingerprinted_documents(spark: SparkSession, location: str) -> DataFrame:
    """Each document's Merkle fingerprint, held against the next document's and
    against that of the same text with its last quarter replaced."""
    pairs = merkle.with_edited_text(merkle.with_next_text(read_table(spark, location, "documents")))
    parts = pairs.select(
        "doc_id", "text", "edited", "next_text", F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        merkle.tree(F.col("text")).alias("tree"), merkle.tree(F.col("edited")).alias("edited_tree"),
        merkle.root(merkle.tree(F.col("next_text"))).alias("next_root"))
    parts = parts.withColumns({
        "root": merkle.root(F.col("tree")), "edited_root": merkle.root(F.col("edited_tree"))})
    parts = parts.withColumns({
        "nodes": merkle.nodes(F.col("text"), F.col("root")),
        "edited_nodes": merkle.nodes(F.col("edited"), F.col("edited_root")),
        "next_nodes": merkle.nodes(F.col("next_text"), F.col("next_root"))})
    return parts.select(
        "doc_id", "n_chars", "edited_sha256",
        merkle.fingerprint(F.col("root"), F.col("nodes")).alias("fingerprint"),
        merkle.fingerprint(F.col("edited_root"), F.col("edited_nodes")).alias("edited_fingerprint"),
        merkle.likeness(F.col("nodes"), F.col("edited_nodes")).alias("near_edited"),
        merkle.likeness(F.col("nodes"), F.col("next_nodes")).alias("near_next"),
        F.get(merkle.edited_branches(F.col("tree"), F.col("edited_tree")), F.lit(0))
        .alias("first_edit"))


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Each document's shard and slot, for 24 shards of nearly equal bytes."""
    placed = kdtree.assign_shards(read_table(spark, location, "documents"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


#: Which parts of which sites are known to be wanted.
URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
]


def judged_urls(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the company it keeps."""
    return urls.judge_urls(read_table(spark, location, "pages"), URL_RULES)


def extracted_pages(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_text(read_table(spark, location, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def collocations(spark: SparkSession, location: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, location, "documents"))


def document_languages(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """The language that each document's text is written in.  The pieces come
    from the multilingual rank file in ``folder`` or where TOKENIZER_DIR points."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return languages.identify_languages(
        read_table(spark, location, "documents"), languages.read_pieces(path))


def differing_sources(spark: SparkSession, location: str) -> DataFrame:
    """Per language how far its sources differ, and in which terms."""
    return divergence.audit_sources(read_table(spark, location, "documents"))
