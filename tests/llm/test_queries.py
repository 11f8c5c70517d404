"""The query functions over small tables of made-up texts, against plain versions
of what their columns say; and the whole pipeline over sample tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from marquee.llm import queries

PASSAGE = "The river rose by nine feet in one night and took the old stone bridge with it down to the sea"
TEXTS = [
    f"It is said: {PASSAGE}. Nobody saw it.", "Only Two", None, "", "  \n\t ", f"Only two {PASSAGE[:60]} more",
    "Ünïcode wörds, 日本語 and emoji 🎉 too", "a b c d e f g h i j k l m n o p", "a b c d e f g h i j k l m n o p",
    f"{PASSAGE} {PASSAGE}", "word " * 3000 + PASSAGE, "It's the café at No. 12, isn't it?"]
ITEMS = [PASSAGE, "two", None, "", "only two", "nothing of this occurs here", "c d e f g h i j k l m n o",
         "A B", "d e", "f", "g h", "sea", "river"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    ids = range(3, 3 + len(TEXTS))
    pq.write_table(pa.table({
        "doc_id": pa.array(ids, pa.int64()), "text": pa.array(TEXTS, pa.string()),
        "lang": pa.array(["en"] * len(TEXTS)), "source": pa.array(["made up"] * len(TEXTS)),
        "n_chars": pa.array([None if t is None else len(t) for t in TEXTS], pa.int64())}),
        folder / "documents.parquet")
    pq.write_table(pa.table({
        "item_id": pa.array(range(len(ITEMS)), pa.int64()), "text": pa.array(ITEMS, pa.string())}),
        folder / "benchmark.parquet")
    return str(folder)


def by_id(df) -> list:
    return sorted(df.collect(), key=lambda r: r.doc_id)


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_passages(spark, location):
    rows = by_id(queries.benchmark_passages(spark, location))
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS, strict=True):
        words, hit, items = words_of(text), set(), []
        for item, item_text in enumerate(ITEMS):
            wanted = words_of(item_text)
            size = min(13, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
            at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            hit |= {i + k for i in at for k in range(size)}
            items += [str(item)] if at else []
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(items))
        assert row.items_sha256 == digest(",".join(sorted(items)))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_encoded_documents(spark, location):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for row, text in zip(by_id(queries.encoded_documents(spark, location)), TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.ids_sha256 == digest(" ".join(map(str, ids)))
        assert row.decoded_sha256 == digest(tokenizer.decode(ids, skip_special_tokens=False))


def test_fingerprinted_documents(spark, location):
    rows, texts = by_id(queries.fingerprinted_documents(spark, location)), [t or "" for t in TEXTS]
    prints = defaultdict(set)
    for row, text, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        moved = len(text) // 4
        edited = text[: len(text) - moved] + following[:moved]
        assert row.n_chars == len(text) and row.edited_sha256 == digest(edited)
        prints[text].add(row.fingerprint)
        prints[edited].add(row.edited_fingerprint)
        assert (row.near_edited == 1) == (edited == text) and (row.near_next == 1) == (following == text)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert all(len(p) == 1 for p in prints.values())
    assert len(set.union(*prints.values())) == len(prints)


def test_simhash_near_duplicates(spark, location):
    prints = []
    for text in TEXTS:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42)
                  for i in range(len(words) - size + 1)] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    for row, value, first in zip(by_id(queries.simhash_near_duplicates(spark, location)), prints, group, strict=True):
        assert (row.fingerprint, row.component_id) == (f"{value:016x}", first + 3)


def test_sharded_documents(spark, location):
    slots = defaultdict(list)
    for row, text in zip(by_id(queries.sharded_documents(spark, location)), TEXTS, strict=True):
        data = (text or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(data) + 8, zlib.crc32(data), "bytes")
        assert 0 <= row.shard < 24 and row.grown_shard is None
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline_keeps_what_its_stages_keep(spark, small):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small).cache()
        now = [r.doc_id for r in docs.select("doc_id").collect()]
        assert now and len(now) == len(set(now)) and set(now) <= before, name
        assert docs.columns[: len(columns)] == columns
        before = set(now)
    result = corpus_pipeline.run(spark, small)
    assert {r.doc_id for r in result.select("doc_id").collect()} == before
    assert result.where("text <> '' and size(token_ids) = 0").count() == 0
