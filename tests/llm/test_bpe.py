"""Token ids against the tokenizers library, and the lexicon's round trip."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from marquee.llm import bpe
from marquee.llm.queries import tokenizer_path

TEXTS = [
    "Hello WORLD's don't 123 ½²x İstanbul ΑΣ Σ σας", None, "", " \n\t", "é 中文 \U0001f600!! \x00 ä́",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", "a\x1cb\x85c d\xa0e\x1ff", "w" * 5000,
    "the cat the dogs the cats " * 300, "'S it'll I'D !!??", "ﬁ Å Å ​ x᠎y",
]


@pytest.fixture(scope="module")
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return tokenizer_path()


def test_ids_and_text_equal_the_library(spark, documents, path):
    docs = documents(TEXTS).withColumnRenamed("bits", "token_ids")
    rows = bpe.decode(bpe.encode(docs, path), path).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    for row, text in zip(rows, TEXTS, strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode(documents([]), path).count() == 0


def test_lexicon_finds_its_words_and_no_others():
    entries = {w: [n, n + 1][: n % 3] for n, w in enumerate(
        ["tap", "taps", "top", "tops", "stop", "stops", "é", "a", "tapestry"])}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(entries))
    assert {w: lexicon.get(w) for w in entries} == entries
    assert [lexicon.get(w) for w in ["", "t", "tapes", "sto", "stopss", "z"]] == [None] * 6
    endings = {p + "ations": [1] for p in "abcdefgh"}
    apart = {p + p * 6: [1] for p in "abcdefgh"}
    assert len(bpe.compile_lexicon(endings)) < len(bpe.compile_lexicon(apart))
    assert bpe.Lexicon(bpe.compile_lexicon({})).get("a") is None
