"""Small tables for the operators, built by the tests."""

from __future__ import annotations

import pytest

#: Made up for the tests: columns as in the documents table, one of them extra.
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, bits string"


@pytest.fixture(scope="session")
def documents(spark):
    def build(texts, first=0):
        return spark.createDataFrame(
            [(i, t, "en", "made up", None if t is None else len(t), "extra")
             for i, t in enumerate(texts, first)], DOCUMENTS)

    return build
