"""Language identification with piece probabilities, over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all ways to put it together from pieces,
which a forward pass adds up without listing them; a text's is the product
over its words.  The probabilities are learned by expectation and
maximisation: the same pass, run from both ends, tells how often each piece is
expected to take part in the words of a language.

The work goes over different words, not over occurrences: counts of all words
per language are gathered once, and scoring looks at each word of a few
hundred documents once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import column, few_at_a_time, stored
from marquee.llm.words import LETTERS, coded_words, grouped_texts

#: Passes over the words when learning.
PASSES = 3
#: Occurrences that every piece is given in every language besides those seen.
UNSEEN = 0.1
#: Longer words are taken in parts of this many bytes.
LONGEST = 32
#: Words segmented at a time.
AT_ONCE = 1 << 14
_ROOT, _DEAD = 1, 0


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file (a base64 piece and its rank per line) that
    can be in a lower-case word; a leading blank marks the start of a word."""
    with open(path, "rb") as file:
        pieces = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
    single = [b" ", *(bytes([b]) for b in [*range(0x61, 0x7B), *range(0x80, 0x100)])]
    return sorted({p for p in pieces if re.fullmatch(rb" ?[a-z\x80-\xff]*", p)}.union(single) - {b""})


@lru_cache(maxsize=1)
def _automaton(joined: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A trie of the pieces, given with line ends between them: the symbol of
    each byte, the next state by state and symbol, and the piece that ends in a
    state, or -1."""
    symbols = np.zeros(256, np.int32)
    alphabet = [0x20, *range(0x61, 0x7B), *range(0x80, 0x100)]
    symbols[alphabet] = np.arange(1, len(alphabet) + 1)
    states: dict[bytes, int] = {b"": _ROOT}
    arcs, ends = [], {}
    for number, piece in enumerate(joined.split(b"\n")):
        for i in range(1, len(piece) + 1):
            if piece[:i] not in states:
                states[piece[:i]] = len(states) + 1
                arcs.append((states[piece[:i - 1]], symbols[piece[i - 1]], states[piece[:i]]))
        ends[states[piece]] = number
    following = np.full((len(states) + 1, len(alphabet) + 1), _DEAD, np.int32)
    at, by, to = np.array(arcs).T
    following[at, by] = to
    pieces = np.full(len(states) + 1, -1, np.int32)
    pieces[list(ends)] = list(ends.values())
    return symbols, following, pieces


def _parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words, each after a blank, and the parts to segment:
    the word that each belongs to, where it starts and how long it is."""
    listed = words.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b" " + b" ".join(listed), np.uint8)
    sizes = np.fromiter(map(len, listed), np.int64, len(listed)) + 1
    n = -(-sizes // LONGEST)
    word = np.repeat(np.arange(len(listed)), n)
    inside = LONGEST * (np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n))
    return data, word, (np.cumsum(sizes) - sizes)[word] + inside, np.minimum(LONGEST, sizes[word] - inside)


def _segment(data, start, size, automaton, chances, lang=None, weight=None):
    """Log probabilities of parts, by language: in all languages, or only in
    that of each part (``lang``).  With ``weight``, how often each part occurs,
    the second value is the expected number of times that each piece takes part
    in the words of each language."""
    symbols, following, pieces = automaton
    total = np.zeros((len(start), 1 if lang is not None else chances.shape[1]))
    expected = np.zeros(chances.size) if weight is not None else None
    by_size = np.argsort(size, kind="stable")
    for chosen in (by_size[i:i + AT_ONCE] for i in range(0, len(by_size), AT_ONCE)):
        its_size = size[chosen]
        longest = int(its_size[-1])
        ahead = np.zeros((longest + 1, len(chosen), total.shape[1]))
        ahead[0] = 1.0
        edges = []
        for i in range(longest):
            row = np.arange(np.searchsorted(its_size, i, side="right"), len(chosen))
            state = np.full(len(row), _ROOT)
            for j in range(i, longest):
                inside = its_size[row] > j
                row, state = row[inside], state[inside]
                state = following[state, symbols[data[start[chosen[row]] + j]]]
                alive = state != _DEAD
                row, state = row[alive], state[alive]
                if not len(row):
                    break
                piece = pieces[state]
                ends = piece >= 0
                to, piece = row[ends], piece[ends]
                if lang is None:
                    chance = chances[piece]
                else:
                    chance = chances[piece, lang[chosen[to]]][:, None]
                ahead[j + 1, to] += ahead[i, to] * chance
                if weight is not None:
                    edges.append((i, j + 1, to, piece, chance[:, 0]))
        found = ahead[its_size, np.arange(len(chosen))]
        total[chosen] = np.log(np.maximum(found, 1e-300))
        if weight is None:
            continue
        behind = np.zeros((longest + 1, len(chosen)))
        behind[its_size, np.arange(len(chosen))] = weight[chosen] / np.maximum(found[:, 0], 1e-300)
        cells, shares = [], []
        for i, j, to, piece, chance in reversed(edges):
            onward = chance * behind[j, to]
            behind[i, to] += onward
            cells.append(piece * chances.shape[1] + lang[chosen[to]])
            shares.append(ahead[i, to, 0] * onward)
        expected += np.bincount(np.concatenate(cells), np.concatenate(shares), minlength=chances.size)
    return total, expected


@dataclass
class Model:
    """Languages, the share of documents each has, and the probability of each
    piece in each of them."""

    langs: list[str]
    shares: np.ndarray
    joined: bytes
    chances: np.ndarray


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (lang,), texts in grouped_texts(batches):
        codes, words = coded_words(texts, LETTERS)
        counts = np.bincount(codes, minlength=len(words) + 1)[1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(words), pa.string()), words, pa.array(counts)], ["lang", "word", "n"])


def _expected(model: Model):
    """Task body: expected occurrences of pieces in counted words."""
    number = {lang: i for i, lang in enumerate(model.langs)}

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model.joined)
        sums = np.zeros(model.chances.size)
        for batch in batches:
            data, word, start, size = _parts(batch.column("word"))
            lang = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
            weight = column(batch, "n").astype(np.float64)
            sums += _segment(data, start, size, automaton, model.chances, lang[word], weight[word])[1]
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], ["cell", "expected"])

    return expect


def learn(labelled: DataFrame, pieces: list[bytes], passes: int = PASSES) -> Model:
    """Learn from all rows of ``text`` and ``lang``, neither of them null.  What
    reaches the driver is one number per piece and language."""
    seen = sorted(map(tuple, labelled.groupBy("lang").count().collect()))
    langs, n = [x for x, _ in seen], np.array([x for _, x in seen], np.float64)
    model = Model(langs, n / n.sum() if len(n) else n, b"\n".join(pieces),
                  np.full((len(pieces), len(langs)), 1 / len(pieces)))
    if not langs:
        return model
    words = stored(
        labelled.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, n bigint")
        .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words-by-language")
    for _ in range(passes):
        parts = words.mapInArrow(_expected(model), "cell bigint, expected double")
        found = parts.groupBy("cell").agg(F.sum("expected").alias("expected")).toPandas()
        sums = np.full(model.chances.size, UNSEEN)
        sums[found["cell"]] += found["expected"]
        sums = sums.reshape(model.chances.shape)
        model.chances = sums / sums.sum(axis=0)
    return model


def _judge(model: Model):
    """Task body: the likeliest language of each text, and how sure that is."""
    names = np.array([*model.langs, "und"], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model.joined)
        for batch in few_at_a_time(batches, 1000):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            codes, words = coded_words(texts, LETTERS)
            data, word, start, size = _parts(words)
            of_parts, _ = _segment(data, start, size, automaton, model.chances)
            of_words = np.zeros((len(words) + 1, len(model.langs)))  # row 0: a break counts nothing
            np.add.at(of_words, word + 1, of_parts)
            sums = np.log(model.shares) + np.add.reduceat(of_words[codes], np.flatnonzero(codes == 0))
            best = sums.argmax(axis=1)
            sure = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            letters = column(batch, "letters").astype(bool)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"),
                pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()),
                pa.array(np.where(letters, sure, 0.0))], ["doc_id", "held_out", "lang_pred", "score"])

    return judge


def held_out(doc_id: str) -> F.Column:
    """Whether a document, by its id, is never learned from: one in four."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """One row per document of ``docs`` (``doc_id, text, lang``): ``held_out``,
    ``lang_pred`` and ``score``, the probability of that language.

    Languages are learned from documents that have one and are not held out,
    and only from their texts.  Null texts and texts without a letter are
    ``und`` with score 0, as are all if there is nothing to learn from; repeated
    rows each get a row; ties go to the first language by name.
    """
    rows = docs.select("doc_id", "text", "lang", held_out("doc_id").alias("held_out"))
    model = learn(rows.where("not held_out and lang is not null and text is not null"), pieces)
    if not model.langs:
        return rows.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rows.select("doc_id", "text", "held_out", letters.alias("letters")).mapInArrow(
        _judge(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "held_out boolean, lang_pred string, score double")
