"""Byte-pair encoding with a lexicon of frequent words.

The most frequent words of the corpus and their token ids are compiled into a
minimal acyclic transducer: words share their beginnings and their endings,
and the numbers met along a word's path add up to the word's place in the
table of ids.  Tasks get it as a broadcast and memory-map it from a file.
Any other word is merged pair by pair, so the lexicon never changes a result.
"""

from __future__ import annotations

import json
import mmap
import os
import struct
import tempfile
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import few_at_a_time

#: Words in the lexicon, and words a worker remembers with their ids at a time.
LEXICON_WORDS = 50_000
REMEMBERED_WORDS = 300_000

#: Token ids have at most so many bits.
BITS = 20
NO_RANK = 1 << 60
BYTES = [bytes([b]) for b in range(256)]

#: What counts as white space, as part of a character class.
WHITE_SPACE = r"\t-\r\x20\x85\p{Z}"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and text rules of a tokenizer file with word endings."""

    def __init__(self, settings: str):
        given = json.loads(settings)
        model = given["model"]
        self.ids: dict[str, int] = model["vocab"]
        # Each pair of ids, as one number, with its rank and the id it becomes.
        self.joined = {self.ids[a] << BITS | self.ids[b]: n << BITS | self.ids[a + b]
                       for n, (a, b) in enumerate(model["merges"])}
        self.ending = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in given["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        pattern = given["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", WHITE_SPACE))
        self.split = regex.compile(f"[^{WHITE_SPACE}]+").findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()

    def words(self, text: str) -> list[str]:
        """Words between white space in composed lower case.  A special token
        that stands exactly so in the text comes with a space before it."""
        if not any(token in text for token in self.special):
            return self.plain_words(text)
        parts = self.marks.split(text)
        return [w for n, part in enumerate(parts)
                for w in ([" " + part] if n % 2 else self.plain_words(part))]

    def plain_words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also parts words at four control characters.
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        return self.split(text) if odd else text.split()

    def merged(self, word: str) -> list[int]:
        """Token ids of one word: in each piece, the first pair of the lowest
        rank is joined until no pair has a rank."""
        if word.startswith(" "):
            return [self.special[word[1:]]]
        ids, joined = [], self.joined.get
        for piece in [word] if word.isalpha() else self.pieces.findall(word):
            # Visible ASCII characters stand for themselves.
            plain = piece.isascii() and piece.isprintable()
            letters = piece if plain else [self.letters[b] for b in piece.encode()]
            parts = [self.ids[c] for c in letters[:-1]]
            parts.append(self.ids[letters[-1] + self.ending])
            ranks = [joined(a << BITS | b, NO_RANK) for a, b in zip(parts, parts[1:], strict=False)]
            while ranks and (low := min(ranks)) != NO_RANK:
                i = ranks.index(low)
                parts[i] = low & (1 << BITS) - 1
                del parts[i + 1], ranks[i]
                if i:
                    ranks[i - 1] = joined(parts[i - 1] << BITS | parts[i], NO_RANK)
                if i < len(ranks):
                    ranks[i] = joined(parts[i] << BITS | parts[i + 1], NO_RANK)
            ids += parts
        return ids


def compile_lexicon(entries: dict[str, list[int]]) -> bytes:
    """The transducer of words and their token ids as one block of bytes.

    Words come in order, so every branch that a new word leaves behind is
    complete and can be replaced by an equal one built before.
    """
    words = sorted((w.encode(), i) for w, i in entries.items())
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, words below, ((byte, state), ...))

    def close(path: list, depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in known:
                known[state] = len(states)
                states.append((final, final + sum(states[s][1] for _, s in arcs), tuple(arcs)))
            if path:
                path[-1][1][-1] = (path[-1][1][-1][0], known[state])

    path: list = [[0, []]]
    last = b""
    for word, _ in words:
        shared = len(os.path.commonprefix([last, word]))
        close(path, shared + 1)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([0, []])
        path[-1][0] = 1
        last = word
    close(path, 0)
    root = len(states) - 1

    first, finals, labels, targets, skips = [0], [], bytearray(), [], []
    for final, _, arcs in states:
        before = final
        for byte, target in arcs:
            labels.append(byte)
            targets.append(target)
            skips.append(before)
            before += states[target][1]
        finals.append(final)
        first.append(len(labels))
    ends = np.cumsum([0, *(len(i) for _, i in words)])
    tables = [first, finals, targets, skips, ends, [i for _, ids in words for i in ids]]
    head = struct.pack("<8i", root, *map(len, tables), len(labels))
    return head + b"".join(np.array(t, dtype="<i4").tobytes() for t in tables) + bytes(labels)


class Lexicon:
    """A compiled lexicon, memory-mapped from a file that goes with the task."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, *sizes, _ = struct.unpack_from("<8i", self.map)
        view, at, tables = memoryview(self.map), 32, []
        for size in sizes:
            tables.append(view[at : at + 4 * size].cast("i"))
            at += 4 * size
        self.first, self.finals, self.targets, self.skips, self.ends, self.ids = tables
        self.labels = at

    def get(self, word: str) -> list[int] | None:
        find, labels, first, targets, skips = self.map.find, self.labels, self.first, self.targets, self.skips
        state, place = self.root, 0
        for byte in word.encode():
            arc = find(BYTES[byte], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            place += skips[arc]
            state = targets[arc]
        return self.ids[self.ends[place] : self.ends[place + 1]].tolist() if self.finals[state] else None


class _Remembered(dict):
    """Words met so far with their ids as bytes: from the lexicon, else merged."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon

    def __missing__(self, word: str) -> bytes:
        ids = self.lexicon.get(word)
        if ids is not None:
            got = array("i", ids).tobytes()
        elif not word.isalpha() and len(pieces := self.vocabulary.pieces.findall(word)) > 1 and word[0] != " ":
            got = b"".join([self[p] for p in pieces])
        else:
            got = array("i", self.vocabulary.merged(word)).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = got
        return got


@lru_cache(maxsize=1)
def _remembered(settings: str, lexicon: bytes) -> _Remembered:
    """One for all tasks that a worker process runs with the same lexicon."""
    return _Remembered(Vocabulary(settings), Lexicon(lexicon))


def _count_words(batches: Iterator[pa.RecordBatch], settings, most: int) -> Iterator[pa.RecordBatch]:
    vocabulary, counts = Vocabulary(settings.value), Counter()

    def out(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())],
            ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(vocabulary.words(text.as_py() or ""))
        if len(counts) > 4 * most:
            yield out(counts.most_common(most))
            counts.clear()
    yield out(counts.most_common(most))


def frequent_words(docs: DataFrame, settings, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all documents.  Every task counts its whole
    texts and passes on its own most frequent ones, so a word that is rare
    everywhere may be ranked too low; encoding does not depend on it."""
    counted = docs.select(F.col("text").cast("string")).mapInArrow(
        partial(_count_words, settings=settings, most=most), "word string, n bigint")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [r.word for r in top.collect()]


def _encode(batches: Iterator[pa.RecordBatch], settings, lexicon, text: int) -> Iterator[pa.RecordBatch]:
    ids_of = _remembered(settings.value, lexicon.value)
    vocabulary = ids_of.vocabulary
    for batch in few_at_a_time(batches):
        rows = [b"".join([ids_of[w] for w in vocabulary.words(t.as_py() or "")])
                for t in batch.column(text)]
        ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))
        yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "token_ids"])


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``token_ids``, the token ids of the whole text.  A null or
    empty text has none.  A column of that name is replaced.

    ``tokenizer_file`` is read on the driver; tasks get its contents.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    settings, vocabulary = context.broadcast(text), Vocabulary(text)
    lexicon = context.broadcast(
        compile_lexicon({w: vocabulary.merged(w) for w in frequent_words(docs, settings)}))
    docs = docs.drop("token_ids")
    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(
        partial(_encode, settings=settings, lexicon=lexicon, text=docs.columns.index("text")), schema)


def _decode(batches: Iterator[pa.RecordBatch], settings, ids: int) -> Iterator[pa.RecordBatch]:
    tokens = np.array(Vocabulary(settings.value).tokens, dtype=object)
    for batch in few_at_a_time(batches):
        texts = [" ".join(tokens[row.values.to_numpy()].tolist()) if row.is_valid else None
                 for row in batch.column(ids)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the tokens of ``token_ids`` joined by one
    space, as a tokenizer file without a decoder reads them."""
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = encoded.sparkSession.sparkContext.broadcast(file.read())
    encoded = encoded.drop("decoded")
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(
        partial(_decode, settings=settings, ids=encoded.columns.index("token_ids")), schema)
