"""Words cut out of texts by their UTF-8 bytes, many documents at a time.

A word rule is a 256-byte translation table: bytes between words become
blanks, bytes that end a phrase become ``BREAK`` (which UTF-8 never uses), and
A to Z become a to z.  All bytes outside ASCII stay parts of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Stands between phrases and between documents.
BREAK = b"\xff"
_BLANK = 0x20


def word_rule(between: Iterable[int], breaks: Iterable[int] = ()) -> bytes:
    """The table for words that end at the bytes ``between`` and ``breaks``."""
    table = bytearray(range(256)).lower()
    for byte in between:
        table[byte] = _BLANK
    for byte in breaks:
        table[byte] = BREAK[0]
    return bytes(table)


#: Words are letters: runs of a-z, A-Z and everything outside ASCII.
LETTERS = word_rule([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Words are whatever stands between blanks and tabs; punctuation and line ends end a phrase.
PHRASES = word_rule([0x09], [*b".,;:!?", *range(0x0A, 0x0E)])


def coded_words(texts: list[bytes], rule: bytes) -> tuple[np.ndarray, pa.Array]:
    """All words of ``texts`` as numbers, and the different words they stand
    for.  Number 0 is a break; number i is word i - 1 of the second value."""
    joined = (BREAK + BREAK.join(texts)).translate(rule).replace(BREAK, b" \xff ")
    coded = pa.array(joined.split(), pa.binary()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.slice(1).cast(pa.string())


def grouped_texts(
    batches: Iterator[pa.RecordBatch], size: int = 4 << 20
) -> Iterator[tuple[tuple, list[bytes]]]:
    """Texts of many rows together, by the values of the other columns.

    A group is handed on when its texts reach ``size`` bytes, or all groups
    reach eight times that, so memory holds no more than that and one batch.
    Nulls count as empty texts.
    """
    held: dict[tuple, list[bytes]] = {}
    sizes: dict[tuple, int] = {}
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        others = [batch.column(n).to_pylist() for n in batch.schema.names if n != "text"]
        for key, text in zip(zip(*others), texts):
            text = text or b""
            held.setdefault(key, []).append(text)
            sizes[key] = sizes.get(key, 0) + len(text) + 1
            if sizes[key] >= size:
                del sizes[key]
                yield key, held.pop(key)
        if sum(sizes.values()) >= 8 * size:
            yield from held.items()
            held, sizes = {}, {}
    yield from held.items()
