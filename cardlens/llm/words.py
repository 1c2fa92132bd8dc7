"""Words, word hashes and word runs of whole text columns, computed on Arrow batches with NumPy.

Texts are handled as UTF-8 bytes. A null text counts as empty. Hashes depend only on the bytes of a word, so every
executor and every run gets the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text is worked on in slices of about this many bytes, so that memory does not follow the size of a batch.
SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Words between white space (space and the control characters 9 to 13).
BLANK_SEPARATED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Words of letters and digits; every character outside ASCII counts as a letter.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_STEP = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GRAM = np.random.default_rng(21).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of several texts: ``first[d]`` to ``first[d + 1]`` are the words of text ``d``."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for runs of texts of about ``size`` bytes together."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
        end = min(len(column), max(end, begin + 1))
        yield begin, content[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        begin = end


def find_words(text: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Words of lower-cased texts; ``kind`` tells for each byte whether it belongs to a word."""
    text = LOWER[text]
    inside = kind[text]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(text)]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(text, starts, ends, np.searchsorted(starts, offsets))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def at_least(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            size = max(size, SLICE_BYTES + 1)
            for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    up, down = _Powers.at_least(len(words.text) + 1)
    sums = np.zeros(len(words.text) + 1, np.uint64)
    np.cumsum(_VALUES[words.text] * up[: len(words.text)], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def gram_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each text's runs among them.

    A text with fewer words, but at least one, gives a single run of all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    place = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    last = np.repeat(first[1:], runs)
    total = np.zeros(len(place), np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    short = bool((counts < size).any())
    for step in range(size):
        part = padded[place + step] * _GRAM[step]
        total += np.where(place + step < last, part, np.uint64(0)) if short else part
    return mix(total), bounds
