"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  A-Z are lower-cased; every other
character stays as it is.  The functions work on slices of Arrow batches, so a
task holds a few megabytes of text at a time, whatever its partition's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 8 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_random = np.random.default_rng(20240607)
BYTE_KEYS = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_POWERS = np.cumprod(np.full(64, _STEP))
_GRAM_KEYS = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, or those of binary values, in one array, and where
    each text starts (one more entry than texts).  Null texts are empty."""
    if pa.types.is_binary(texts.type):
        texts = texts.cast(pa.large_binary())
    elif pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text each; a
    longer text is a slice of its own."""
    for batch in batches:
        _, starts = raw_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(starts, starts[row] + size, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


@dataclass
class Words:
    """The words of some texts, in order.

    letters: lower-cased bytes of all words without the white space
    starts: where each word starts in ``letters`` (one more entry than words)
    first: index of each text's first word (one more entry than texts)
    """

    letters: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if len(self.starts) == 1:
            return np.zeros(0, np.uint64)
        lengths = self.lengths()
        place = np.arange(len(self.letters)) - np.repeat(self.starts[:-1], lengths)
        powers = _STEP_POWERS
        if (longest := int(lengths.max())) > len(powers):
            powers = np.cumprod(np.full(longest, _STEP))
        return mix(np.add.reduceat(BYTE_KEYS[self.letters] * powers[place], self.starts[:-1]))

    def array(self) -> pa.LargeBinaryArray:
        """The words as one Arrow array."""
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self.starts) - 1,
            [None, pa.py_buffer(np.ascontiguousarray(self.starts, np.int64)), pa.py_buffer(self.letters)])


def split_words(texts: pa.Array, lower: bool = True, breaks: np.ndarray = WHITE_SPACE) -> Words:
    """``breaks`` tells for each of the 256 byte values whether it separates words."""
    data, text_starts = raw_bytes(texts)
    if lower:
        data = _LOWER[data]
    space = breaks[data]
    begins = ~space
    begins[1:] &= space[:-1]
    heads = text_starts[:-1][np.diff(text_starts) > 0]  # a text's first character begins a word, whatever precedes it
    begins[heads] = ~space[heads]
    at = np.flatnonzero(begins)
    kept = np.cumsum(~space)
    starts = np.append(kept[at] - 1, kept[-1] if len(kept) else 0).astype(np.int64)
    return Words(data[~space], starts, np.searchsorted(at, text_starts))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every text's runs of ``size`` words, and the text of each.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives none.
    """
    hashes = words.hashes()
    counts = np.diff(words.first)
    ends = len(hashes) - size + 1
    grams = np.zeros(max(0, ends), np.uint64)
    for k in range(size):
        grams += hashes[k : k + len(grams)] * _GRAM_KEYS[k]
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(len(hashes)) + size <= words.first[1:][owner]
    grams, owners = mix(grams[whole[: len(grams)]]), owner[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        own = np.array([
            (hashes[words.first[i] : words.first[i + 1]] * _GRAM_KEYS[: counts[i]]).sum(dtype=np.uint64) + np.uint64(counts[i])
            for i in short], np.uint64)
        grams, owners = np.append(grams, mix(own)), np.append(owners, short)
        order = np.argsort(owners, kind="stable")
        grams, owners = grams[order], owners[order]
    return grams, owners
