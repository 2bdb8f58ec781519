"""Words of whole texts as flat NumPy and Arrow arrays, and hashes of word windows.

A word is a run of characters other than the ASCII blanks U+0020 and U+0009 to U+000D.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers for window hashes, one per place in a window.
PLACES = np.random.default_rng(20240229).integers(1, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """Words of several texts, end to end: text i holds words ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word; each distinct word is hashed once."""
        values = self.distinct.cast(pa.binary()).to_pylist()
        table = np.fromiter(map(xxhash.xxh3_64_intdigest, values), dtype=np.uint64, count=len(values))
        return table[self.codes] if len(values) else np.zeros(0, np.uint64)


def split_words(texts: pa.Array) -> Words:
    """Split texts (no nulls) into words."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    starts = np.concatenate([[0], np.cumsum(real, dtype=np.int64)])[ends]
    encoded = flat.filter(pa.array(real)).dictionary_encode()
    return Words(starts, encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary)


def byte_hashes(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text (no nulls), for all texts at once.

    Each byte is multiplied by numbers of its place, and two such sums are mixed.
    Beyond the last place the numbers start again, each time multiplied anew.
    """
    texts = texts.cast(pa.large_binary())
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(size) - size
    if not size.sum():
        return np.zeros(len(size), np.uint64)
    first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first : first + size.sum()].astype(np.uint64) + np.uint64(1)
    place = np.arange(len(data)) - np.repeat(starts, size)
    if size.max() > 32:
        data *= mixed((place >> 5).astype(np.uint64)) | np.uint64(1)
    place &= 31
    out, filled = np.zeros((2, len(size)), np.uint64), size > 0
    for row, places in zip(out, (PLACES[:32], PLACES[32:]), strict=True):
        row[filled] = np.add.reduceat(data * places[place], starts[filled])
    return mixed(mixed(out[0]) + out[1])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values; element i starts at value i."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, np.uint64)
    for place in range(size):
        out += values[place : place + n] * PLACES[place]
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def whole_windows(words: Words, size: int) -> np.ndarray:
    """For each window start in the flat words, whether the window stays inside one text."""
    n = max(0, int(words.starts[-1]) - size + 1)
    inside = np.zeros(n, bool)
    if n:
        left = np.repeat(words.starts[1:], words.counts)[:n]
        inside = np.arange(n) + size <= left
    return inside
