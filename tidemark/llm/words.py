"""Vectorised word splitting and hashing of text batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashes are 64-bit polynomials over bytes (and over words for
word sequences), so the hash of any span comes from two prefix sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes hashed at once; keeps temporary arrays small for any text length.
PIECE_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets of its texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    buffer = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return buffer[ends[0]: ends[-1]], ends - ends[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of an odd base modulo 2^64, and their inverses."""
    out = []
    for b in (base, pow(base, -1, 2**64)):
        steps = np.full(max(count, 1), b, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Words:
    """Words of a batch of texts: byte spans in ``data`` and, per text, its range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.empty(len(self.starts), np.uint64)
        up = down = np.zeros(0, np.uint64)
        low = 0
        while low < len(out):
            at = self.starts[low]
            high = max(low + 1, int(np.searchsorted(self.ends, at + PIECE_BYTES)))
            size = int(self.ends[high - 1] - at)
            if size + 1 > len(up):
                up, down = powers(_BYTE_BASE, size + 1)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data[at: at + size]] * up[:size], out=sums[1:])
            s, e = self.starts[low:high] - at, self.ends[low:high] - at
            out[low:high] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
            low = high
        return out


def split_words(texts: pa.Array, lower: bool = False, is_space: np.ndarray = IS_SPACE) -> Words:
    """Find the words of every text in a string array; ``lower`` lower-cases A-Z in them."""
    data, offsets = text_buffer(texts)
    if lower:
        data = LOWER[data]
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~is_space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = solid[:-1], solid[1:]
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; entry i starts at word i."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(_WORD_BASE, len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up, out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[:count])


def inside_one_text(first: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of the first ``count`` words start a run of ``length`` words within their text."""
    last = np.repeat(first[1:], np.diff(first))[:count]
    return np.arange(count) + length <= last


def spelled(ids: np.ndarray, begins: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of the words in a text, joined, and where each one's begin, closed by their number.

    ``ids`` and ``begins`` hold the same for distinct words; ``place`` tells which of them each word is.
    """
    sizes = np.diff(begins)[place]
    ends = np.append(0, np.cumsum(sizes))
    source = np.repeat(begins[place] - ends[:-1], sizes)
    source += np.arange(len(source))
    return ids[source], ends
