"""Vectorized text scanning: many texts as one array of UTF-8 bytes.

The functions work on blocks of about a megabyte, so intermediate arrays stay
in the processor's cache and memory is bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xBF58476D1CE4E5B9)
#: Keeps the first n bytes of an eight-byte load.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def byte_set(characters: str) -> np.ndarray:
    """A lookup table over bytes that is true for these ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode("ascii"))] = True
    return table


@dataclass
class Block:
    """Consecutive texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked."""
        return span_totals(per_byte, self.offsets[:-1], self.offsets[1:])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks; a NULL text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, so that every input bit reaches every output bit."""
    x ^= x >> np.uint64(32)
    x *= _FINAL
    x ^= x >> np.uint64(29)
    return x


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    return mix(left * _MULTIPLIER + right)


def span_totals(per_item: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums of ``per_item[start:end]`` for many spans."""
    running = np.zeros(len(per_item) + 1, dtype=np.int64)
    np.cumsum(per_item, out=running[1:])
    return running[end] - running[start]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, read eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = end - start
    out = mix(left.astype(np.uint64) * _MULTIPLIER)
    live, at = np.arange(len(start)), start
    while len(live):
        out[live] = combine(out[live], eight[at] & _FIRST_BYTES[np.minimum(left, 8)])
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def gram_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """64-bit hashes of every string of each of these ``lengths`` in ``data``, 8 bytes or more.

    Hashes of 8 bytes are joined to hashes of 16, 32 and so on; the last step
    joins two strings that overlap. ``lengths`` are in ascending order.
    """
    out, width = [], 8
    grams = np.zeros(0, dtype=np.uint64)
    if len(data) >= 8:
        grams = mix(np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,)).astype(np.uint64))
    for length in lengths:
        while width * 2 <= length:
            grams = combine(grams[:-width], grams[width:])
            width *= 2
        last = max(len(data) - length + 1, 0)
        out.append(grams[:last] if width == length else combine(grams[:last], grams[length - width :][:last]))
    return out


def joined_grams(items: np.ndarray, count: int) -> np.ndarray:
    """Hashes of every run of ``count`` consecutive item hashes."""
    grams, width = items, 1
    while width * 2 <= count:
        grams = combine(grams[:-width], grams[width:])
        width *= 2
    if width < count:
        grams = combine(grams[: len(items) - count + 1], grams[count - width :])
    return grams


def runs(block: Block, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of marked bytes; runs never cross from one text into the next."""
    if not len(inside):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    edges = block.offsets[1:-1]
    edges = edges[edges < len(inside)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    ends[before] = inside[before]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word."""
    return runs(block, ~_SEPARATOR[block.data])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes unchanged."""
    upper = (data >= 65) & (data <= 90)
    return data + upper.astype(np.uint8) * np.uint8(32)
