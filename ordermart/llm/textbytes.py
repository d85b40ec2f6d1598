"""Words, lines and their hashes, straight from the bytes of an Arrow text column.

A document is never turned into Python strings here: its UTF-8 bytes are looked at with
numpy, a block of documents at a time, so counting and hashing cost a few nanoseconds a
byte.  White space is ASCII (space, tab, line ends), as in the pattern ``[^\\x20\\x09-\\x0D]+``.
Hashes have 64 bits; equal spans always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Documents are taken together up to this many bytes; a longer one forms its own block.
BLOCK_BYTES = 1 << 20
#: Bytes hashed at a time: working arrays hold eight bytes for each of them.
SEGMENT_BYTES = 1 << 18

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90),
                 np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES,
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows; NULL counts as empty.

    ``offsets`` has one entry more than the block has rows and starts at 0.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, "right")) - 1)
        end = min(end, len(column))
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that any of their bits can be used."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; none reaches across two documents."""
    inside = ~SPACE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    bounds = offsets[:-1][offsets[:-1] < len(data)]
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[bounds[bounds > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all lines, as ``text.split("\\n")`` gives them for each document."""
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([offsets[1:], breaks])
    return np.sort(starts, kind="stable"), np.sort(ends, kind="stable")


class SpanHasher:
    """Hashes of many byte spans at once, from running sums of a polynomial.

    The sum over a span times the inverse power at its start does not depend on where the
    span lies, so each byte is visited once, however the spans are cut.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self._grow(SEGMENT_BYTES + 1)

    def _grow(self, size: int) -> None:
        inverse = pow(self.BASE, -1, 1 << 64)
        self.powers = np.full(size, self.BASE, np.uint64)
        self.inverses = np.full(size, inverse, np.uint64)
        self.powers[0] = self.inverses[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        np.multiply.accumulate(self.inverses, out=self.inverses)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``starts`` and ``ends`` ascend, as those of words or lines do."""
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            low = int(starts[i])
            j = max(i + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, "right")))
            size = int(ends[j - 1]) - low
            if size >= len(self.powers):
                self._grow(size + 1)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum((data[low:low + size].astype(np.uint64) + np.uint64(1))
                      * self.powers[:size], out=sums[1:])
            s, e = starts[i:j] - low, ends[i:j] - low
            out[i:j] = mix((sums[e] - sums[s]) * self.inverses[s]
                           + (e - s).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            i = j
        return out

    def runs(self, data: np.ndarray, size: int) -> np.ndarray:
        """A hash for every run of ``size`` bytes."""
        if len(data) >= len(self.powers):
            self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        return mix((sums[size:] - sums[:-size]) * self.inverses[:len(data) - size + 1])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9FB21C651E98DF25) + words[k:len(words) - size + 1 + k]
    return mix(total)
