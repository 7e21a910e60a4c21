"""Words of Arrow text columns as NumPy arrays, without a Python object per word.

White space is space and the five control characters from tab to carriage
return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = " \t\n\x0b\f\r"
BLOCK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows: ``(first row, row after the last, bytes, row starts)``.

    A run holds about ``limit`` bytes, or one longer text.  Null texts count as
    empty.  ``row starts`` has one entry more than the run has rows.
    """
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        last = min(last, n)
        yield row, last, data[at[row]:at[last]], at[row:last + 1] - at[row]
        row = last


class WordHasher:
    """Finds and hashes the words of text blocks.

    The hash is a polynomial over random byte codes, so all words of a block
    come from one running sum.  ``separators`` marks the bytes between words;
    ``fold`` hashes A-Z as a-z.
    """

    def __init__(self, separators: np.ndarray | None = None, fold: bool = True, piece: int = 1 << 16):
        if separators is None:
            separators = np.zeros(256, bool)
            separators[[ord(c) for c in SPACES]] = True
        self.separators = separators
        codes = np.arange(256, dtype=np.uint64)
        codes[65:91] += np.uint64(32 * fold)
        self.codes = mix(codes + np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        base = 0x5851F42D4C957F2D
        self.piece = piece
        self.base = base
        self.up = self._powers(base)
        self.down = self._powers(pow(base, -1, 1 << 64))

    def _powers(self, base: int) -> np.ndarray:
        steps = np.full(self.piece + 1, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    def spans(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte begin and end of each word, and each row's first word (one more entry than rows)."""
        n = len(data)
        if not n:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(starts), np.int64)
        gap = self.separators[data]
        before = np.empty(n + 1, bool)
        before[0] = True
        before[1:] = gap
        before[starts] = True
        after = np.empty(n + 1, bool)
        after[:n] = gap
        after[starts] = True
        begins = np.flatnonzero(~gap & before[:n])
        ends = np.flatnonzero(~gap & after[1:]) + 1
        return begins, ends, np.searchsorted(begins, starts)

    def hashes(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash per word."""
        out = np.empty(len(begins), np.uint64)
        i = 0
        while i < len(begins):
            j = int(np.searchsorted(ends, begins[i] + self.piece, "right"))
            if j <= i:
                out[i] = self._long_word(data[begins[i]:ends[i]])
                i += 1
                continue
            a, b = int(begins[i]), int(ends[j - 1])
            total = np.zeros(b - a + 1, np.uint64)
            np.cumsum(self.codes[data[a:b]] * self.up[:b - a], out=total[1:])
            out[i:j] = (total[ends[i:j] - a] - total[begins[i:j] - a]) * self.down[begins[i:j] - a]
            i = j
        return mix(out + (ends - begins).astype(np.uint64))

    def lines(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's hash without white space at its ends, its trimmed length, and each row's first line.

        Every row has a line more than it has newlines; blank lines have length 0.
        """
        begins, ends, _ = self.spans(data, starts)
        breaks = np.flatnonzero(data == 10)
        line_starts = np.sort(np.concatenate([starts[:-1], breaks + 1]), kind="stable")
        line_ends = np.sort(np.concatenate([starts[1:], breaks]), kind="stable")
        rows = np.arange(len(starts)) + np.searchsorted(breaks, starts)
        first, last = np.searchsorted(begins, line_starts), np.searchsorted(begins, line_ends) - 1
        used = np.flatnonzero(first <= last)
        hashes, lengths = np.zeros(len(line_starts), np.uint64), np.zeros(len(line_starts), np.int64)
        a, b = begins[first[used]], ends[last[used]]
        hashes[used] = self.hashes(data, a, b)
        lengths[used] = b - a
        return hashes, lengths, rows

    def _long_word(self, word: np.ndarray) -> np.uint64:
        total = 0
        for k in range(0, len(word), self.piece):
            part = word[k:k + self.piece]
            value = int((self.codes[part] * self.up[:len(part)]).sum(dtype=np.uint64))
            total = (total + value * pow(self.base, k, 1 << 64)) % (1 << 64)
        return np.uint64(total)

    def words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words and each row's first word (one more entry than rows)."""
        begins, ends, rows = self.spans(data, starts)
        return self.hashes(data, begins, ends), rows


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Arrow lists of ``counts`` items each, cut from ``values``."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of runs of ``counts`` items from ``starts``, one run after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)
