"""Vectorised words and rolling hashes over the UTF-8 bytes of Arrow text columns.

All functions work on a slice of documents laid end to end: ``data`` holds the
bytes of the slice and ``offsets`` the start of each document in it, with the
end of the last one. Words and windows never cross a document's end. Memory is
proportional to the slice, which holds at most ``SLICE_BYTES`` of text unless a
single document is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)

_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is True for the bytes outside the given closed ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


# Words are runs of bytes that are not ASCII white space.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
# Words are runs of ASCII digits, lower-case letters and all non-ASCII bytes.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text each.

    Yields the rows, their text bytes and the offsets. A null text has no bytes.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, starts, values = texts.buffers()
    size = 8 if wide else 4
    at = np.frombuffer(starts, np.int64 if wide else np.int32, len(texts) + 1, texts.offset * size).astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each document's first word.

    The third array has one more entry than there are documents.
    """
    inside = word_bytes[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[filled] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[filled[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits, and their order, look random."""
    out = values ^ (values >> np.uint64(31))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(32)
    return out


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("_POWERS", _BASE), ("_INVERSES", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _POWERS[:n], _INVERSES[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of values, equal for equal runs anywhere."""
    powers, inverses = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + lengths)


class Recurrences:
    """Tells in constant time whether two runs of the given values are equal."""

    def __init__(self, values: np.ndarray):
        self.powers, self.inverses = _powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:-1], out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """A hash of each run of ``width`` values."""
        count = max(len(self.sums) - width, 0)
        return (self.sums[width:] - self.sums[:count]) * self.inverses[:count]

    def same(self, left: np.ndarray, right: np.ndarray, width: np.ndarray) -> np.ndarray:
        """Whether the ``width`` values from ``left`` and from ``right`` on are equal; ``left`` comes first."""
        return (self.sums[left + width] - self.sums[left]) * self.powers[right - left] == self.sums[right + width] - self.sums[right]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in each span."""
    return run_hashes(_BYTE_VALUES[data], starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def rolling(values: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive values, by repeated doubling."""
    if len(values) < k:
        return np.zeros(0, np.uint64)
    whole, length = None, 0
    part, width = values, 1
    while length < k:
        if k & width:
            if whole is None:
                whole, length = part, width
            else:
                n = len(values) - length - width + 1
                whole = whole[:n] * np.uint64(pow(_BASE, width, 1 << 64)) + part[length : length + n]
                length += width
        if length < k:
            n = len(part) - width
            part = part[:n] * np.uint64(pow(_BASE, width, 1 << 64)) + part[width:]
            width *= 2
    return mixed(whole)


def sliding(values: np.ndarray, width: int, better=np.minimum) -> np.ndarray:
    """Minimum (or maximum) of each run of ``width`` values, by repeated doubling."""
    if len(values) < width:
        return values[:0]
    out, done = values, 1
    while done * 2 <= width:
        out = better(out[:-done], out[done:])
        done *= 2
    if done < width:
        out = better(out[: len(values) - width + 1], out[width - done :])
    return out


def window_starts(firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a window of ``width`` items fits into its document.

    ``firsts`` gives each document's first item; returns the positions and, for
    each, the document's index.
    """
    counts = np.maximum(np.diff(firsts) - width + 1, 0)
    docs = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
    return firsts[:-1][docs] + within, docs


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for the positions below ``length`` that any of the spans holds."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def listed(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row of each element of a column of lists of structs, and the elements' fields.

    Null lists have no elements.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    elements = column.flatten()
    fields = {f.name: elements.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(elements.type)}
    return np.repeat(np.arange(len(lengths)), lengths), fields


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, kept: np.ndarray) -> list[bytes]:
    """The words of each document that ``kept`` marks, joined by single spaces."""
    kept = np.flatnonzero(kept)
    of = np.searchsorted(firsts, kept, side="right")
    last = np.ones(len(kept), bool)
    last[:-1] = of[1:] != of[:-1]
    # Each word but a document's last takes the byte after it along, as its space.
    spaced = np.append(data, np.uint8(0x20))
    spaced[ends[kept[~last]]] = 0x20
    lengths = ends[kept] - starts[kept] + ~last
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    taken = np.repeat(starts[kept] - bounds[:-1], lengths) + np.arange(bounds[-1])
    text = spaced[taken].tobytes()
    cuts = bounds[np.searchsorted(kept, firsts)].tolist()
    return [text[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
