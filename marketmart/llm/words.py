"""Word and shingle hashes of whole texts, computed for many documents at once with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z are lower-cased and everything else is taken as written. Hashes are 64-bit, depend only
on the bytes, and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Arrow's own pool keeps what is freed, and that adds up over the Python workers of a machine.
pa.set_memory_pool(pa.system_memory_pool())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, size=256, dtype=np.int64).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finalizer: equal inputs stay equal, different ones look random; one per seed."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended as longer inputs arrive."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            steps = np.full(size, _BASE, dtype=np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = _BASE_INVERSE
            self.down = np.cumprod(steps, dtype=np.uint64)
        return self.up, self.down


_powers = _Powers()


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts take about max_bytes; a longer text stands alone."""
    if batch.num_rows == 0:
        return
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    start, done = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more entry than texts)."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray, is_space: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the first word of each text (one more entry).

    ``is_space`` tells for each of the 256 byte values whether it separates words.
    """
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = ~is_space[raw]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word, given its byte start and end."""
    up, down = _powers.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[raw]] * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def run_hashes(raw: np.ndarray, widths: tuple[int, ...]) -> list[np.ndarray]:
    """For each width, the hash of every run of so many bytes, as written, by its start."""
    up, down = _powers.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
    return [mix((sums[w:] - sums[:-w]) * down[: max(0, len(raw) + 1 - w)]) if len(raw) >= w else sums[:0] for w in widths]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and the first word of each text (one more entry)."""
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_spans(raw, offsets)
    return hash_words(raw, starts, ends), first


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of width words.

    A text with fewer words has its whole word sequence as its only shingle; one without words (or
    a null) has none.
    """
    words, first = word_hashes(texts)
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        runs = mix(runs + words[i : i + n], width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            whole = np.zeros(1, dtype=np.uint64)
            for i in range(a, b):
                whole = mix(whole + words[i], b - a)
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
