"""Periodic runs in texts: stretches of words that repeat themselves, such as a menu copied forty times.

A run with period q is a stretch of at least twice q words in which words q apart are equal.  Each of
its words thus occurs twice in it.  Words that occur once in their segment can be in no run and split
the segment; the parts are counted again until nothing splits.  Few words survive that.  The survivors are
scanned at the lags where their phrases recur.  All runs are found, however long the period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.words import slices

# The shortest run, in words.
MIN_WORDS = 12
RUN_SCHEMA = "array<struct<start: long, length: long, period: long>>"


def split_by_frequency(words: np.ndarray, owners: np.ndarray, least: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Start and end of the segments, inside one owner each, in which every word occurs twice or more.

    Splitting also ends when a round removes less than a 64th of what it looked at: segments may then
    hold some single words, which the scan can deal with, but no text takes more than a few hundred rounds.
    """
    place, segment, done = np.arange(len(words)), owners, []
    while len(place):
        _, key, count = np.unique(segment * (int(words.max()) + 1) + words[place], return_inverse=True, return_counts=True)
        keep = count[key] > 1
        touched = np.zeros(int(segment.max()) + 1, dtype=bool)
        touched[segment[~keep]] = True
        if 64 * np.count_nonzero(~keep) < len(place):
            touched[:] = False
            keep[:] = True
        place, segment, again = place[keep], segment[keep], touched[segment[keep]]
        starts = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
        lengths = np.diff(starts, append=len(place))
        firsts, long = place[starts], lengths >= least
        ready = long & ~again[starts] if len(starts) else long
        done += zip(firsts[ready].tolist(), (firsts + lengths)[ready].tolist(), strict=True)
        segment = np.repeat(np.arange(len(starts)), lengths)
        again = np.repeat(long & ~ready, lengths)
        place, segment = place[again], segment[again]
    return done


class _Phrases:
    """For every position, numbers that are equal where the following 1, 2, 4, ... words are equal."""

    def __init__(self, words: np.ndarray, longest: int):
        self.n = n = len(words)
        self.levels = [np.unique(words, return_inverse=True)[1]]
        while 1 << len(self.levels) <= longest:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            ids = np.unique(last[: n - half] * np.int64(2 * n) + last[half:], return_inverse=True)[1]
            self.levels.append(np.concatenate([ids, np.arange(half) + n]))  # too near the end: equal to no other

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from a on equal those from b on, for a < b."""
        length = np.zeros(len(a), dtype=np.int64)
        for j in reversed(range(len(self.levels))):
            x, y = a + length, b + length
            same = (y < self.n) & (self.levels[j][np.minimum(x, self.n - 1)] == self.levels[j][np.minimum(y, self.n - 1)])
            length[same] += 1 << j
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before a equal those before b, for a < b."""
        length = np.zeros(len(a), dtype=np.int64)
        for j in reversed(range(len(self.levels))):
            x, y = a - length - (1 << j), b - length - (1 << j)
            same = (x >= 0) & (self.levels[j][np.maximum(x, 0)] == self.levels[j][np.maximum(y, 0)])
            length[same] += 1 << j
        return length


def scan_lags(words: np.ndarray, longest: int, least: int = MIN_WORDS) -> np.ndarray:
    """Rows of start, end and period for all runs in ``words``, of which none is longer than ``longest``.

    Lags below 8 are compared throughout.  A run with a period from 2g to 4g repeats some phrase of g
    words that begins at a multiple of g, so only the lags between such phrases are compared there.
    Deep inside a run with a period of g or less no such run can be, because two runs share fewer words than
    their periods have together.
    """
    phrases, found = _Phrases(words, longest), []

    def keep(starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> None:
        whole = ends - starts >= np.maximum(least, 2 * periods)
        found.append(np.unique(np.stack([starts, ends, periods], axis=1)[whole], axis=0))

    for lag in range(1, min(8, longest // 2 + 1)):
        equal = np.concatenate([[False], words[:-lag] == words[lag:], [False]])
        starts, ends = np.flatnonzero(equal[1:] & ~equal[:-1]), np.flatnonzero(equal[:-1] & ~equal[1:])
        keep(starts, ends + lag, np.full(len(starts), lag))
    size = 4
    while 4 * size <= longest:
        ids, n = phrases.levels[size.bit_length() - 1], len(words)
        known = np.sort(ids * np.int64(n) + np.arange(n))
        inside = np.zeros(n + 1, dtype=np.int64)
        for runs in found:
            deep = runs[(runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] > 10 * size)]
            np.add.at(inside, deep[:, 0] + 5 * size, 1)
            np.add.at(inside, deep[:, 1] - 5 * size, -1)
        at = np.arange(0, n, size)
        at = at[np.cumsum(inside)[at] == 0]
        first, last = (np.searchsorted(known, ids[at] * np.int64(n) + np.minimum(at + d * size, n)) for d in (2, 4))
        count = last - first
        a = np.repeat(at, count)
        b = known[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(a))] % n
        keep(a - phrases.common_before(a, b), b + phrases.common_after(a, b), b - a)
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period cover the same words; the smallest one is its period.
    return runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]


def periodic_runs(texts: list[list[bytes]], least: int = MIN_WORDS) -> list[np.ndarray]:
    """For each list of words, its runs as rows of start, length and period, by start and period."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], dtype=np.int64)
    firsts = np.cumsum([0, *map(len, texts)])
    result = [np.zeros((0, 3), np.int64)] * len(texts)
    segments = sorted(split_by_frequency(words, np.repeat(np.arange(len(texts)), np.diff(firsts)), least))
    if not segments:
        return result
    # The segments one after another, with a word of its own after each.
    starts, ends = np.array(segments).T
    lengths = ends - starts + 1
    offsets = np.cumsum(lengths) - lengths
    joined = np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
    row = words[np.minimum(joined, len(words) - 1)]
    row[offsets + lengths - 1] = len(numbers) + np.arange(len(lengths))
    runs = scan_lags(row, int(lengths.max()) - 1, least)
    begin = joined[runs[:, 0]]
    owner = np.searchsorted(firsts, begin, side="right") - 1
    for i in np.unique(owner).tolist():
        own = runs[owner == i]
        own = np.stack([begin[owner == i] - firsts[i], own[:, 1] - own[:, 0], own[:, 2]], axis=1)
        result[i] = own[np.lexsort((own[:, 2], own[:, 0]))]
    return result


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without the repeats: of every run, only the first period stays."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([w for w, covered in zip(words, np.cumsum(change[:-1]).tolist(), strict=True) if not covered])


def _finder(least: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(x or "").encode().split() for x in part.column("text").to_pylist()]
                found = periodic_runs(texts, least)
                runs = [[{"start": s, "length": n, "period": q} for s, n, q in x.tolist()] for x in found]
                kept = [_collapse(w, x).decode() for w, x in zip(texts, found, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(runs, kind), pa.array(kept, pa.string())],
                                                 names=["key", "runs", "collapsed"])

    return run


def find_periodic_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """Per row: key, ``runs`` (first word, length and period of each, by first word) and ``collapsed``.

    Words are separated by spaces, tabs and line breaks and compared as written.  A run has ``least`` words or
    more and is as long as its period allows.  ``collapsed`` is the text with only the first period of every
    run, its words joined by single spaces.  A null or empty text has no runs and collapses to an empty one.
    Long texts are searched whole, each in one task.  Null and repeated keys are kept, one row each; other
    columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(_finder(least), f"key {kind}, runs {RUN_SCHEMA}, collapsed string").withColumnRenamed("key", key)


def summarize_runs(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one, and digests of all runs and of the collapsed text, per row of
    ``find_periodic_runs``.  Of runs equally long, the first counts; without runs, its columns are null."""
    longest = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], F.signum(b["length"] - a["length"]).cast("int"))
                           .otherwise(F.signum(a["start"] - b["start"]).cast("int")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    best = F.get("longest", F.lit(0))
    return found.withColumn("longest", longest).select(
        *[c for c in found.columns if c not in ("runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
