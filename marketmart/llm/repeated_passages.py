"""Removal of long byte strings that occur earlier in the collection.

Of all strings of a given length, only the first occurrence stays.  Comparing every position with every
other needs a sorted array of all suffixes.  Here only a sample of positions is sorted: in every such string one
position is picked by the content alone, so equal strings pick the same one.  Spark's shuffle brings equal
picks together; the order of the strings around them follows from their common text on both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.shared_tokens import shared_tokens
from marketmart.llm.tables import read_table, stored
from marketmart.llm.words import mix, run_hashes, slices, text_bytes

PICK_BYTES = 32
SLICE_BYTES = 1 << 20
RUNS = "bucket int, keys binary, owners binary, starts binary, counts binary, bytes binary"
SPANS = "key bigint, owner bigint, start bigint, stop bigint"


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts`` and have ``counts`` numbers."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of neighbouring values begins."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = columns[0][1:] != columns[0][:-1] + 1
    for column in columns[1:]:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


class Picks:
    """The picked positions of texts laid end to end, and the string starts that each one stands for."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        self.raw, self.offsets = text_bytes(texts)
        grams, self.strings = run_hashes(self.raw, (min(PICK_BYTES, length), length))
        least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        width, wanted = 1, length - min(PICK_BYTES, length) + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            width += step
        inside = np.maximum(np.diff(self.offsets) - length + 1, 0)
        string = _ranges(self.offsets[:-1], inside)
        at = (least[string] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, np.int64)
        # The picks have the smallest hashes of their strings; mixed again, they spread evenly over the buckets.
        self.hashes = mix(grams[at[first]], 1)
        self.text = np.searchsorted(self.offsets, string[first], side="right") - 1
        self.starts, self.counts = string[first], np.diff(np.append(first, len(at)))


def _pick_sets(length: int):
    def sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for part in slices(batch, "text", SLICE_BYTES):
            picks = Picks(part.column("text"), length)
            edges = np.searchsorted(picks.text, np.arange(part.num_rows + 1))
            for i, owner in enumerate(part.column("owner").to_pylist()):
                yield owner, np.unique(picks.hashes[edges[i]:edges[i + 1]])

    return sets


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Which entries equal an earlier one."""
    order = np.argsort(hashes, kind="stable")
    ordered, again = hashes[order], np.zeros(len(hashes), dtype=bool)
    again[order[1:]] = ordered[1:] == ordered[:-1]
    return again


def _post(length: int, buckets: int):
    """Strings that may occur in other map tasks, and runs of those that occur earlier in this one."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                part = part.take(pa.compute.sort_indices(part, sort_keys=[("key", "ascending"), ("owner", "ascending")]))
                keys, owners = part.column("key").to_numpy(), part.column("owner").to_numpy()
                picks = Picks(part.column("text"), length)
                lists = part.column("tokens")
                of = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(lists).to_numpy())
                wide = np.isin(mix(picks.hashes + mix(picks.text.astype(np.uint64))),
                               mix(lists.flatten().to_numpy().view(np.uint64) + mix(of.astype(np.uint64))))
                order = np.argsort(picks.hashes, kind="stable")
                same = picks.hashes[order][1:] == picks.hashes[order][:-1]
                near = np.zeros(len(order), dtype=bool)
                near[order[1:][same]] = near[order[:-1][same]] = True
                string = _ranges(picks.starts[near], picks.counts[near])
                known = np.zeros(len(picks.raw) + 1, dtype=bool)
                known[string[_repeats(picks.strings[string])]] = True

                found = np.flatnonzero(known)
                text = np.searchsorted(picks.offsets, found, side="right") - 1
                first = _run_starts(found, text) if len(found) else found
                rows = [_row(0, keys, owners, text[first], found[first] - picks.offsets[text[first]],
                             np.diff(np.append(first, len(found))), None)] if len(found) else []
                if rows:
                    rows[0]["bucket"] = int(owners[0] % buckets)

                pick = np.repeat(np.flatnonzero(wide), picks.counts[wide])
                string = _ranges(picks.starts[wide], picks.counts[wide])
                string, pick = string[~known[string]], pick[~known[string]]
                first = _run_starts(string, pick) if len(string) else string
                counts = np.diff(np.append(first, len(string)))
                start, pick = string[first], pick[first]
                bucket = ((picks.hashes[pick] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(edges)).tolist():
                    own = order[edges[b]:edges[b + 1]]
                    text = picks.text[pick[own]]
                    rows.append(_row(b, keys, owners, text, start[own] - picks.offsets[text], counts[own],
                                     picks.raw[_ranges(start[own], counts[own] + length - 1)].tobytes()))
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("bucket", pa.int32())] + [(x, pa.binary()) for x in ("keys", "owners", "starts", "counts", "bytes")]))

    return post


def _row(bucket: int, keys: np.ndarray, owners: np.ndarray, text: np.ndarray, starts: np.ndarray, counts: np.ndarray,
         content: bytes | None) -> dict:
    return {"bucket": bucket, "keys": keys[text].tobytes(), "owners": owners[text].tobytes(),
            "starts": starts.astype(np.int64).tobytes(), "counts": counts.astype(np.int32).tobytes(), "bytes": content}


def _string_hashes(content: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings that begin at each start and at the counts - 1 places after it, a slice at a time."""
    part = np.cumsum(counts + length - 1) // SLICE_BYTES
    out = []
    for own in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(part)) + 1):
        sizes = counts[own] + length - 1
        piece = content[_ranges(starts[own], sizes)]
        out.append(run_hashes(piece, (length,))[0][_ranges(np.cumsum(sizes) - sizes, counts[own])])
    return np.concatenate(out)


def _later_ones(length: int):
    """Spans of string starts that are not the first with their content."""
    def later(table: pa.Table) -> pa.Table:
        out = []
        for known in (True, False):
            part = table.filter(pa.compute.equal(pa.compute.is_null(table.column("bytes")), known))
            keys, owners, starts, counts = (
                np.frombuffer(b"".join(part.column(name).to_pylist()), kind)
                for name, kind in (("keys", np.int64), ("owners", np.int64), ("starts", np.int64), ("counts", np.int32)))
            if known:
                out.append((keys, owners, starts, starts + counts))
                continue
            order = np.lexsort((starts, owners, keys))
            content = np.frombuffer(b"".join(part.column("bytes").to_pylist()), np.uint8)
            sizes = counts.astype(np.int64) + length - 1
            begin = (np.cumsum(sizes) - sizes)[order]
            keys, owners, starts, counts = keys[order], owners[order], starts[order], counts[order].astype(np.int64)
            hashes = _string_hashes(content, begin, counts, length)
            again = np.flatnonzero(_repeats(hashes))
            run = np.searchsorted(np.cumsum(counts), again, side="right")
            at = starts[run] + again - (np.cumsum(counts) - counts)[run]
            first = _run_starts(at, run) if len(at) else at
            size = np.diff(np.append(first, len(at)))
            out.append((keys[run[first]], owners[run[first]], at[first], at[first] + size))
        return pa.table({name: np.concatenate(x) for name, x in zip(("key", "owner", "start", "stop"), zip(*out), strict=True)})

    return later


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching (start, end) rows joined."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.column_stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]])


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                raw, offsets = text_bytes(part.column("text"))
                rows = []
                for i, (key, copy, spans) in enumerate(zip(*(part.column(x).to_pylist() for x in ("key", "copy", "spans")),
                                                           strict=True)):
                    text = raw[offsets[i]:offsets[i + 1]].tobytes()
                    if copy and len(text) >= length:
                        gone = np.array([[0, len(text)]])
                    else:
                        gone = merged(np.array([(x["start"], x["stop"] + length - 1) for x in spans or ()], np.int64))
                    edges = [0, *gone.ravel().tolist(), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    rows.append({"key": key, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(gone),
                                 "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("key", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    return cut


def remove_repeated(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Per row its key, n_bytes, n_removed, n_spans, kept_sha256 and ``kept``, the bytes that stay.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a row with a smaller
    key, or further up in the same text.  Strings are judged on the input and never span two texts.  Null
    texts count as empty.  Rows equal in key and text are one document and give equal results; texts
    that share a key are ordered by a hash.
    """
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = F.coalesce(text, F.lit(""))
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("key"),
                            F.xxhash64(whole).alias("owner"), whole.alias("text"))
    picks = shared_tokens(rows.select("owner", "text"), _pick_sets(length), lambda total, shared: shared > 0)
    firsts = stored(rows.groupBy("owner").agg(F.min("key").alias("key")), "first-texts")
    wanted = stored(firsts.join(picks.select("owner", "tokens"), "owner"), "shared-picks")
    spans = (rows.join(wanted.hint("shuffle_hash"), ["key", "owner"]).select("key", "owner", "text", "tokens")
             .dropDuplicates(["key", "owner"]).mapInArrow(_post(length, buckets), RUNS).groupBy("bucket").applyInArrow(_later_ones(length), SPANS)
             .groupBy("key", "owner").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    spans = stored(firsts.join(spans, ["key", "owner"], "left"), "repeated-spans")
    return (rows.join(spans.withColumn("first", F.lit(True)).hint("shuffle_hash"), ["key", "owner"], "left")
            .select("key", "text", F.col("first").isNull().alias("copy"), "spans")
            .mapInArrow(_cut(length), "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
            .withColumn(key, F.nullif("key", F.lit(-(1 << 63))))
            .select(key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"))


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of every document."""
    return remove_repeated(read_table(spark, location, "documents")).drop("kept")
