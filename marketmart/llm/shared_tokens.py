"""Which tokens of each token set also occur in another one, for sets too many to compare in pairs.

Tokens are 64-bit hashes and travel in large binary values, one for each pair of map task and bucket,
so that Spark shuffles few rows.  A first exchange brings equal tokens together, a second one brings
the shared tokens back to their sets.  Tokens that several sets of one map task hold are known to be
shared at once: their sets learn it directly and only one copy of the token goes to its bucket, so a
token that very many sets hold loads no single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FLUSH_TOKENS = 1_000_000
BLOCKS = "bucket int, back boolean, owners binary, totals binary, sizes binary, tokens binary, shared binary"
SETS = "owner bigint, total int, tokens array<bigint>"

#: (owner id, its distinct sorted token hashes) for every row of a batch.
TokenSets = Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _join(values: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in values.to_pylist() if x), dtype=kind)


def _blocks(bucket_of_owner: np.ndarray | None, buckets: int, owner_ids: np.ndarray, totals: np.ndarray,
            owner: np.ndarray, tokens: np.ndarray, back: bool) -> Iterator[dict]:
    """Rows of BLOCKS for (owner number, token) pairs that are ordered by owner within each bucket.

    Pairs going back to their owners are dealt by owner, others by token.
    """
    if back:
        bucket = bucket_of_owner[owner]
        listed = np.bincount(owner, minlength=len(owner_ids))
        by_owner = np.argsort(bucket_of_owner, kind="stable")
        edges = np.searchsorted(bucket_of_owner[by_owner], np.arange(buckets + 1))
        order = np.lexsort((owner, bucket)) if len(owner) else owner
        at = np.concatenate([[0], np.cumsum(listed[by_owner])])
        tokens = tokens[order]
        for b in np.flatnonzero(np.diff(edges)).tolist():
            own = by_owner[edges[b]:edges[b + 1]]
            yield {"bucket": b, "back": True, "owners": owner_ids[own].tobytes(), "totals": totals[own].tobytes(),
                   "sizes": listed[own].astype(np.int32).tobytes(),
                   "tokens": tokens[at[edges[b]]:at[edges[b + 1]]].tobytes(), "shared": None}
        return
    bucket = _bucket(tokens, buckets)
    order = np.lexsort((owner, bucket))
    bucket, owner, tokens = bucket[order], owner[order], tokens[order]
    edges = np.searchsorted(bucket, np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        part = owner[edges[b]:edges[b + 1]]
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        yield {"bucket": b, "back": False, "owners": owner_ids[part[first]].tobytes(), "totals": None,
               "sizes": np.diff(np.append(first, len(part))).astype(np.int32).tobytes(),
               "tokens": tokens[edges[b]:edges[b + 1]].tobytes(), "shared": None}


def _rows(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("bucket", pa.int32()), ("back", pa.bool_())]
                       + [(x, pa.binary()) for x in ("owners", "totals", "sizes", "tokens", "shared")])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["tokens"] or b"") + len(row["owners"] or b"")
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _flush(owners: list[int], sets: list[np.ndarray], buckets: int) -> Iterator[dict]:
    if not owners:
        return
    ids = np.array(owners, dtype=np.int64)
    totals = np.array([len(s) for s in sets], dtype=np.int32)
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(ids)), totals)
    order = np.argsort(tokens, kind="stable")
    ordered = tokens[order]
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    alone = new & np.append(new[1:], True)
    known = np.zeros(len(tokens), dtype=bool)
    known[order[~alone]] = True
    yield from _blocks(_bucket(ids.view(np.uint64), buckets), buckets, ids, totals, owner[known], tokens[known], True)
    yield from _blocks(None, buckets, ids, totals, owner[~known], tokens[~known], False)
    shared = ordered[new & ~alone]
    edges = np.searchsorted(_bucket(shared, buckets), np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        yield {"bucket": b, "back": False, "owners": None, "totals": None, "sizes": None, "tokens": None,
               "shared": shared[edges[b]:edges[b + 1]].tobytes()}


def _spread(token_sets: TokenSets, buckets: int):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            seen, owners, sets, size = set(), [], [], 0
            for batch in batches:
                for owner, tokens in token_sets(batch):
                    if owner in seen:
                        continue
                    seen.add(owner)
                    owners.append(owner)
                    sets.append(tokens)
                    size += len(tokens)
                    if size >= FLUSH_TOKENS:
                        yield from _flush(owners, sets, buckets)
                        owners, sets, size = [], [], 0
            yield from _flush(owners, sets, buckets)

        yield from _rows(rows())

    return spread


def _find_shared(buckets: int):
    def find(table: pa.Table) -> pa.Table:
        back = table.column("back")
        passed, posted = table.filter(back), table.filter(pa.compute.invert(back))
        owners, sizes = _join(posted.column("owners"), np.int64), _join(posted.column("sizes"), np.int32)
        tokens, shared = _join(posted.column("tokens"), np.uint64), _join(posted.column("shared"), np.uint64)
        ids, number = np.unique(owners, return_inverse=True)
        owner = np.repeat(number, sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, int)
        if len(first):
            several = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
            several |= np.isin(tokens[first], shared)
            keep = np.repeat(several, np.diff(np.append(first, len(tokens))))
            tokens, owner = tokens[keep], owner[keep]
        used, owner = np.unique(owner, return_inverse=True)
        ids = ids[used]
        rows = _blocks(_bucket(ids.view(np.uint64), buckets), buckets, ids, np.zeros(len(ids), np.int32), owner,
                       tokens, True)
        return pa.concat_tables([passed, pa.Table.from_batches(_rows(rows)).cast(passed.schema)])

    return find


def _gather(enough: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    def gather(table: pa.Table) -> pa.Table:
        owners, totals = _join(table.column("owners"), np.int64), _join(table.column("totals"), np.int32)
        tokens, sizes = _join(table.column("tokens"), np.uint64), _join(table.column("sizes"), np.int32)
        ids, number = np.unique(owners, return_inverse=True)
        total = np.zeros(len(ids), dtype=np.int32)
        np.maximum.at(total, number, totals)
        owner = np.repeat(number, sizes)
        order = np.lexsort((tokens, owner))
        tokens, owner = tokens[order], owner[order]
        new = np.ones(len(tokens), dtype=bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
        tokens, owner = tokens[new], owner[new]
        keep = enough(total, np.bincount(owner, minlength=len(ids)))
        tokens, owner = tokens[keep[owner]], owner[keep[owner]]
        ends = np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.view(np.int64)))
        return pa.table({"owner": pa.array(ids), "total": pa.array(total), "tokens": lists})

    return gather


def shared_tokens(rows: DataFrame, token_sets: TokenSets,
                  enough: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """One row per owner: the size of its set, and those of its tokens that other owners hold too.

    ``enough`` takes the sizes and the numbers of shared tokens of many owners and says whose tokens
    are wanted; the others get an empty list.  An owner that comes up again must have the same set.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    back = (rows.mapInArrow(_spread(token_sets, buckets), BLOCKS)
            .groupBy("bucket").applyInArrow(_find_shared(buckets), BLOCKS))
    return back.groupBy("bucket").applyInArrow(_gather(enough), SETS)
