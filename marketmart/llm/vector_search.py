"""Exact top-k search by inner product, pruned with segment statistics from coarse to fine.

A vector is cut into segments.  With the mean m and standard deviation s of each segment of length n,
two vectors are at least sqrt(sum n * ((m - m')^2 + (s - s')^2)) apart, and so their inner product is
at most sum n * (m m' + s s').  Longer segments give a cheap and loose bound, shorter ones a tighter
one.  Only vectors whose bound still reaches a query's k-th best score get their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table

LEVELS = (4, 16)
QUERY_BLOCK = 16_384
FOUND = "query_id bigint, vec_id bigint, score bigint"


def integer_vectors(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """floor(256 * x) of each usable vector as float64 rows, and which rows are usable.

    Null vectors and those with null or non-finite components are not.  Shorter vectors are filled
    with zeros up to ``width`` (the longest, if not given); longer ones are cut, which leaves inner
    products with vectors of that width as they are.
    """
    column = column.cast(pa.large_list(pa.float64()))
    sizes = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    values = np.floor(256 * pa.compute.fill_null(flat, np.nan).to_numpy(zero_copy_only=False))
    width = int(sizes.max(initial=0)) if width is None else width
    rows = np.repeat(np.arange(len(column)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    usable = pa.compute.is_valid(column).to_numpy(zero_copy_only=False).copy()
    usable[rows[~np.isfinite(values)]] = False
    table = np.zeros((len(column), width))
    keep = at < width
    table[rows[keep], at[keep]] = np.where(np.isfinite(values[keep]), values[keep], 0)
    return table[usable], usable


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that an inner product of two summaries is the bound."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    scaled = [np.sqrt(p.shape[1]) * f(p, axis=1) for f in (np.mean, np.std) for p in parts if p.shape[1]]
    return np.stack(scaled, axis=1) if scaled else np.zeros((len(vectors), 1))


def keep_best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of (query number, id, score) triples the k best of each query; ties go to the smaller id."""
    query, ids, scores = found
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    return [query[best], ids[best], scores[best]]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 summaries: list[np.ndarray], best: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k best of each query after these vectors, given the best so far."""
    threshold = np.full(len(queries), -np.inf)
    full = np.bincount(best[0], minlength=len(queries)) >= k
    lowest = np.full(len(queries), np.inf)
    np.minimum.at(lowest, best[0], best[2])
    threshold[full] = lowest[full]
    alive = np.ones((len(queries), len(vectors)), dtype=bool)
    for segments, of_queries in zip(LEVELS, summaries, strict=True):
        rows = np.flatnonzero(alive.any(axis=0))
        bound = of_queries @ summary(vectors[rows], segments).T
        alive[:, rows] &= bound * (1 + 1e-9) + 1e-6 >= threshold[:, None]
    rows = np.flatnonzero(alive.any(axis=0))
    scores = queries @ vectors[rows].T
    q, r = np.nonzero(alive[:, rows] & (scores >= threshold[:, None]) & (query_ids[:, None] != ids[rows]))
    return keep_best([np.concatenate(x) for x in zip(best, [q, ids[rows][r], scores[q, r]], strict=True)], k)


def _searcher(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = [summary(queries, n) for n in LEVELS]
        step = 512
        best = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)] for _ in range(0, len(queries), step)]
        size = 32
        for batch in batches:
            vectors, usable = integer_vectors(batch.column(1), queries.shape[1])
            ids = batch.column(0).to_numpy(zero_copy_only=False)[usable]
            start = 0
            while start < len(ids):
                part = slice(start, start + size)
                for i in range(len(best)):
                    own = slice(i * step, (i + 1) * step)
                    best[i] = search_block(ids[part], vectors[part], query_ids[own], queries[own],
                                           [s[own] for s in summaries], best[i], k)
                start, size = start + size, min(4096, size * 4)
        for i, (q, ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids[q + i * step]), pa.array(ids), pa.array(scores.astype(np.int64))],
                names=["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int,
          query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k rows with the highest inner product for each query row: query_id, rank, vec_id, score.

    Components count as floor(256 * x), so scores are exact integers.  Ties go to the smaller id, and a
    row is never its own partner.  Vectors that are null or hold null or non-finite components take no
    part, nor do rows with a null key.  Shorter vectors count as filled up with zeros.  Queries go to the tasks in
    blocks of about ``query_block`` rows, each of which passes over all vectors once.
    """
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"),
                                                        F.col(vector).alias("vector"))
    queries = vectors.where(is_query & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    blocks = max(1, -(-queries.count() // query_block))
    found = None
    for block in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        column = table.column("vector").combine_chunks()
        column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
        matrix, usable = integer_vectors(column)
        ids = table.column("id").to_numpy()[usable]
        part = rows.mapInArrow(_searcher(ids, matrix, k), FOUND)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """For every fiftieth embedding the five others with the highest inner product."""
    return top_k(read_table(spark, location, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0, 5)
