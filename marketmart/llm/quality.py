"""Text quality by a similarity-weighted vote of the nearest labelled documents.

A document is described by its words, hashed to a fixed number of terms, and by their shapes: case, length,
ending and whether the same word came shortly before.  Latent semantic analysis of the labelled documents turns
these counts into short vectors.  Every document is then compared with all labelled vectors, block by block, and the labels
of the most similar ones are weighted by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketmart.llm.tables import read_table
from marketmart.llm.words import hash_words, slices, text_bytes, word_spans

LABELLED_LIMIT = 8192
NEIGHBOURS = 25
# Labelled documents that are weighted at once; their counts stay in two bytes each until then.
FIT_BLOCK = 512
DIMENSIONS = 48
ENDINGS = b".,;:!?|#*%&$\"'"
REPEAT_LAGS = 8
SHAPES = 4 * 4 * 17 * 3
TERM_BITS = 10
COUNTS = SHAPES + (1 << TERM_BITS)

_ENDING = np.full(256, 15, dtype=np.int64)
_ENDING[np.frombuffer(ENDINGS, np.uint8)] = np.arange(len(ENDINGS))
_ENDING[48:58] = 14
_ENDING[65:91] = _ENDING[97:123] = _ENDING[128:] = 16
_UPPER = np.zeros(256, dtype=np.int64)
_UPPER[65:91] = 1
_ASCII_LETTER = _UPPER.copy()
_ASCII_LETTER[97:123] = 1


def word_counts(texts: pa.Array) -> np.ndarray:
    """How often each word shape and each hashed word occurs in each text."""
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_spans(raw, offsets)
    if not len(starts):
        return np.zeros((len(texts), COUNTS), dtype=np.float32)
    upper = np.add.reduceat(_UPPER[raw], starts)
    letters = np.add.reduceat(_ASCII_LETTER[raw], starts)
    case = np.where(upper == 0, 0, np.where(upper == 1, 1, np.where(upper == letters, 2, 3)))
    length = np.digitize(ends - starts, (3, 6, 12))
    hashes = hash_words(raw, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    repeat = np.zeros(len(starts), dtype=np.int64)
    for lag in range(min(REPEAT_LAGS, len(starts) - 1), 0, -1):
        same = (hashes[lag:] == hashes[:-lag]) & (text[lag:] == text[:-lag])
        repeat[lag:][same] = 2 if lag == 1 else 1
    shape = ((case * 4 + length) * 17 + _ENDING[raw[ends - 1]]) * 3 + repeat
    term = SHAPES + (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    both = np.concatenate([text * COUNTS + shape, text * COUNTS + term])
    return np.bincount(both, minlength=len(texts) * COUNTS).reshape(-1, COUNTS).astype(np.float32)


class NearestVote:
    """Latent vectors of labelled documents and the vote of the nearest ones."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS,
                 neighbours: int = NEIGHBOURS) -> None:
        self.labels, self.neighbours = labels.astype(np.float32), neighbours
        self.weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        self.basis = np.eye(counts.shape[1], dtype=np.float32)
        if len(counts):
            products = np.zeros((counts.shape[1],) * 2, dtype=np.float32)
            for start in range(0, len(counts), FIT_BLOCK):
                weighted = self._weighted(counts[start:start + FIT_BLOCK])
                products += weighted.T @ weighted
            _, basis = np.linalg.eigh(products)
            self.basis = np.ascontiguousarray(basis[:, ::-1][:, :dimensions], dtype=np.float32)
        self.vectors = np.concatenate([self.latent(counts[start:start + FIT_BLOCK])
                                       for start in range(0, max(1, len(counts)), FIT_BLOCK)])
        self.usual = float(labels.mean()) if len(labels) else 0.5

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        share = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True, dtype=np.float32), 1), dtype=np.float32) * self.weight
        return share / np.maximum(np.linalg.norm(share, axis=1, keepdims=True), 1e-9)

    def latent(self, counts: np.ndarray) -> np.ndarray:
        vectors = self._weighted(counts) @ self.basis
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray, block: int = 1024) -> np.ndarray:
        """The share of label 1 among the neighbours of each row, weighted by cosine to the fourth power."""
        if not len(self.labels):
            return np.full(len(counts), self.usual)
        k, out = min(self.neighbours, len(self.labels)), []
        for start in range(0, len(counts), block):
            cosines = self.latent(counts[start:start + block]) @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64) ** 4
            total = weight.sum(axis=1)
            out.append(np.where(total > 0, (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), self.usual))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            rows = np.minimum(word_counts(part.column("text")), 65535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array([x.tobytes() for x in rows], pa.binary())],
                                             names=["label", "counts"])


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = LABELLED_LIMIT) -> NearestVote:
    """A model from labels (doc_id, quality); at most ``limit`` labelled documents, picked by a hash."""
    rows = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("double").alias("label"))
    picked = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    found = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", "text")
             .mapInArrow(_count, "label double, counts binary").toArrow())
    counts = np.empty((found.num_rows, COUNTS), dtype=np.uint16)
    for i, row in enumerate(found["counts"]):
        counts[i] = np.frombuffer(row.as_buffer(), np.uint16)
    labels = found["label"].to_numpy()
    del found
    return NearestVote(counts, labels)


def score_quality(documents: DataFrame, model: NearestVote, into: str = "score") -> DataFrame:
    """All columns of ``documents`` and ``into``, from 0 to 1; an existing column of that name is replaced.

    Texts without words get the labelled documents' mean label.
    """
    documents = documents.drop(into)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = shared.value.scores(word_counts(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, into])

    schema = StructType([*documents.schema.fields, StructField(into, DoubleType())])
    return documents.mapInArrow(score, schema)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document; a third of the labels, chosen by a hash of the id, is never learned from."""
    documents, labels = read_table(spark, location, "documents"), read_table(spark, location, "labels")
    model = fit_quality(documents, labels.where(~_held_out()))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
