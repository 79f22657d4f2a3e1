"""Benchmark passages in documents, also when reworded in places.

Latent semantic vectors come from a randomised singular value decomposition of the TF-IDF matrix of all
passages, computed where the passages are.  Document windows whose vector is close to a benchmark
passage's are candidates.  Each passage is compared with windows of about its own length, because the words
around a short one would hide it in a longer window.  A candidate counts if it has most of the passage's
words in the same order, and most of its last words, which hold the answer.  Items of a few words have no
telling vector and are matched word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table
from marketmart.llm.words import mix, slices, word_hashes

TERM_BITS = 12
DIMENSIONS = 64
PASSAGE_WORDS = 256
WINDOW_WORDS = np.array([8, 11, 16, 23, 32, 45, 64])
WINDOW_STEPS = WINDOW_WORDS // 4
PIECE_WORDS = 1 << 14
ITEM_WORDS = 64
# Items with fewer words must occur word by word.
MIN_WORDS = 8
ITEM_BLOCK = 4096
MIN_COSINE = 0.4
MIN_COMMON = 0.7
PARTS = 256
FOUND = "key bigint, item_id bigint, start_word bigint, cosine double, common_words int, passage_words int"


def terms_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def test_matrix() -> np.ndarray:
    return np.random.RandomState(1).standard_normal((1 << TERM_BITS, DIMENSIONS)).astype(np.float32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of the sums over a task's passages: term counts times test matrix, and term frequencies."""
    size, probe = 1 << TERM_BITS, test_matrix()
    product, used, passages = np.zeros((size, DIMENSIONS)), np.zeros(size), 0
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, first = word_hashes(part.column("text"))
            words = np.diff(first)
            text = np.repeat(np.arange(len(words)), words)
            start = np.concatenate([[0], np.cumsum(-(-words // PASSAGE_WORDS))])
            row = start[text] + (np.arange(len(hashes)) - first[text]) // PASSAGE_WORDS
            for low in range(0, int(start[-1]), 1024):
                own = slice(*np.searchsorted(row, [low, low + 1024]))
                counts = np.bincount((row[own] - low) * size + terms_of(hashes[own]),
                                     minlength=min(1024, int(start[-1]) - low) * size).reshape(-1, size).astype(np.float32)
                used += (counts > 0).sum(axis=0)
                passages += len(counts)
                counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
                product += counts.T @ (counts @ probe)
    sums = np.column_stack([product, used, np.full(size, passages)]).reshape(PARTS, -1)
    yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in sums], pa.binary())],
                                     names=["part", "sums"])


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x, np.float64) for x in table.column("sums").to_pylist())
    return pa.table({"part": table.column("part")[:1], "sums": pa.array([total.tobytes()], pa.binary())})


def fit_latent(documents: DataFrame, text: str = "text") -> np.ndarray:
    """A matrix from terms to latent dimensions, each scaled to the same variance, from all passages.

    One pass gives both the term frequencies and the product of the passages' Gram matrix with random vectors, from
    which the Nystroem formula gives the singular vectors.  Fewer passages than DIMENSIONS span fewer dimensions;
    the others stay zero.
    """
    kind = "part int, sums binary"
    parts = (documents.select(F.col(text).alias("text")).mapInArrow(_sketch, kind)
             .groupBy("part").applyInArrow(_add_up, kind).toArrow().sort_by("part"))
    size, probe = 1 << TERM_BITS, test_matrix().astype(np.float64)
    if parts.num_rows == 0:
        return probe.astype(np.float32)
    sums = np.frombuffer(b"".join(parts["sums"].to_pylist())).reshape(size, DIMENSIONS + 2)
    weight = np.maximum(np.log((1 + sums[:, -1]) / (1 + sums[:, -2])), 1e-3)[:, None]
    image, probe = weight * sums[:, :DIMENSIONS], probe / weight
    core = probe.T @ image
    core = (core + core.T) / 2
    if np.trace(core) <= 0:
        return test_matrix()
    values, vectors = np.linalg.eigh(core)
    root = vectors / np.sqrt(np.maximum(values, 1e-6 * values.max()))
    left, singular, _ = np.linalg.svd(image @ root, full_matrices=False)
    spanned = singular > 1e-3 * singular.max()
    return (weight * left * spanned / np.maximum(singular, 0.02 * singular.max())).astype(np.float32)


def common_in_order(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for x in b:
        hit = row & where.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _running_sums(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... chosen rows; 128 runs of them advance together, which NumPy does faster than one."""
    size = -(-len(rows) // 128)
    sums = vectors[np.append(rows, np.zeros(128 * size - len(rows), np.int64)).reshape(128, size).T]
    for i in range(1, size):
        sums[i] += sums[i - 1]
    sums[:, 1:] += np.cumsum(sums[-1], axis=0)[:-1]
    return np.concatenate([np.zeros_like(vectors[:1]), sums.transpose(1, 0, 2).reshape(-1, vectors.shape[1])])


def _runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each word on."""
    runs = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    for i in range(n):
        runs = mix(runs + hashes[i:i + len(runs)], n)
    return runs


class Passages:
    """Benchmark items cut into passages of at most ITEM_WORDS words, with their latent vectors; and items
    of fewer than MIN_WORDS words, with the hash of all their words."""

    def __init__(self, items: pa.Table, latent: np.ndarray) -> None:
        self.latent, self.words, self.items = latent, [], []
        short: dict[int, list[tuple[int, int]]] = {}
        column = items.column("text").combine_chunks()
        column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
        hashes, first = word_hashes(column)
        for item, a, b in zip(items.column("item_id").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= MIN_WORDS:
                for part in np.array_split(hashes[a:b], -(-(b - a) // ITEM_WORDS)):
                    self.words.append(part)
                    self.items.append(item)
            elif b > a:
                short.setdefault(b - a, []).append((int(_runs(hashes[a:b], b - a)[0]), item))
        self.short = {n: (np.array([x for x, _ in own], np.uint64), np.array([x for _, x in own])) for n, own in
                      ((n, sorted(own)) for n, own in short.items())}
        self.holds = np.zeros((len(self.words), 1 << TERM_BITS), dtype=bool)
        for i, words in enumerate(self.words):
            self.holds[i, terms_of(words)] = True
        self.sizes = np.array([len(x) for x in self.words], dtype=np.int64)
        self.scales = np.abs(self.sizes[:, None] - WINDOW_WORDS).argmin(axis=1)
        self.vectors = _unit(np.array([latent[terms_of(x)].sum(axis=0) for x in self.words]).reshape(-1, latent.shape[1]))

    def exact(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, start word, words) of the first place of every short item in every text."""
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for n, (known, items) in self.short.items():
            runs = _runs(hashes, n)
            low, high = (np.searchsorted(known, runs, side=side) for side in ("left", "right"))
            at = np.flatnonzero((high > low) & (text[:len(runs)] == text[n - 1:]))
            _, firsts = np.unique(text[at] * len(known) + low[at], return_index=True)
            for i in at[firsts].tolist():
                for item in items[low[i]:high[i]].tolist():
                    yield int(text[i]), item, i, n

    def near(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(text, start word, passage, cosine) of the windows that are close and have enough words in common."""
        terms, vectors = terms_of(hashes), self.vectors.astype(np.float32)
        scales = [(scale, np.flatnonzero(self.scales == scale)) for scale in np.unique(self.scales).tolist()]
        for low in range(0, len(terms), PIECE_WORDS):
            word = np.arange(low, min(low + PIECE_WORDS, len(terms)))
            text = np.searchsorted(first, word, side="right") - 1
            sums = _running_sums(self.latent, terms[low:low + PIECE_WORDS + WINDOW_WORDS[-1]])
            for scale, own in scales:
                at = np.flatnonzero((word - first[text]) % WINDOW_STEPS[scale] == 0)
                start, end = word[at], np.minimum(word[at] + WINDOW_WORDS[scale], first[text[at] + 1])
                cosine = _unit(sums[end - low] - sums[start - low]) @ vectors[own].T
                row, passage = np.nonzero(cosine >= MIN_COSINE)
                for i in range(0, len(row), 1 << 14):
                    r, p = row[i:i + (1 << 14)], own[passage[i:i + (1 << 14)]]
                    inside = start[r][:, None] + np.arange(WINDOW_WORDS[scale])
                    held = self.holds[p[:, None], terms[np.minimum(inside, len(terms) - 1)]] & (inside < end[r][:, None])
                    for j in np.flatnonzero(held.sum(axis=1) >= 0.5 * self.sizes[p]).tolist():
                        yield int(text[at[r[j]]]), int(start[r[j]]), int(p[j]), float(cosine[r[j], passage[i + j]])


def _search(passages: Passages):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                hashes, first = word_hashes(part.column("text"))
                keys, best = part.column("key"), {}
                for text, start, passage, cosine in passages.near(hashes, first):
                    wanted = passages.words[passage].tolist()
                    low = max(int(first[text]), start - len(wanted))
                    high = min(int(first[text + 1]), start + int(WINDOW_WORDS[passages.scales[passage]]) + len(wanted))
                    around = hashes[low:high].tolist()
                    common = common_in_order(wanted, around)
                    answer = wanted[-max(3, len(wanted) // 4):]
                    if common >= MIN_COMMON * len(wanted) and common_in_order(answer, around) >= 0.5 * len(answer):
                        found = (common / len(wanted), cosine, -start, common, len(wanted))
                        best[text, passages.items[passage]] = max(found, best.get((text, passages.items[passage]), found))
                for text, item, start, n in passages.exact(hashes, first):
                    best[text, item] = (1.0, 1.0, -start, n, n)
                rows = [{"key": keys[text].as_py(), "item_id": item, "start_word": -x[2] - int(first[text]), "cosine": x[1],
                         "common_words": x[3], "passage_words": x[4]} for (text, item), x in best.items()]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("key", pa.int64()), ("item_id", pa.int64()), ("start_word", pa.int64()), ("cosine", pa.float64()),
                    ("common_words", pa.int32()), ("passage_words", pa.int32())]))

    return search


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start_word, cosine, common_words, passage_words) for every item found in a document.

    ``start_word`` begins the window that matches best.  A match has at least 70 percent of the
    passage's words in order, and half of its last quarter.  Items longer than ITEM_WORDS are looked for in
    parts.  Items with fewer than MIN_WORDS words match where all their words stand in a row; leave out of
    ``benchmark`` those that ordinary text holds too.  Null texts and items without words match nothing, and
    long texts are searched whole.  Items go to the tasks in blocks of about ITEM_BLOCK, each of which passes over all documents once.
    """
    latent = fit_latent(documents)
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    texts, found = documents.select(F.col("doc_id").cast("long").alias("key"), "text"), None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        part = texts.mapInArrow(_search(Passages(own, latent)), FOUND)
        found = part if found is None else found.unionAll(part)
    return found.withColumnRenamed("key", "doc_id")


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """All benchmark items found in documents."""
    return find_benchmark_passages(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
