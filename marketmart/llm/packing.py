"""Length buckets with the least padding, and batches of bounded size inside them.

Texts in a batch are padded to a common length.  Dynamic programming over the histogram of all lengths
finds the bucket boundaries for which the padding of the whole collection is smallest.  Inside a
bucket, every batch takes as many texts as fit in the token budget at the bucket's length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.numbering import number_within
from marketmart.llm.tables import read_table
from marketmart.llm.token_counts import counted_documents

BUCKETS = 16
TOKEN_BUDGET = 262_144
EXACT_BITS = 9


def length_bin(length: Column) -> Column:
    """Lengths below 2 ** EXACT_BITS exactly, longer ones in steps of at most 0.4 percent."""
    drop = F.greatest(F.length(F.bin(length)) - EXACT_BITS, F.lit(0))
    return F.call_function("shiftright", length, drop) + drop * (1 << EXACT_BITS)


def best_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` length ranges with the least total padding.

    ``longest`` holds the greatest length of each histogram bin in ascending order.
    """
    m = len(longest)
    if m == 0:
        return []
    below = np.concatenate([[0.0], np.cumsum(counts.astype(np.float64))])
    best = np.full(m + 1, np.inf)
    best[0] = 0.0
    came = []
    for _ in range(min(buckets, m)):
        reached, origin = best.copy(), np.full(m + 1, -1)
        for j in range(1, m + 1):
            cost = best[:j] + longest[j - 1] * (below[j] - below[:j])
            i = int(np.argmin(cost))
            if cost[i] < reached[j]:
                reached[j], origin[j] = cost[i], i
        came.append(origin)
        best = reached
    ends, j = [], m
    for origin in reversed(came):
        if j > 0 and origin[j] >= 0:
            ends.append(int(longest[j - 1]))
            j = int(origin[j])
    return ends[::-1]


def pack(df: DataFrame, key: str, length: str, buckets: int = BUCKETS,
         token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """Return key, n_tokens, bucket, padded_length, batch and row_in_batch for every row.

    Null lengths count as 0.  A text longer than the budget is a batch of its own.  Batches are
    numbered from 0 inside each bucket, and all but the last of a bucket are full.  The histogram that comes
    to the driver has at most about 12,000 bins, whatever the number of rows.
    """
    rows = df.select(F.col(key), F.coalesce(F.col(length), F.lit(0)).cast("long").alias("n_tokens"))
    bins = (rows.groupBy(length_bin(F.col("n_tokens")).alias("bin"))
            .agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n")).collect())
    bins = sorted((r["longest"], r["n"]) for r in bins)
    ends = best_boundaries(np.array([x for x, _ in bins], dtype=np.float64),
                           np.array([n for _, n in bins]), buckets)
    bucket = sum(((F.col("n_tokens") > end).cast("int") for end in ends[:-1]), F.lit(0))
    padded = F.element_at(F.array(*(F.lit(end).cast("long") for end in ends or [0])), F.col("bucket") + 1)
    placed = number_within(rows.withColumn("bucket", bucket), "bucket", [key, "n_tokens"], "_at")
    per_batch = F.greatest(F.floor(F.lit(token_budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return (placed.withColumn("padded_length", padded).withColumn("_per", per_batch)
            .select(key, "n_tokens", "bucket", "padded_length",
                    F.floor(F.col("_at") / F.col("_per")).alias("batch"),
                    (F.col("_at") % F.col("_per")).cast("int").alias("row_in_batch")))


def pack_documents(documents: DataFrame, location: str, tokenizer: str | None = None) -> DataFrame:
    """Batches of documents by their number of tokens, which ``counted_documents`` keeps for ``location``."""
    return pack(counted_documents(documents, location, tokenizer), "doc_id", "n_tokens")


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents in length buckets and batches."""
    return pack_documents(read_table(spark, location, "documents"), location)
