"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two sets with a Jaccard similarity of at least t share a token among the first few of each, in any one
order of all tokens.  Two orders are used here.  Both put tokens that no other document holds first and
the most frequent ones last; they rank the rest by different hashes.  A text is compared with the most
typical text of a group if they meet under either order, and with any other only if they meet under both.

Copies of a text are compared once.  Most documents drop out at once, because too many of their shingles occur
nowhere else.  Large groups of similar texts are not paired with each other: each is first compared
with the most typical text of the group, and only texts outside that one's component go on to meet others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.components import components
from marketmart.llm.shared_tokens import shared_tokens
from marketmart.llm.tables import read_table, stored
from marketmart.llm.words import mix, shingle_sets, slices

FREQUENT_TOKENS = 16_384
POSTINGS = "rule int, token bigint, owner bigint, total int, shared int, left int, odd int"
ORDERS = 2


def prefix_length(total: np.ndarray, percent: int) -> np.ndarray:
    """How many first tokens of a set must include one of any set that is similar enough."""
    return total - -(-total.astype(np.int64) * percent // 100) + 1


def _shingles(width: int):
    def sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for part in slices(batch, "text"):
            yield from zip(part.column("owner").to_pylist(), shingle_sets(part.column("text"), width), strict=True)

    return sets


def _rarer_than_usual(owner: np.ndarray, weight: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many tokens of each set are less than half as frequent as its median token."""
    ordered = weight[np.lexsort((weight, owner))]
    median = ordered[np.cumsum(sizes) - (sizes + 1) // 2]
    return np.bincount(owner[2 * weight < median[owner]], minlength=len(sizes))


def _postings(frequent: np.ndarray, counts: np.ndarray, percent: int):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, shared = batch.column("total").to_numpy(), pa.compute.list_value_length(batch.column("tokens")).to_numpy()
            tokens = batch.column("tokens").flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), shared)
            at = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
            weight = np.where(frequent[at] == tokens, counts[at], 0) if len(frequent) else np.zeros(len(tokens), int)
            rank = np.arange(len(tokens)) - np.repeat(np.cumsum(shared) - shared, shared)
            odd = total - shared + _rarer_than_usual(owner, weight, shared)
            wanted = (prefix_length(total, percent) - (total - shared))[owner]
            for rule in range(ORDERS):
                early = rank < wanted
                order = np.lexsort((mix(tokens.view(np.uint64), rule), weight, owner))[early]
                own = owner[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(order), rule, np.int32)), pa.array(tokens[order]),
                     batch.column("owner").take(pa.array(own)), pa.array(total[own]), pa.array(shared[own]),
                     pa.array((shared[own] - rank[early]).astype(np.int32)), pa.array(odd[own].astype(np.int32))],
                    names=["rule", "token", "owner", "total", "shared", "left", "odd"])

    return post


def _may_match(x: str, y: str, bound: str, percent: int) -> Column:
    """Whether two sets can be similar enough if they have at most ``bound`` tokens in common.

    ``shared`` counts the tokens that a set has in common with any other.  ``left`` counts those from the
    posted token on: for the first token that both sets hold, no earlier one can add to their overlap.
    """
    return (F.least(f"{x}.{bound}", f"{y}.{bound}") * (100 + percent)
            >= (F.col(f"{x}.total") + F.col(f"{y}.total")) * percent)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least the wanted similarity."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("owner").alias(name), F.col("total").alias(f"n_{name}"), F.col("tokens").alias(f"t_{name}"))

    both = F.size(F.array_intersect("t_a", "t_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(both * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b"))


def link_similar(sets: DataFrame, percent: int) -> DataFrame:
    """(node, label) of the owners of ``sets`` that are linked with others; see shared_tokens."""
    frequent = (sets.select(F.explode("tokens").alias("token")).groupBy("token").count().where("count > 2")
                .orderBy(F.desc("count"), "token").limit(FREQUENT_TOKENS).toArrow().sort_by("token"))
    postings = stored(sets.mapInArrow(_postings(frequent["token"].to_numpy(), frequent["count"].to_numpy(), percent),
                                      POSTINGS), "postings")
    typical = F.min(F.struct("odd", "owner", "total", "shared"))
    hubs = stored(postings.groupBy("rule", "token").agg(typical.alias("hub"), F.count("*").alias("n"))
                  .where("n > 1").select("rule", "token", "hub.owner", "hub.total", "hub.shared"), "hubs")
    group = ["rule", "token"]
    x, y, hub = postings.alias("x"), postings.alias("y"), hubs.alias("hub")
    near_hub = (x.join(hub, group).where((F.col("x.owner") != F.col("hub.owner")) & _may_match("x", "hub", "shared", percent))
                .select(F.col("x.owner").alias("a"), F.col("hub.owner").alias("b")).distinct())
    links = stored(_similar(near_hub, sets, percent), "hub-links")
    labels = components(links)

    def labelled(df: DataFrame) -> DataFrame:
        return (df.join(labels, df["owner"] == labels["node"], "left")
                .withColumn("label", F.coalesce("label", "owner")).drop("node"))

    members = stored(labelled(postings), "labelled-postings")
    hub = stored(labelled(hubs), "labelled-hubs").alias("hub")
    outside = members.alias("x").join(hub, group).where(F.col("x.label") != F.col("hub.label")).select("x.*")
    x, y = outside.alias("x"), members.alias("y")
    met = (x.join(y, group).where((F.col("x.label") != F.col("y.label")) & _may_match("x", "y", "left", percent))
           .select(F.least("x.owner", "y.owner").alias("a"), F.greatest("x.owner", "y.owner").alias("b"), "rule")
           .groupBy("a", "b").agg(F.bit_or(F.expr("1 << rule")).alias("rules"))
           .where(F.col("rules") == (1 << ORDERS) - 1).select("a", "b"))
    return components(links.unionAll(_similar(met, sets, percent)))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per row its key, n_shingles and component_id, the smallest key it is connected with.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more.  Fewer words than ``width`` make one shingle; null texts and texts without
    words have none and are linked with nothing.  Keys should be integers; a repeated row gives a
    repeated result.  Texts and shingles are told apart by 64-bit hashes.
    """
    owner = F.xxhash64(F.coalesce(text, F.lit("")))
    rows = documents.select(F.col(key).alias("key"), owner.alias("owner"), F.coalesce(text, F.lit("")).alias("text"))

    def enough(total: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return (shared > 0) & (total - shared < prefix_length(total, percent))

    sets = stored(shared_tokens(rows.select("owner", "text"), _shingles(width), enough), "shingle-sets")
    labels = link_similar(sets.where(F.size("tokens") > 0), percent)
    texts = rows.groupBy("owner").agg(F.min("key").alias("least"))
    labelled = stored(texts.join(sets.select("owner", "total"), "owner")
                      .join(labels, F.col("owner") == F.col("node"), "left")
                      .select("owner", "total", "least", F.coalesce("label", "owner").alias("label")), "labelled-texts")
    least = stored(labelled.groupBy("label").agg(F.min("least").alias("component")), "components")
    known = stored(labelled.join(least, "label").select("owner", "total", "component"), "text-components")
    return rows.select("key", "owner").join(known, "owner").select(
        F.col("key").alias(key), F.col("total").cast("long").alias("n_shingles"),
        F.when(F.col("total") == 0, F.col("key")).otherwise(F.col("component")).alias("component_id"))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Components of documents whose three-word shingles are at least 90 percent alike."""
    return near_duplicates(read_table(spark, location, "documents"), width=3, percent=90)
