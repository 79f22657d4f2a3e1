"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b); nodes share a label when links connect them.

    In each round every label takes over its smallest neighbouring label, and links whose ends agree go
    away.  Node ids should be spread like hashes, which keeps the number of rounds logarithmic.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not links.isEmpty():
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = stored(both.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to")).where(F.col("to") < F.col("from")),
                      "hooks")

        def moved(df: DataFrame, column: str, hook: DataFrame = hook) -> DataFrame:
            return (df.join(hook, df[column] == hook["from"], "left")
                    .withColumn(column, F.coalesce("to", column)).drop("from", "to"))

        labels = stored(moved(labels, "label"), "labels")
        links = stored(moved(moved(links, "a"), "b").where("a <> b")
                       .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels
