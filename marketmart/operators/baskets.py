"""Products bought together: pairs in the same order, and how far they exceed chance.

An order with n products has n (n - 1) / 2 pairs.  Orders are cut into blocks of a few hundred products, and
the pairs of every two blocks are made on their own, so that one huge order is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Products of an order in one block, on average.
BLOCK_PRODUCTS = 200


def _pairs(left: Column, right: Column) -> Column:
    """All (a, b) with a from one array and b from the other, each with the smaller product first."""
    return F.flatten(F.transform(left, lambda a: F.transform(
        right, lambda b: F.struct(F.least(a, b).alias("product_a"), F.greatest(a, b).alias("product_b")))))


def _inner_pairs(products: Column) -> Column:
    """All pairs of different products of one sorted array."""
    return F.flatten(F.transform(products, lambda a, i: F.transform(
        F.slice(products, i + 2, F.size(products)), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))


def products_bought_together(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Per pair of different products that share an order: orders with both, with each, and the lift.

    Several items of a product in an order count once.  The pairs are counted in the task that makes them
    before they are shuffled.
    """
    held = items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    orders = items.agg(F.count_distinct("order_id")).first()[0]
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))

    sizes = (held.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("order_id", F.ceil(F.col("n") / block_products).cast("int").alias("blocks")))
    blocks = (held.join(sizes, "order_id")
              .groupBy("order_id", "blocks", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int").alias("block"))
              .agg(F.array_sort(F.collect_list("product_id")).alias("products")))
    inside = blocks.select(F.inline(_inner_pairs(F.col("products"))))
    split = blocks.where("blocks > 1")
    others = split.where("block > 0").select("order_id", "products", F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block"))
    across = split.select("order_id", "block", F.col("products").alias("own")).join(others, ["order_id", "block"]).select(
        F.inline(_pairs(F.col("own"), F.col("products"))))

    together = inside.unionByName(across).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    a, b = (sold.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}")) for x in "ab")
    lift = (F.col("orders_together").cast("double") * F.lit(float(orders))
            / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# The same in DuckDB's SQL: the items of every order joined with themselves.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
  FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT p.a, p.b, p.n, x.n, y.n,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_items) / (CAST(x.n AS DOUBLE) * y.n)
FROM pairs p JOIN sold x ON x.product_id = p.a JOIN sold y ON y.product_id = p.b
"""
