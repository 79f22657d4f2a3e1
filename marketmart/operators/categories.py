"""Delivered sales by product category, region and month.

Item rows are first reduced to one row per order and product, then per order and category, so that neither a
best-selling product nor a hot region sends its raw item rows to one task.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.functions import round_div
from marketmart.operators.orders import COST_TYPE
from marketmart.sources import read_stored, store_and_reload
from marketmart.sources.versions import latest_version, new_version, publish_version

DIMENSIONS = {"region": "all_regions", "category": "all_categories", "order_month": "all_months"}


def order_category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order and category: items, goods value and delivery charges.

    Repeated item rows count each time, and repeated product rows do not.  Items of unlisted products
    and of products without a category form the NULL category.
    """
    per_product = items.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("goods"), F.sum("delivery_cost").alias("delivery"))
    listed = products.groupBy("product_id").agg(F.max("product_category").alias("category"))
    # Dealt out by order alone, the rows need not move again for what is done per order later.
    return per_product.join(listed, "product_id", "left").repartition("order_id").groupBy("order_id", "category").agg(
        F.sum("items").alias("items"), F.coalesce(F.sum("goods"), F.lit(0)).cast(COST_TYPE).alias("goods"),
        F.coalesce(F.sum("delivery"), F.lit(0)).cast(COST_TYPE).alias("delivery"))


def spend_by_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                      config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per category: delivered orders and items, goods value, delivery charges and percent share of all spend."""
    delivered = orders.where(F.col("order_status") == config.delivered)
    sold = items.join(delivered.select("order_id"), "order_id", "left_semi")
    spend = order_category_sales(sold, products).groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"),
        F.sum("goods").cast(COST_TYPE).alias("goods_value"), F.sum("delivery").cast(COST_TYPE).alias("delivery_charges"))
    cents = ((F.col("goods_value") + F.col("delivery_charges")) * 100).cast("decimal(38,0)")
    # One row per category, so a single task can add them up.
    return spend.withColumn("spend_share", round_div(cents * 100, F.sum(cents).over(Window.partitionBy())))


def sales_cells(attributed: DataFrame, items: DataFrame, products: DataFrame,
                config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Delivered sales per person, region, category and month.

    ``orders`` counts an order once in each of its categories; ``whole_orders`` counts it in one of them only,
    so that it adds up across categories.
    """
    delivered = attributed.where(F.col("order_status") == config.delivered)
    one = Window.partitionBy("order_id").orderBy("category")
    sales = (order_category_sales(items, products)
             .withColumn("whole", (F.row_number().over(one) == 1).cast("int")))
    month = F.trunc(F.to_date("order_purchase_ts"), "month").alias("order_month")
    return (sales.join(delivered.select("order_id", "user_id", "region", month), "order_id")
            .groupBy("user_id", *DIMENSIONS)
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("whole").alias("whole_orders"), F.sum("items").alias("items"),
                 F.sum(F.col("goods") + F.col("delivery")).cast(COST_TYPE).alias("spend")))


def sales_cube(cells: DataFrame) -> DataFrame:
    """``sales_cells`` added up for every combination of region, category and month and all subtotals.

    ``all_regions``, ``all_categories`` and ``all_months`` tell a subtotal (1) from a NULL value (0).
    Without any sales there are no rows, not even a grand total.
    """
    levels = F.array(*(F.struct(*(F.lit(total).alias(flag) for flag, total in zip(DIMENSIONS.values(), totals)))
                       for totals in product((0, 1), repeat=len(DIMENSIONS))))
    measures = {"orders": F.when(F.col("all_categories") == 1, F.col("whole_orders")).otherwise(F.col("orders"))}
    columns = {column: F.when(F.col(flag) == 0, F.col(column)) for column, flag in DIMENSIONS.items()}
    keys = [*DIMENSIONS, *DIMENSIONS.values()]
    sums = [F.sum("orders").alias("orders"), F.sum("items").alias("items"), F.sum("spend").cast(COST_TYPE).alias("spend")]
    # A person's cells, of which there are few, are brought together once.  All levels are then reduced to one row
    # per person where they are, and only sums without persons are sent on.
    persons = (cells.repartition("user_id").select("*", F.inline(levels)).withColumns(columns | measures)
               .groupBy("user_id", *keys).agg(*sums))
    return persons.groupBy(*keys).agg(sums[0], F.count("user_id").alias("persons"), *sums[1:])


def publish_sales_cube(cells: DataFrame, root: str) -> DataFrame:
    """Store the cube as the current version under ``root`` and return the stored copy."""
    folder = new_version(root)
    stored = store_and_reload(sales_cube(cells), folder)
    publish_version(cells.sparkSession, root, folder)
    return stored


def current_sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """The latest published cube under ``root``."""
    folder = latest_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no sales cube under {root}; run its job first")
    return read_stored(spark, folder)


_SOLD_SQL = """
WITH listed AS (SELECT DISTINCT product_id, product_category AS category FROM products),
sold AS (
  SELECT i.order_id, o.buyer_id, CAST(date_trunc('month', o.order_purchase_ts) AS DATE) AS order_month, p.category,
         i.price, coalesce(i.delivery_cost, 0) AS delivery
  FROM order_items i JOIN shop_orders o USING (order_id) LEFT JOIN listed p USING (product_id)
  WHERE o.order_status = 'Доставлено'
)
"""

# The same in DuckDB's SQL, over the raw item rows.
SPEND_BY_CATEGORY_SQL = _SOLD_SQL + """
SELECT category, count(DISTINCT order_id), count(*), sum(price), sum(delivery),
       CAST(round(CAST(100 * sum(price + delivery) AS DECIMAL(38,6)) / (SELECT sum(price + delivery) FROM sold), 2) AS DECIMAL(18,2))
FROM sold GROUP BY category
"""

SALES_CUBE_SQL = _SOLD_SQL + """
SELECT region, category, order_month, grouping(region), grouping(category), grouping(order_month),
       count(DISTINCT order_id), count(DISTINCT user_id), count(*), sum(price + delivery)
FROM sold LEFT JOIN buyers USING (buyer_id) GROUP BY CUBE (region, category, order_month)
"""
