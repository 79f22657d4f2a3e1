"""Products classed A, B or C by their part in the value of all goods delivered."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.functions.ranks import sums_below
from marketmart.operators.orders import COST_TYPE
from marketmart.sources import store_and_reload

# Share of all goods value reached before a product, below which it still belongs to the class.
LIMITS = {"A": Decimal("0.80"), "B": Decimal("0.95")}
LAST_CLASS = "C"


def product_sales(orders: DataFrame, items: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Items and goods value of every product in delivered orders; repeated item rows count each time."""
    delivered = orders.where(F.col("order_status") == config.delivered).select("order_id")
    return (items.where("product_id is not null").join(delivered, "order_id", "left_semi").groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("price"), F.lit(0)).cast(COST_TYPE).alias("goods_value")))


def product_abc_classes(sales: DataFrame, folder: str, limits: dict[str, Decimal] = LIMITS) -> DataFrame:
    """``product_sales`` with the rank of each product's value and its class.

    The products of higher value decide the class, so one that crosses a limit still belongs to the better class,
    and products of equal value share rank and class.  Intermediate tables are stored under ``folder``.
    """
    products = store_and_reload(sales, f"{folder}/products")
    total = F.lit(products.agg(F.sum("goods_value")).first()[0])
    # From the highest value down: "below" a negated value are the higher ones.
    values = (products.groupBy((-F.col("goods_value")).alias("negated"))
              .agg(F.count(F.lit(1)).alias("products"), F.sum("goods_value").cast(COST_TYPE).alias("value")))
    higher = sums_below(values, "negated", ["products", "value"], f"{folder}/values")
    label = F.lit(LAST_CLASS)
    for name, limit in reversed(limits.items()):
        label = F.when(F.col("value") < total * F.lit(limit), name).otherwise(label)
    classes = higher.select((-F.col("negated")).alias("goods_value"), (F.col("products") + 1).cast("bigint").alias("value_rank"),
                            label.alias("abc_class"))
    return products.join(classes, "goods_value").select("product_id", "items", "goods_value", "value_rank", "abc_class")


# The same in DuckDB's SQL: a running sum over all products.
PRODUCT_ABC_CLASSES_SQL = """
WITH sold AS (
  SELECT product_id, count(*) AS items, sum(price) AS goods_value
  FROM order_items JOIN shop_orders USING (order_id)
  WHERE order_status = 'Доставлено' AND product_id IS NOT NULL GROUP BY product_id
),
ranked AS (
  SELECT *, rank() OVER (ORDER BY goods_value DESC) AS value_rank, sum(goods_value) OVER () AS total,
         sum(goods_value) OVER (ORDER BY goods_value DESC) - sum(goods_value) OVER (PARTITION BY goods_value) AS higher
  FROM sold
)
SELECT product_id, items, goods_value, value_rank,
       CASE WHEN 100 * higher < 80 * total THEN 'A' WHEN 100 * higher < 95 * total THEN 'B' ELSE 'C' END
FROM ranked
"""
