"""Seller concentration: how much of the delivered trade each seller holds.

One seller can hold a large share of all items, so nothing here shuffles raw item rows by
seller.  Items are matched to delivered orders, de-duplicated and reduced to one row per
(order, seller) under a single ``order_id`` partitioning; only then are they aggregated per
seller, with a map-side partial step, so a dominant seller sends one partial row per task.
The per-seller table is stored before the shares are taken: the market totals are a scalar
subquery over it (one row), not a join and not a window over one partition, and reading the
stored copy keeps that subquery from recomputing the item pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.functions import round_div
from marketmart.operators.orders import RATING_TYPE, order_ratings
from marketmart.operators.scope import filter_order_status

ITEM_COLUMNS = ["order_id", "order_item_id", "seller_id", "price", "delivery_cost"]

SELLER_COLUMNS = ["seller_id", "delivered_orders", "items", "goods_value", "delivery_value",
                  "item_share_pct", "goods_share_pct"]


def delivered_items(orders: DataFrame, items: DataFrame,
                    config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Item rows of delivered orders (any region), each item once.

    Rows equal in every column are copies of one item delivered twice by the source, so they
    count once; rows that differ are kept.
    """
    delivered = orders.where(F.col("order_status") == config.delivered).select("order_id")
    return items.select(*ITEM_COLUMNS).join(delivered, "order_id", "left_semi").distinct()


def seller_sales(orders: DataFrame, items: DataFrame,
                 config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per seller over delivered orders: orders, items, goods value and delivery charges.

    A NULL seller is its own group.
    """
    per_order = delivered_items(orders, items, config).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_goods"),
        F.sum("delivery_cost").alias("_delivery"),
    )
    return per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("_items").cast("bigint").alias("items"),
        F.sum("_goods").alias("goods_value"),
        F.sum("_delivery").alias("delivery_value"),
    )


def seller_shares(sales: DataFrame) -> DataFrame:
    """``seller_sales`` rows with each seller's percent share of all delivered items and of all
    goods value (2 decimals); NULL when the market total is 0 or NULL.

    The totals are one scalar subquery over ``sales``.  Pass a stored copy of ``sales`` so that
    the subquery rereads it instead of recomputing it from the item rows.
    """
    totals = sales.agg(F.sum("items").alias("items"),
                       (F.sum("goods_value") * 100).cast("decimal(38,0)").alias("goods_cents"))
    all_items = totals.select("items").scalar()
    all_goods_cents = totals.select("goods_cents").scalar()
    goods_cents = (F.col("goods_value") * 100).cast("decimal(38,0)")
    return sales.select(
        *SELLER_COLUMNS[:5],
        round_div(F.col("items") * 100, all_items).alias("item_share_pct"),
        round_div(goods_cents * 100, all_goods_cents).alias("goods_share_pct"),
    )


def seller_service_quality(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                           config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per seller: delivered or canceled orders with its goods, the canceled ones and their percent
    share, and the mean rating of the rated ones, each order weighing the same.
    """
    sold = items.select("order_id", "seller_id").distinct()
    finished = filter_order_status(orders, config.statuses).select("order_id", "order_status")
    rated = sold.join(finished, "order_id").join(order_ratings(reviews, config), "order_id", "left")
    canceled = F.count_if(F.col("order_status") == config.canceled)
    return rated.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), canceled.alias("canceled_orders"),
        round_div(canceled * 100, F.count(F.lit(1)), precision=5).alias("canceled_share"),
        F.count("order_rating").alias("rated_orders"),
        (F.sum(F.col("order_rating").cast(RATING_TYPE)).cast("double")
         / F.nullif(F.count("order_rating"), F.lit(0))).alias("avg_order_rating"))
