"""Order scope: attach buyers to orders, filter statuses, rank regions, restrict child tables.

Scale notes.  ``users`` and ``orders`` both grow with the data, so their join is left to the
planner (sort-merge, or broadcast when AQE measures ``users`` small).  The only forced broadcast
is the top-region list, which holds at most ``n`` rows.  Region counts are aggregated map-side,
so the heavily skewed ``region`` column (one region holds about a third of all buyers) never
becomes a shuffle key for raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig

ORDER_COLUMNS = ["order_id", "buyer_id", "order_status", "order_purchase_ts"]
ORDER_USER_COLUMNS = ORDER_COLUMNS + ["user_id", "region"]


def orders_with_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every order with ``user_id`` and ``region`` of its buyer record; unknown buyers give NULL."""
    buyers = users.select("buyer_id", "user_id", "region")
    return orders.join(buyers, "buyer_id", "left").select(*ORDER_USER_COLUMNS)


def filter_order_status(orders: DataFrame, statuses=DEFAULT_CONFIG.statuses) -> DataFrame:
    """Orders whose status is exactly one of ``statuses`` (case and spaces matter)."""
    return orders.where(F.col("order_status").isin(list(statuses)))


def status_filtered_orders(orders: DataFrame, users: DataFrame,
                           config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Delivered and canceled orders with buyer person and region attached.

    The status filter is applied before the join so that it reaches the Parquet scan.
    """
    return orders_with_users(filter_order_status(orders, config.statuses), users)


def region_order_counts(eligible: DataFrame) -> DataFrame:
    """Orders per region group of already attributed orders (NULL region is one group)."""
    return eligible.groupBy("region").agg(F.count(F.lit(1)).alias("order_count"))


def eligible_region_counts(orders: DataFrame, users: DataFrame,
                           config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Delivered or canceled orders per region group, counted per buyer record first.

    Orders are reduced to one count per ``buyer_id`` map-side before they meet ``users``, so the
    join moves one row per buyer instead of one per order, and a buyer record holding a large
    share of all orders becomes a single row.  Orders of unknown or NULL buyers land in the NULL
    region group.  ``buyer_id`` is unique in ``users``, so the join never multiplies counts.
    """
    per_buyer = (filter_order_status(orders, config.statuses)
                 .groupBy("buyer_id").agg(F.count(F.lit(1)).alias("_orders")))
    regions = users.select("buyer_id", "region")
    return (per_buyer.join(regions, "buyer_id", "left")
            .groupBy("region").agg(F.sum("_orders").cast("bigint").alias("order_count")))


def _region_order():
    return [F.col("order_count").desc(), F.col("region").asc_nulls_last()]


def rank_regions(counts: DataFrame) -> DataFrame:
    """Every region ranked by its order count, ties by region (code point), NULL last.

    The window runs over the aggregated counts, one row per region, so the single partition
    it needs holds only a few dozen rows.
    """
    ranked = Window.orderBy(*_region_order())
    return (counts.withColumn("region_rank", F.row_number().over(ranked))
            .select("region", "order_count", "region_rank"))


def top_regions(counts: DataFrame, n: int = DEFAULT_CONFIG.top_n_regions) -> DataFrame:
    """The ``n`` regions with the largest counts; a NULL region competes like any other."""
    return counts.orderBy(*_region_order()).limit(n)


def in_regions(eligible: DataFrame, top: DataFrame) -> DataFrame:
    """Orders whose region is one of the non-NULL regions of ``top``.

    ``top`` has at most ``n`` rows, so broadcasting it is safe at any scale; the semi-join then
    runs locally in each task of the order scan.  A NULL region never matches.
    """
    return eligible.join(F.broadcast(top.select("region")), "region", "left_semi").select(
        *ORDER_USER_COLUMNS)


def scoped_orders(orders: DataFrame, users: DataFrame,
                  config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Delivered or canceled orders of the ``top_n_regions`` busiest regions: the mart's scope."""
    top = top_regions(eligible_region_counts(orders, users, config), config.top_n_regions)
    return in_regions(status_filtered_orders(orders, users, config), top)


def restrict_to_scope(child: DataFrame, scoped: DataFrame) -> DataFrame:
    """Rows of ``child`` whose order is in ``scoped``, repeated rows kept as they are."""
    return child.join(scoped.select("order_id"), "order_id", "left_semi").select(*child.columns)


def orders_without_buyer(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders whose buyer is NULL or absent from ``users``."""
    known = users.select("buyer_id").where(F.col("buyer_id").isNotNull())
    return orders.join(known, "buyer_id", "left_anti").select(*ORDER_COLUMNS)
