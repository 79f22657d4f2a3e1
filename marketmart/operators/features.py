"""Customer-level features per (user_id, region): the ``product_user_features`` mart.

The mart is built as one wide order table (scope orders left-joined to the fused order features)
followed by a single aggregation on the keys.  Compared with three per-topic aggregations joined
back on the keys, this saves two shuffles and two joins of the customer-sized intermediates.  The
standalone operators (``user_activity``, ``user_spend``, ``user_payment_flags``) use the same
aggregate definitions, each over only the child tables it needs.

The aggregation is partial (map-side) before its shuffle on (user_id, region); a buyer record that
places a large share of all orders is therefore combined in every map task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.functions import round_div
from marketmart.operators.orders import COST_TYPE, RATING_TYPE, order_features
from marketmart.operators.scope import scoped_orders, status_filtered_orders
from marketmart.sources.tables import Tables

KEYS = ["user_id", "region"]

ACTIVITY_COLUMNS = [
    "first_order_ts", "last_order_ts", "lifetime", "total_orders", "avg_order_rating",
    "num_orders_with_rating", "num_canceled_orders", "canceled_orders_ratio",
]
SPEND_COLUMNS = ["total_order_costs", "avg_order_cost", "num_installment_orders",
                 "num_orders_with_promo"]
FLAG_COLUMNS = ["used_money_transfer", "used_installments", "used_cancel"]
MART_COLUMNS = KEYS + ACTIVITY_COLUMNS + SPEND_COLUMNS + FLAG_COLUMNS

# Stored schema of the mart, as DDL.
MART_SCHEMA = (
    "user_id string, region string, first_order_ts timestamp_ntz, last_order_ts timestamp_ntz, "
    "lifetime interval day to second, total_orders bigint, avg_order_rating double, "
    "num_orders_with_rating bigint, num_canceled_orders bigint, canceled_orders_ratio double, "
    "total_order_costs decimal(28,2), avg_order_cost decimal(18,2), "
    "num_installment_orders bigint, num_orders_with_promo bigint, used_money_transfer int, "
    "used_installments int, used_cancel int")

# Columns that a group with a NULL key cannot have (they come from key-matched joins).
MASKED_COLUMNS = SPEND_COLUMNS + FLAG_COLUMNS


def _status(config: MartConfig, which: str) -> Column:
    return F.col("order_status") == getattr(config, which)


# Aggregates over the wide order table, then the expressions that finish them.

def activity_aggregates(config: MartConfig) -> list[Column]:
    rating = F.col("order_rating")
    return [
        F.min("order_purchase_ts").alias("first_order_ts"),
        F.max("order_purchase_ts").alias("last_order_ts"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(rating.cast(RATING_TYPE)).alias("_rating_sum"),
        F.count(rating).alias("num_orders_with_rating"),
        F.count_if(_status(config, "canceled")).alias("num_canceled_orders"),
    ]


def activity_columns() -> dict[str, Column]:
    return {
        "lifetime": F.col("last_order_ts") - F.col("first_order_ts"),
        "avg_order_rating": F.col("_rating_sum").cast("double")
        / F.nullif(F.col("num_orders_with_rating"), F.lit(0)).cast("double"),
        "canceled_orders_ratio": (F.col("num_canceled_orders") * 100).cast("double")
        / F.col("total_orders").cast("double"),
    }


def spend_aggregates(config: MartConfig) -> list[Column]:
    delivered_cost = F.when(_status(config, "delivered"), F.col("order_cost"))
    return [
        F.sum(delivered_cost).alias("_cost_sum"),
        F.count(delivered_cost).alias("_cost_n"),
        F.sum("installment_orders").alias("num_installment_orders"),
        F.sum("promo_orders").alias("num_orders_with_promo"),
    ]


def spend_columns() -> dict[str, Column]:
    return {
        "total_order_costs": F.col("_cost_sum").cast(COST_TYPE),
        "avg_order_cost": round_div(F.col("_cost_sum"), F.col("_cost_n"), 2),
    }


def flag_aggregates(config: MartConfig) -> list[Column]:
    return [
        F.max(F.when(F.col("transfer_first") == 1, 1).otherwise(0)).cast("int")
        .alias("used_money_transfer"),
        F.max("installment_orders").cast("int").alias("used_installments"),
        F.max(F.when(_status(config, "canceled"), 1).otherwise(0)).cast("int")
        .alias("used_cancel"),
    ]


def _wide_orders(scope: DataFrame, features: DataFrame) -> DataFrame:
    """Scope orders with their order features; every scope order appears once."""
    return scope.join(features, "order_id", "left")


def _finish(grouped: DataFrame, columns: list[str], extra: dict[str, Column]) -> DataFrame:
    return grouped.withColumns(extra).select(*KEYS, *columns)


def user_activity(scope: DataFrame, reviews: DataFrame,
                  config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """First and last order, lifetime, order count, ratings and cancellations per group."""
    wide = _wide_orders(scope, order_features(reviews=reviews, config=config))
    grouped = wide.groupBy(*KEYS).agg(*activity_aggregates(config))
    return _finish(grouped, ACTIVITY_COLUMNS, activity_columns())


def user_spend(scope: DataFrame, items: DataFrame, payments: DataFrame,
               config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Delivered spend, mean delivered order cost, installment and promo order counts."""
    wide = _wide_orders(scope, order_features(items=items, payments=payments, config=config))
    grouped = wide.groupBy(*KEYS).agg(*spend_aggregates(config))
    return _finish(grouped, SPEND_COLUMNS, spend_columns())


def user_payment_flags(scope: DataFrame, payments: DataFrame,
                       config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ever paid first by money transfer, ever used installments, ever canceled."""
    wide = _wide_orders(scope, order_features(payments=payments, config=config))
    grouped = wide.groupBy(*KEYS).agg(*flag_aggregates(config))
    return grouped.select(*KEYS, *FLAG_COLUMNS)


def features_over(scope: DataFrame, tables: Tables,
                  config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """All 17 mart columns for the groups of ``scope`` in one aggregation."""
    features = order_features(tables.order_items, tables.order_reviews, tables.order_payments,
                              config)
    return features_from(scope, features, config)


def features_from(scope: DataFrame, features: DataFrame,
                  config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """All 17 mart columns for the groups of ``scope``, given order-level ``features``.

    Groups whose user_id or region is NULL keep their activity columns; their spend and flag
    columns are NULL, as a key-matched join of separate aggregates would leave them.
    """
    wide = _wide_orders(scope, features)
    return finish_features(wide.groupBy(*KEYS).agg(
        *activity_aggregates(config), *spend_aggregates(config), *flag_aggregates(config)))


def finish_features(grouped: DataFrame) -> DataFrame:
    """The 17 mart columns from one row of aggregates per (user_id, region)."""
    finished = grouped.withColumns({**activity_columns(), **spend_columns()})
    keyed = F.col("user_id").isNotNull() & F.col("region").isNotNull()
    masked = {c: F.when(keyed, F.col(c)) for c in MASKED_COLUMNS}
    return finished.withColumns(masked).select(*MART_COLUMNS)


def user_features(tables: Tables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The customer feature mart over the scoped orders (top regions, delivered or canceled)."""
    return features_over(scoped_orders(tables.orders, tables.users, config), tables, config)


def all_region_user_features(tables: Tables, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The same mart over delivered or canceled orders of every region."""
    eligible = status_filtered_orders(tables.orders, tables.users, config)
    return features_over(eligible, tables, config)


def display_order(mart: DataFrame) -> DataFrame:
    """The mart sorted for display, most orders first (a range shuffle; not needed to store)."""
    return mart.orderBy(F.col("total_orders").desc(), *[F.col(k).asc_nulls_first() for k in KEYS])
