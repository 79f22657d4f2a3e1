"""Data-quality views of the inputs: per-table profile and the checks made before the mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.sources.tables import TABLE_FILES, TABLE_KEYS, Tables


def table_profile(df: DataFrame, name: str, key: str) -> DataFrame:
    """One row: row count, distinct and NULL keys, and rows that exactly repeat another.

    Rows are first grouped on all columns (NULL equal to NULL), so one aggregation yields both
    the row count and the number of distinct rows.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.sum("_copies").alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.sum(F.when(F.col(key).isNull(), F.col("_copies")).otherwise(0)).alias("null_keys"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("row_count", "distinct_keys", "null_keys", "repeated_rows")])


def input_table_profile(tables: Tables) -> DataFrame:
    """``table_profile`` of the five inputs, under their stored names."""
    parts = [table_profile(tables.get(t), TABLE_FILES[t], TABLE_KEYS[t]) for t in TABLE_FILES]
    return reduce(DataFrame.unionByName, parts)


def _as_checks(one_row: DataFrame) -> DataFrame:
    columns = one_row.columns
    return one_row.select(*[F.col(c).cast("bigint") for c in columns]).unpivot(
        [], columns, "check", "value")


def source_checkpoints(tables: Tables, scoped: DataFrame, mart: DataFrame,
                       config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The data checks made before trusting the mart, as (check, value) rows.

    Key uniqueness (rows against distinct ids), scope size, review coverage, zero-installment
    payments, out-of-range scores, orders without a known buyer and multi-region persons.
    """
    orders, reviews = tables.orders, tables.order_reviews
    known = tables.users.select("buyer_id").where(F.col("buyer_id").isNotNull()).distinct()
    parts = [
        orders.agg(F.count(F.lit(1)).alias("orders"),
                   F.count_distinct("order_id").alias("order_ids")),
        scoped.agg(F.count(F.lit(1)).alias("scoped_orders"),
                   F.count_distinct("order_id").alias("scoped_order_ids")),
        reviews.agg(F.count(F.lit(1)).alias("reviews"),
                    F.count_distinct("review_id").alias("review_ids"),
                    F.count_distinct("order_id").alias("reviewed_orders"),
                    F.count_if(F.col("review_score") > config.max_score)
                    .alias("scores_above_five")),
        tables.order_payments.agg(
            F.count_if(F.col("payment_installments") == 0).alias("zero_installment_payments")),
        orders.join(known, "buyer_id", "left_anti").agg(
            F.count(F.lit(1)).alias("orders_without_buyer")),
        mart.where(F.col("user_id").isNotNull()).groupBy("user_id")
        .agg(F.count_distinct("region").alias("_regions"))
        .agg(F.count_if(F.col("_regions") >= 2).alias("multi_region_persons")),
    ]
    return reduce(DataFrame.unionByName, [_as_checks(p) for p in parts])
