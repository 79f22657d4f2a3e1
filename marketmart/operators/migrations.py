"""How persons move between the order-count segments from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.config import CORRECTED_BANDS, DEFAULT_CONFIG, MartConfig
from marketmart.operators.reports import segment_label
from marketmart.sources import store_and_reload

MIGRATION_CONFIG = DEFAULT_CONFIG.with_(bands=CORRECTED_BANDS)


def moves_by_ordering(eligible: DataFrame, config: MartConfig = MIGRATION_CONFIG) -> DataFrame:
    """Per month and pair of segments before and after it: persons who ordered in the month, and their orders."""
    months = (eligible.where("user_id is not null and order_purchase_ts is not null")
              .groupBy("user_id", F.trunc(F.to_date("order_purchase_ts"), "month").alias("order_month"))
              .agg(F.count(F.lit(1)).alias("orders")))
    # One row per person and month.
    past = Window.partitionBy("user_id").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    after = F.sum("orders").over(past)
    before = after - F.col("orders")

    def segment(count: Column) -> Column:
        return segment_label(count, config.bands, config.unknown_segment)

    return (months.select("order_month", "orders", F.when(before > 0, segment(before)).alias("from_segment"),
                          segment(after).alias("to_segment"))
            .groupBy("order_month", "from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("persons"), F.sum("orders").alias("orders")))


def segment_migrations(eligible: DataFrame, folder: str, config: MartConfig = MIGRATION_CONFIG) -> DataFrame:
    """``moves_by_ordering`` for every month from the first to the last purchase, with those who did not order.

    Who did not order in a month stays in a segment.  Their number follows from the moves alone: a person joins
    them in the month after an order and leaves them with the next one.  The moves are stored under ``folder``.
    """
    moves = store_and_reload(moves_by_ordering(eligible, config), f"{folder}/moves")
    joined = moves.select(F.add_months("order_month", 1).alias("order_month"), F.col("to_segment").alias("segment"), "persons")
    left = moves.where("from_segment is not null").select(
        "order_month", F.col("from_segment").alias("segment"), (-F.col("persons")).alias("persons"))
    labels = F.array(*(F.lit(label) for label in dict.fromkeys([*(band[0] for band in config.bands), config.unknown_segment])))
    calendar = (moves.agg(F.min("order_month").alias("first"), F.max("order_month").alias("last")).where("first is not null")
                .select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("order_month"))
                .select("order_month", F.explode(labels).alias("segment"), F.lit(0).cast("bigint").alias("persons")))
    so_far = Window.partitionBy("segment").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    last = moves.agg(F.max("order_month")).scalar()
    idle = (calendar.unionByName(joined).unionByName(left).where(F.col("order_month") <= last)
            .groupBy("segment", "order_month").agg(F.sum("persons").alias("change"))
            .select("order_month", F.col("segment").alias("from_segment"), F.col("segment").alias("to_segment"),
                    F.sum("change").over(so_far).alias("persons"), F.lit(0).cast("bigint").alias("orders"))
            .where("persons > 0"))
    return (moves.unionByName(idle).groupBy("order_month", "from_segment", "to_segment")
            .agg(F.sum("persons").alias("persons"), F.sum("orders").alias("orders")))


# The same in DuckDB's SQL: every person looked at in every month.
SEGMENT_MIGRATIONS_SQL = """
WITH placed AS (
  SELECT b.user_id, CAST(date_trunc('month', o.order_purchase_ts) AS DATE) AS m
  FROM shop_orders o JOIN buyers b USING (buyer_id)
  WHERE o.order_status IN ('Доставлено', 'Отменено') AND b.user_id IS NOT NULL AND o.order_purchase_ts IS NOT NULL
),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM placed),
counts AS (
  SELECT months.m, user_id, count(*) FILTER (WHERE placed.m < months.m) AS before, count(*) AS after
  FROM months JOIN placed ON placed.m <= months.m GROUP BY ALL
),
bands AS (SELECT * FROM (VALUES ('1 заказ', 1, 1), ('2 — 5 заказов', 2, 5), ('6 — 10 заказов', 6, 10),
                                ('11 и более заказов', 11, 1000000000)) AS t(label, low, high))
SELECT m, f.label, t.label, count(*), CAST(sum(after - before) AS BIGINT)
FROM counts LEFT JOIN bands f ON before BETWEEN f.low AND f.high JOIN bands t ON after BETWEEN t.low AND t.high
GROUP BY ALL
"""
