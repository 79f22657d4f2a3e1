"""The most orders a person placed within any 24 hours.

A person's time is cut into blocks as long as the span.  A span that begins in one block ends in the next, so it
holds the rest of its own block and the beginning of the next one.  Both are running counts inside a block: a
reseller with a large share of all orders is spread over as many tasks as they have active days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions import interval_seconds

SPAN = dt.timedelta(hours=24)


def order_bursts(attributed: DataFrame, span: dt.timedelta = SPAN) -> DataFrame:
    """Per person: orders, the largest number in any span, and the earliest beginning of such a span.

    ``attributed`` are orders with their users (``orders_with_users``).  A span begins at an order and leaves
    out the moment at which it ends.
    """
    length = span // dt.timedelta(microseconds=1)
    since = interval_seconds(F.col("order_purchase_ts") - F.expr("timestamp_ntz'1970-01-01'"))
    moments = (attributed.where("user_id is not null and order_purchase_ts is not null")
               .groupBy("user_id", "order_purchase_ts").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("at", (since * 1_000_000).cast("bigint"))
               .withColumn("offset", F.pmod("at", F.lit(length)))
               .withColumn("block", F.expr(f"(at - offset) div {length}")))

    # Every moment counts in its own block, and asks the next one for the orders before the end of its span.
    sides = F.array(*(F.struct(block.alias("block"), placed.alias("placed"), F.lit(own).alias("own")) for block, placed, own in (
        (F.col("block"), F.col("n"), True), (F.col("block") + 1, F.lit(0).cast("bigint"), False))))
    block = Window.partitionBy("user_id", "block")
    earlier = F.coalesce(F.sum("placed").over(block.orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = moments.select("user_id", "order_purchase_ts", "at", "offset", F.inline(sides)).select(
        "user_id", "order_purchase_ts", "at", "placed",
        F.when(F.col("own"), F.sum("placed").over(block) - earlier).otherwise(earlier).alias("held"))

    spans = parts.groupBy("user_id", "order_purchase_ts", "at").agg(F.sum("placed").alias("placed"), F.sum("held").alias("held"))
    fullest = F.max(F.struct("held", (-F.col("at")).alias("earliest"), "order_purchase_ts"))
    return (spans.groupBy("user_id").agg(F.sum("placed").alias("orders"), fullest.alias("burst"))
            .select("user_id", "orders", F.col("burst.held").alias("burst_orders"),
                    F.col("burst.order_purchase_ts").alias("burst_start")))


# The same in DuckDB's SQL: every order joined with those in its span.
ORDER_BURSTS_SQL = """
WITH placed AS (
  SELECT b.user_id, o.order_purchase_ts AS ts FROM shop_orders o JOIN buyers b USING (buyer_id)
  WHERE b.user_id IS NOT NULL AND o.order_purchase_ts IS NOT NULL
),
spans AS (
  SELECT s.user_id, s.ts, count(*) AS held
  FROM (SELECT DISTINCT * FROM placed) s
  JOIN placed p ON p.user_id = s.user_id AND p.ts >= s.ts AND p.ts < s.ts + INTERVAL 24 HOUR
  GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY held DESC, ts) AS place FROM spans)
SELECT user_id, (SELECT count(*) FROM placed p WHERE p.user_id = r.user_id), held, ts FROM ranked r WHERE place = 1
"""
