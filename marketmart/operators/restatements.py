"""How far a month's revenue changed after its end, because orders and items reach the store late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.functions import round_div
from marketmart.operators.orders import COST_TYPE, order_costs

# Days after the month's end at which revenue is looked at again, and the percent of it that makes a month reportable.
LATER_DAYS = 30
REPORTABLE_PERCENT = 99


def revenue_by_day_known(orders: DataFrame, items: DataFrame, arrivals: DataFrame,
                         config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Delivered orders and revenue per month of purchase and day on which both order and items had arrived.

    ``known_on`` is NULL for orders of which either part has no arrival day.
    """
    # greatest() would skip a missing day.
    both = F.when(F.col("order_arrived").isNotNull() & F.col("items_arrived").isNotNull(),
                  F.greatest("order_arrived", "items_arrived"))
    delivered = orders.where((F.col("order_status") == config.delivered) & F.col("order_purchase_ts").isNotNull())
    return (delivered.select("order_id", F.trunc(F.to_date("order_purchase_ts"), "month").alias("order_month"))
            .join(order_costs(items).where("order_cost is not null"), "order_id")
            .join(arrivals.select("order_id", both.alias("known_on")), "order_id", "left")
            .groupBy("order_month", "known_on")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_cost").cast(COST_TYPE).alias("revenue")))


def revenue_restatements(days: DataFrame) -> DataFrame:
    """Per month: revenue, what was known of it at the month's end and later, and when it could be reported.

    ``days`` are the rows of ``revenue_by_day_known``.
    """
    month = Window.partitionBy("order_month")
    so_far = month.orderBy(F.col("known_on").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    end = F.last_day("order_month")

    def known_by(day: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("known_on") <= day, F.col("revenue"))), F.lit(0)).cast(COST_TYPE)

    reportable = F.col("known") * 100 >= F.col("total") * REPORTABLE_PERCENT
    months = (days.withColumn("known", F.sum("revenue").over(so_far)).withColumn("total", F.sum("revenue").over(month))
              .groupBy("order_month").agg(
                  F.sum("orders").alias("delivered_orders"), F.sum("revenue").cast(COST_TYPE).alias("revenue"),
                  known_by(end).alias("revenue_at_month_end"), known_by(F.date_add(end, LATER_DAYS)).alias("revenue_30_days_later"),
                  F.min(F.when(reportable, F.col("known_on"))).alias("report_date")))
    some = F.col("revenue") > 0
    late = ((F.col("revenue") - F.col("revenue_at_month_end")) * 100).cast("decimal(38,0)")
    share = round_div(late * 100, (F.col("revenue") * 100).cast("decimal(38,0)"))
    return months.select("order_month", "delivered_orders", "revenue", "revenue_at_month_end", "revenue_30_days_later",
                         F.when(some, share).alias("late_share"), F.when(some, F.col("report_date")).alias("report_date"))


# The same in DuckDB's SQL: every month looked at on every day on which something arrived.
REVENUE_RESTATEMENTS_SQL = """
WITH costs AS (SELECT order_id, sum(price) + sum(delivery_cost) AS cost FROM order_items GROUP BY order_id),
sold AS (
  SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS m, cost,
         CASE WHEN order_arrived > items_arrived THEN order_arrived WHEN order_arrived IS NOT NULL THEN items_arrived END AS known
  FROM shop_orders JOIN costs USING (order_id) LEFT JOIN order_arrivals USING (order_id)
  WHERE order_status = 'Доставлено' AND order_purchase_ts IS NOT NULL AND cost IS NOT NULL
),
months AS (
  SELECT m, count(*) AS orders, sum(cost) AS revenue,
         coalesce(sum(cost) FILTER (WHERE known <= last_day(m)), 0) AS at_end,
         coalesce(sum(cost) FILTER (WHERE known <= last_day(m) + 30), 0) AS later
  FROM sold GROUP BY m
),
looks AS (
  SELECT d.m, d.known, sum(s.cost) AS seen
  FROM (SELECT DISTINCT m, known FROM sold) d JOIN sold s ON s.m = d.m AND s.known <= d.known GROUP BY ALL
)
SELECT m, orders, revenue, at_end, later,
       CASE WHEN revenue > 0 THEN CAST(round(CAST(100 * (revenue - at_end) AS DECIMAL(38,6)) / revenue, 2) AS DECIMAL(18,2)) END,
       CASE WHEN revenue > 0 THEN (SELECT min(known) FROM looks l WHERE l.m = months.m AND 100 * seen >= 99 * revenue) END
FROM months
"""
