"""What was known about a customer at the moment of each order.

Later orders and later answers never change a row, so the features can train a model that predicts an
order's outcome.  A review counts once its order has been placed and its answer has been given, that is
from the later of the two times on.  So orders and reviews merge into one timeline per customer, and every
feature is a sum over the part of it before the order.

The timeline is summed per day first and inside each day afterwards.  A customer with a large share of all
orders is thus spread over many tasks, each with one day at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.functions import interval_seconds
from marketmart.operators.orders import COST_TYPE, order_costs, repair_review_scores

# Running sums of the timeline.  NULL stands for "nothing to add up", as in SQL's sum.
_SUMS = ["orders", "canceled", "spend", "reviews", "score"]


def _plus(a: Column, b: Column) -> Column:
    """a + b, where NULL adds nothing; NULL only if both are."""
    return F.coalesce(a + b, a, b)


def _added(config: MartConfig) -> dict[str, Column]:
    """What a row of the timeline adds to each sum."""
    placed, status = F.col("order").isNotNull(), F.col("order.order_status")
    return {"orders": F.when(placed, 1), "canceled": (status == config.canceled).cast("int"),
            "spend": F.when(status == config.delivered, F.col("order.order_cost")),
            "reviews": F.when(~placed, 1), "score": F.col("review_score")}


def timeline(placed: DataFrame, reviews: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per order and one per answered review, at the moment when it became known.

    ``placed`` has order_id, user_id, order_purchase_ts, order_status and order_cost.  A row has either an ``order``
    (its id, status and cost) or a ``review_score``.
    """
    bought = placed.select("user_id", F.col("order_purchase_ts").alias("at"),
                           F.struct("order_id", "order_status", "order_cost").alias("order"))
    answered = (repair_review_scores(reviews, config)
                .where("review_score is not null and review_answer_timestamp is not null")
                .select("order_id", "review_score", "review_answer_timestamp")
                .join(placed.select("order_id", "user_id", "order_purchase_ts"), "order_id"))
    known = answered.select("user_id", F.greatest("order_purchase_ts", "review_answer_timestamp").alias("at"), "review_score")
    return bought.unionByName(known, allowMissingColumns=True).withColumn("day", F.to_date("at"))


def known_before(moments: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The orders of ``timeline``, each with the sums over all strictly earlier rows of the customer."""
    added, last_order = _added(config), F.when(F.col("order").isNotNull(), F.col("at"))
    microseconds = (interval_seconds(F.col("at") - F.col("day").cast("timestamp_ntz")) * 1_000_000).cast("bigint")
    days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("user_id", "day").orderBy(microseconds).rangeBetween(Window.unboundedPreceding, -1)

    # The days' totals and the sums inside each day are taken from the same shuffled rows.
    moments = moments.repartition("user_id", "day")
    totals = moments.groupBy("user_id", "day").agg(
        *(F.sum(value).alias(c) for c, value in added.items()), F.max(last_order).alias("last_order"))
    # A customer's first day has nothing before it and is left out.
    earlier = (totals.select("user_id", "day", F.struct(
        *(F.sum(c).over(days).alias(c) for c in _SUMS), F.max("last_order").over(days).alias("last_order")).alias("before"))
        .where("before.orders is not null or before.reviews is not null"))
    today = F.struct(*(F.sum(value).over(inside).alias(c) for c, value in added.items()),
                     F.max(last_order).over(inside).alias("last_order"))
    return (moments.withColumn("today", today).where("order is not null")
            .join(earlier, ["user_id", "day"], "left")
            .select("order.order_id", "user_id", "at", "order.order_status",
                    *(_plus(F.col(f"before.{c}"), F.col(f"today.{c}")).alias(c) for c in _SUMS),
                    F.greatest("before.last_order", "today.last_order").alias("last_order")))


def order_history_features(eligible: DataFrame, items: DataFrame, reviews: DataFrame,
                           config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per attributed order with a purchase time, the customer's orders and reviews known before it.

    ``eligible`` are delivered and canceled orders with their users (``status_filtered_orders``).  Orders
    placed at the same moment do not count for each other.
    """
    placed = (eligible.where("user_id is not null and order_purchase_ts is not null")
              .select("order_id", "user_id", "order_purchase_ts", "order_status")
              .join(order_costs(items), "order_id", "left"))
    orders = known_before(timeline(placed, reviews, config), config).withColumnRenamed("at", "order_purchase_ts")
    since = F.floor(interval_seconds(F.col("order_purchase_ts") - F.col("last_order")))
    return orders.select(
        "order_id", "user_id", "order_purchase_ts", "order_status",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("prior_orders"),
        F.coalesce("canceled", F.lit(0)).cast("bigint").alias("prior_canceled_orders"),
        F.col("spend").cast(COST_TYPE).alias("prior_spend"),
        since.cast("bigint").alias("seconds_since_last_order"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("prior_reviews"),
        (F.col("score").cast("double") / F.col("reviews")).alias("prior_avg_score"))


# The same in DuckDB's SQL, over views named like the stored tables: every pair of an order and an earlier one.
ORDER_HISTORY_FEATURES_SQL = """
WITH costs AS (
  SELECT order_id, sum(price) + sum(delivery_cost) AS cost FROM order_items GROUP BY order_id
),
placed AS (
  SELECT o.order_id, b.user_id, o.order_purchase_ts, o.order_status, c.cost
  FROM shop_orders o JOIN buyers b USING (buyer_id) LEFT JOIN costs c USING (order_id)
  WHERE o.order_status IN ('Доставлено', 'Отменено') AND b.user_id IS NOT NULL AND o.order_purchase_ts IS NOT NULL
),
moments AS (SELECT DISTINCT user_id, order_purchase_ts FROM placed),
past AS (
  SELECT m.user_id, m.order_purchase_ts, count(*) AS orders,
         count(*) FILTER (WHERE e.order_status = 'Отменено') AS canceled,
         sum(e.cost) FILTER (WHERE e.order_status = 'Доставлено') AS spend,
         max(e.order_purchase_ts) AS last_order
  FROM moments m JOIN placed e ON e.user_id = m.user_id AND e.order_purchase_ts < m.order_purchase_ts
  GROUP BY ALL
),
scores AS (
  SELECT m.user_id, m.order_purchase_ts, count(*) AS reviews,
         avg(CASE WHEN r.review_score > 5 THEN r.review_score // 10 ELSE r.review_score END) AS score
  FROM moments m JOIN placed e ON e.user_id = m.user_id AND e.order_purchase_ts < m.order_purchase_ts
  JOIN order_reviews r ON r.order_id = e.order_id
  WHERE r.review_score IS NOT NULL AND r.review_answer_timestamp < m.order_purchase_ts
  GROUP BY ALL
)
SELECT p.order_id, p.user_id, p.order_purchase_ts, p.order_status, coalesce(orders, 0), coalesce(canceled, 0),
       CAST(spend AS DECIMAL(28,2)), CAST(floor(epoch(p.order_purchase_ts - last_order)) AS BIGINT),
       coalesce(reviews, 0), CAST(score AS DOUBLE)
FROM placed p LEFT JOIN past USING (user_id, order_purchase_ts) LEFT JOIN scores USING (user_id, order_purchase_ts)
"""
