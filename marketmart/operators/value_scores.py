"""Customers scored from 1 to 5 by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.functions.ranks import count_below
from marketmart.operators.orders import COST_TYPE, order_costs
from marketmart.sources.store import store_and_reload

MEASURES = {"last_order_date": "recency_score", "orders": "frequency_score", "spend": "spend_score"}
LEVELS = 5


def purchases_per_person(eligible: DataFrame, items: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Date of the last delivered order, number of orders and spend of every person, regions merged."""
    delivered = eligible.where((F.col("order_status") == config.delivered) & F.col("user_id").isNotNull()
                               & F.col("order_purchase_ts").isNotNull())
    return delivered.join(order_costs(items), "order_id", "left").groupBy("user_id").agg(
        F.to_date(F.max("order_purchase_ts")).alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"), F.sum("order_cost").cast(COST_TYPE).alias("spend"))


def customer_value_scores(eligible: DataFrame, items: DataFrame, folder: str,
                          config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per person the three measures and their scores: 1 + floor(5 x persons strictly worse / all persons).

    Persons equal in a measure share its score, and an unknown spend is worse than any other.  Intermediate
    tables are stored under ``folder``.
    """
    people = store_and_reload(purchases_per_person(eligible, items, config), f"{folder}/people")
    total = F.lit(people.count())
    scored = people
    for measure, score in MEASURES.items():
        ranks = count_below(people, measure, f"{folder}/{measure}")
        level = (F.floor(F.col("below") * LEVELS / total) + 1).cast("int").alias(score)
        levels = ranks.select(F.col(measure).alias("_value"), level)
        scored = scored.join(levels, F.col(measure).eqNullSafe(F.col("_value"))).drop("_value")
    return scored.select("user_id", *MEASURES, *MEASURES.values())


# The same in DuckDB's SQL: rank() gives one more than the number of persons strictly worse.
CUSTOMER_VALUE_SCORES_SQL = """
WITH costs AS (
  SELECT order_id, sum(price) + sum(delivery_cost) AS cost FROM order_items GROUP BY order_id
),
people AS (
  SELECT b.user_id, CAST(max(o.order_purchase_ts) AS DATE) AS last_order_date, count(*) AS orders,
         CAST(sum(c.cost) AS DECIMAL(28,2)) AS spend
  FROM shop_orders o JOIN buyers b USING (buyer_id) LEFT JOIN costs c USING (order_id)
  WHERE o.order_status = 'Доставлено' AND b.user_id IS NOT NULL AND o.order_purchase_ts IS NOT NULL
  GROUP BY b.user_id
)
SELECT user_id, last_order_date, orders, spend,
       1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY spend NULLS FIRST) - 1) // count(*) OVER ()
FROM people
"""
