"""Approximate dashboards: distinct people per region and month, order-cost quantiles.

These use Spark's mergeable sketches (HyperLogLog for distinct counts, Greenwald-Khanna
summaries for quantiles).  Each task builds a small sketch and only sketches are shuffled, so
the cost stays flat however skewed the regions are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.operators.orders import COST_TYPE, order_costs

# The distinct-count sketch has 2 ** DISTINCT_BITS registers: an error of about 1%, and nearly exact
# counts for small groups.
DISTINCT_BITS = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.9)


def approx_distinct_persons_by_region(eligible: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Estimated distinct non-NULL ``user_id`` per region group (NULL region one group)."""
    return eligible.groupBy("region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(bits))).cast("bigint").alias("approx_persons"))


def approx_monthly_active_persons(eligible: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Estimated distinct people ordering in each calendar month, across all regions."""
    month = F.trunc(F.to_date("order_purchase_ts"), "month")
    return (eligible.where(F.col("order_purchase_ts").isNotNull())
            .groupBy(month.alias("order_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(bits))).cast("bigint").alias("approx_persons")))


def approx_order_cost_quantiles_by_region(eligible: DataFrame, items: DataFrame,
                                          config: MartConfig = DEFAULT_CONFIG,
                                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles and 90th percentile of delivered order cost."""
    delivered = eligible.where(F.col("order_status") == config.delivered).select(
        "order_id", "region")
    costs = delivered.join(order_costs(items), "order_id").where(
        F.col("order_cost").isNotNull())
    summary = costs.groupBy("region").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("order_cost", list(QUANTILES), accuracy).alias("_q"))
    return summary.select(
        "region", "delivered_orders",
        *[F.col("_q")[i].cast(COST_TYPE).alias(f"cost_p{int(q * 100)}")
          for i, q in enumerate(QUANTILES)])
