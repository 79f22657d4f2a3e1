"""Review response times: how long buyers take to answer a review request, per region.

A review is requested at ``review_creation_date`` and answered at ``review_answer_timestamp``.
Answers stamped before the request are clock or entry errors; they are counted apart and kept
out of the delay figures.

Scale: one buyer record can place a large share of all orders, so reviews are reduced to one
partial row per buyer (a map-side combined aggregation) before they meet ``users``; the join
then moves one row per buyer, and the final per-region aggregation sees one row per buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.functions import interval_seconds, round_div
from marketmart.operators.orders import repair_review_scores

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

REVIEW_TIME_COLUMNS = ["region", "reviews", "unanswered", "answered_before_request", "answered",
                       "mean_response_hours", "max_response_hours", "answered_within_day_pct"]


def _counts_and_delays(df: DataFrame, keys: list[str], first_pass: bool) -> DataFrame:
    """Decomposable review statistics per ``keys``: from raw reviews, or re-added from partials."""
    if first_pass:
        asked, answered_at = F.col("review_creation_date"), F.col("review_answer_timestamp")
        delay = interval_seconds(answered_at - asked)
        on_time = answered_at >= asked
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(answered_at.isNull()).alias("unanswered"),
            F.count_if(answered_at < asked).alias("answered_before_request"),
            F.count_if(on_time).alias("answered"),
            F.sum(F.when(on_time, delay)).alias("_delay_s"),
            F.max(F.when(on_time, delay)).alias("_max_delay_s"),
            F.count_if(on_time & (delay <= SECONDS_PER_DAY)).alias("_within_day"),
        )
    return df.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c)
          for c in ("reviews", "unanswered", "answered_before_request", "answered", "_within_day")],
        F.sum("_delay_s").alias("_delay_s"),
        F.max("_max_delay_s").alias("_max_delay_s"),
    )


def review_response_times(reviews: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per region of the reviewed order's buyer: reviews, unanswered ones, answers stamped before
    the request, answers on or after it, their mean and longest delay in hours and the percent
    answered within a day (2 decimals).

    Reviews of unknown orders, and orders of unknown buyers, fall in the NULL region group.
    """
    with_buyer = (reviews.select("order_id", "review_creation_date", "review_answer_timestamp")
                  .join(orders.select("order_id", "buyer_id"), "order_id", "left"))
    per_buyer = _counts_and_delays(with_buyer, ["buyer_id"], first_pass=True)
    regions = users.select("buyer_id", "region")
    per_region = _counts_and_delays(per_buyer.join(regions, "buyer_id", "left"), ["region"],
                                    first_pass=False)
    return per_region.select(
        "region", "reviews", "unanswered", "answered_before_request", "answered",
        round_div(F.col("_delay_s"), F.col("answered") * SECONDS_PER_HOUR)
        .alias("mean_response_hours"),
        round_div(F.col("_max_delay_s"), F.lit(SECONDS_PER_HOUR)).alias("max_response_hours"),
        round_div(F.col("_within_day") * 100, F.col("answered")).alias("answered_within_day_pct"),
    )


def review_score_distribution(reviews: DataFrame, eligible: DataFrame,
                              config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region of the reviewed order: reviews by repaired score 1 to 5, those still outside that
    range and those without a score.  Only reviews of ``eligible`` orders count.
    """
    score = F.col("review_score")
    scored = repair_review_scores(reviews, config).select("order_id", "review_score")
    return scored.join(eligible.select("order_id", "region"), "order_id").groupBy("region").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count_if(score == n).alias(f"score_{n}") for n in range(1, 6)],
        F.count_if(~score.between(1, 5)).alias("out_of_range"),
        F.count_if(score.isNull()).alias("no_score"))
