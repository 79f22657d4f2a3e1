"""Reports over the stored mart: order-count segments, top customers, regions, cohorts.

All means are exact values rounded half away from zero (``round_div``).  Grouped reports
aggregate map-side before their shuffle, so their few output groups (segments, regions, months)
never receive raw rows; the ranked report keeps only the best ``k`` rows of each partition before
a single small task ranks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.config import CORRECTED_BANDS, DEFAULT_CONFIG, MartConfig
from marketmart.functions import interval_seconds, minutes_interval, percent_text, round_div
from marketmart.operators.features import KEYS, MART_COLUMNS
from marketmart.operators.orders import RATING_TYPE, order_costs

COST_SUM_TYPE = "decimal(28,2)"


# --- Report 1: order-count segments ---------------------------------------------------------

def user_totals(mart: DataFrame) -> DataFrame:
    """Orders and delivered spend per person, added up across regions (NULL user_id one row)."""
    return mart.groupBy("user_id").agg(
        F.sum("total_orders").cast("bigint").alias("u_total_orders"),
        F.sum("total_order_costs").cast(COST_SUM_TYPE).alias("u_total_order_costs"),
    )


def segment_label(count: Column, bands=DEFAULT_CONFIG.bands,
                  unknown: str = DEFAULT_CONFIG.unknown_segment) -> Column:
    """The label of the first band (label, low, high) containing ``count``; ``unknown`` if none."""
    label = None
    for name, low, high in bands:
        test = F.lit(True)
        if low is not None:
            test = test & (count >= low)
        if high is not None:
            test = test & (count <= high)
        label = F.when(test, name) if label is None else label.when(test, name)
    return F.lit(unknown) if label is None else label.otherwise(unknown)


def assign_segments(totals: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """``user_totals`` plus the segment of each person."""
    return totals.withColumn(
        "segment", segment_label(F.col("u_total_orders"), config.bands, config.unknown_segment))


def segment_summary(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report 1: size, mean orders and mean order cost per segment, largest segment first.

    ``avg_cost`` divides delivered spend by all orders, canceled ones included.
    """
    segments = assign_segments(user_totals(mart), config)
    return (segments.groupBy("segment")
            .agg(F.count("user_id").alias("count_users"),
                 F.sum("u_total_orders").alias("_orders"),
                 F.count(F.lit(1)).alias("_groups"),
                 F.sum("u_total_order_costs").alias("_costs"))
            .select("segment", "count_users",
                    round_div(F.col("_orders"), F.col("_groups")).alias("avg_orders"),
                    round_div(F.col("_costs"), F.col("_orders")).alias("avg_cost"))
            .orderBy(F.col("count_users").desc(), F.col("segment")))


def segment_summary_corrected(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report 1 with the last segment starting at exactly 11 orders."""
    return segment_summary(mart, config.with_(bands=CORRECTED_BANDS))


# --- Report 2: top repeat customers ---------------------------------------------------------

def top_users(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report 2: the first ``top_k`` rows with at least ``min_orders`` orders, by mean delivered
    order cost descending, dense-ranked; rows without a cost rank first unless ``nulls_first``
    is off.

    The cut happens before the ranking: the first k rows in cost order hold every distinct cost
    above them, so their dense ranks over those k rows equal their ranks over all rows.  The
    global sort is planned as a per-partition top-k, and only k rows reach the ranking window.
    """
    cost = F.col("avg_order_cost")
    by_cost = cost.desc_nulls_first() if config.nulls_first else cost.desc_nulls_last()
    keys = [F.col(k).asc_nulls_first() for k in KEYS]
    best = (mart.where(F.col("total_orders") >= config.min_orders)
            .orderBy(by_cost, *keys)
            .limit(config.top_k))
    ranked = best.withColumn("order_cost_rank", F.dense_rank().over(Window.orderBy(by_cost)))
    return ranked.select(*MART_COLUMNS, "order_cost_rank").orderBy("order_cost_rank", *keys)


# --- Report 3: regions ----------------------------------------------------------------------

def region_summary(mart: DataFrame) -> DataFrame:
    """Report 3: per region, people, orders, mean order cost and percent shares (as text) of
    installment orders, promo orders and people who canceled.  ``avg_cost`` is the unweighted
    mean of the already rounded per-person means."""
    grouped = mart.groupBy("region").agg(
        F.count("user_id").alias("count_users"),
        F.sum("total_orders").cast("bigint").alias("sum_orders"),
        F.sum("avg_order_cost").alias("_cost_sum"),
        F.count("avg_order_cost").alias("_cost_n"),
        F.sum("num_installment_orders").alias("_inst"),
        F.sum("num_orders_with_promo").alias("_promo"),
        F.sum("used_cancel").alias("_cancel"),
        F.count("used_cancel").alias("_cancel_n"),
    )
    return grouped.select(
        "region", "count_users", "sum_orders",
        round_div(F.col("_cost_sum"), F.col("_cost_n")).alias("avg_cost"),
        percent_text(round_div(F.col("_inst") * 100, F.col("sum_orders"))).alias(
            "part_installments"),
        percent_text(round_div(F.col("_promo") * 100, F.col("sum_orders"))).alias("part_promo"),
        percent_text(round_div(F.col("_cancel") * 100, F.col("_cancel_n"))).alias("part_cancel"),
    )


# --- Report 4: first-order cohorts ----------------------------------------------------------

def month_name(month: Column, names=DEFAULT_CONFIG.month_names) -> Column:
    """Name of a month number 1-12 from a fixed list (no locale involved)."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), month)


def _cohort_aggregates() -> list[Column]:
    return [
        F.count("user_id").alias("count_user"),
        F.sum("total_orders").cast("bigint").alias("sum_orders"),
        F.sum("avg_order_cost").alias("_cost_sum"),
        F.count("avg_order_cost").alias("_cost_n"),
        F.sum(F.col("avg_order_rating").cast(RATING_TYPE)).alias("_rating_sum"),
        F.count("avg_order_rating").alias("_rating_n"),
        F.sum("used_money_transfer").alias("_transfer"),
        F.sum(interval_seconds("lifetime")).alias("_life_sum"),
        F.count("lifetime").alias("_life_n"),
    ]


def _cohort_columns() -> list[Column]:
    return [
        "count_user", "sum_orders",
        round_div(F.col("_cost_sum"), F.col("_cost_n")).alias("avg_cost"),
        round_div(F.col("_rating_sum"), F.col("_rating_n")).alias("avg_rating"),
        round_div(F.col("_transfer") * 100, F.col("count_user")).alias("part_money_transfer"),
        minutes_interval(F.col("_life_sum"), F.col("_life_n")).alias("avg_lifetime"),
    ]


def _first_month() -> Column:
    return F.trunc(F.to_date(F.col("first_order_ts")), "month")


def monthly_cohorts(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report 4: mart rows whose first order fell in ``cohort_year``, per calendar month.

    The year test is a half-open range on the timestamp, which Parquet can use to skip data.
    """
    start = F.lit(f"{config.cohort_year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{config.cohort_year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    in_year = mart.where((F.col("first_order_ts") >= start) & (F.col("first_order_ts") < end))
    grouped = in_year.groupBy(F.month("first_order_ts").alias("_month")).agg(
        *_cohort_aggregates())
    return (grouped.orderBy("_month")
            .select(month_name(F.col("_month"), config.month_names).alias("month"),
                    *_cohort_columns()))


def monthly_cohorts_all_years(mart: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report 4 over every month of the span, keyed by the month's first day."""
    grouped = (mart.where(F.col("first_order_ts").isNotNull())
               .groupBy(_first_month().alias("cohort_month"))
               .agg(*_cohort_aggregates()))
    return (grouped.orderBy("cohort_month")
            .select("cohort_month",
                    month_name(F.month("cohort_month"), config.month_names).alias("month"),
                    *_cohort_columns()))


# --- Companion views of the mart ------------------------------------------------------------

def multi_region_persons(mart: DataFrame) -> DataFrame:
    """People with mart rows in two or more regions, the case report 1 merges."""
    return (mart.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("region").alias("region_count"),  # mart keys are unique
                 F.sum("total_orders").cast("bigint").alias("u_total_orders"))
            .where(F.col("region_count") >= 2))


def region_mean_delivered_order_cost(scope: DataFrame, items: DataFrame,
                                     config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per scope region, the order-weighted mean cost of delivered orders with a cost.

    Unlike report 3, every order weighs the same, whoever placed it (NULL user_id included).
    """
    delivered_cost = F.when(F.col("order_status") == config.delivered, F.col("order_cost"))
    costs = scope.select("order_id", "region", "order_status").join(
        order_costs(items), "order_id", "left")
    grouped = costs.groupBy("region").agg(F.count(delivered_cost).alias("delivered_orders"),
                                          F.sum(delivered_cost).alias("_sum"))
    return grouped.select(
        "region", "delivered_orders", F.col("_sum").cast(COST_SUM_TYPE).alias("total_cost"),
        round_div(F.col("_sum"), F.col("delivered_orders")).alias("avg_delivered_order_cost"))
