"""Purchase habits over the scope orders: how often people reorder, how they pay first, and how
long cohorts keep ordering.

All are aggregations with map-side partial steps; none needs a window over a person's orders,
so a buyer record with a very large share of all orders costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.functions import interval_seconds, round_div
from marketmart.operators.features import KEYS
from marketmart.operators.orders import first_payment_types, order_payment_flags

SECONDS_PER_DAY = 86_400


def repeat_purchase_intervals(scope: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per person and region: delivered orders with a purchase time, the first and last of them,
    and the mean number of days between consecutive ones (2 decimals, NULL below two orders).

    The gaps between consecutive orders add up to last minus first, so their mean is
    (last - first) / (n - 1): one aggregation instead of a sorted window per person.
    """
    delivered = scope.where((F.col("order_status") == config.delivered)
                            & F.col("order_purchase_ts").isNotNull() & F.col("user_id").isNotNull())
    grouped = delivered.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.min("order_purchase_ts").alias("first_delivered_ts"),
        F.max("order_purchase_ts").alias("last_delivered_ts"),
    )
    span = interval_seconds(F.col("last_delivered_ts") - F.col("first_delivered_ts"))
    gaps = (F.col("delivered_orders") - 1) * SECONDS_PER_DAY
    return grouped.select(*KEYS, "delivered_orders", "first_delivered_ts", "last_delivered_ts",
                          round_div(span, gaps).alias("mean_days_between"))


def payment_type_mix_by_region(scope: DataFrame, payments: DataFrame) -> DataFrame:
    """Per region and purchase month: orders by first payment type and each type's percent share
    of the month's orders that have payments (2 decimals).  A NULL first type is its own group.

    Month totals come from a second aggregation of the per-type counts (at most a handful of rows
    per region and month), joined back on (region, month).
    """
    month = F.trunc(F.to_date("order_purchase_ts"), "month").alias("order_month")
    paid = (scope.where(F.col("order_purchase_ts").isNotNull())
            .join(first_payment_types(payments), "order_id"))
    per_type = paid.groupBy("region", month, "first_payment_type").agg(
        F.count(F.lit(1)).alias("orders"))
    totals = per_type.groupBy("region", "order_month").agg(F.sum("orders").alias("_total"))
    return (per_type.join(totals, ["region", "order_month"])
            .select("region", "order_month", "first_payment_type", "orders",
                    round_div(F.col("orders") * 100, F.col("_total")).alias("share_pct")))


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def cohort_retention(scope: DataFrame) -> DataFrame:
    """Per first-order month and months since it: the customers (person and region, the mart's
    grain) of that cohort with an order in that month, the cohort's size, and their percent
    share of it (2 decimals).  Orders without a purchase time or a person are left out.

    Orders are first reduced to one row per customer and month (combined map-side, so a hot
    buyer becomes at most one row per month); the first month comes from a window over those
    rows, which holds at most one row per month of the span for each customer.
    """
    month = F.trunc(F.to_date("order_purchase_ts"), "month")
    active = (scope.where(F.col("order_purchase_ts").isNotNull() & F.col("user_id").isNotNull())
              .select(*KEYS, month.alias("active_month")).distinct())
    customer = Window.partitionBy(*KEYS)
    offsets = active.select(
        F.min("active_month").over(customer).alias("cohort_month"),
        (_month_index(F.col("active_month"))
         - _month_index(F.min("active_month").over(customer))).alias("months_since_first"))
    counts = offsets.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("months_since_first") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_first", "active_customers", "cohort_customers",
        round_div(F.col("active_customers") * 100, F.col("cohort_customers"))
        .alias("retention_pct"))


def delivery_charge_share_by_region(eligible: DataFrame, items: DataFrame,
                                    config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region and purchase month: delivered orders with a cost, their delivery charges and cost,
    and the charges as a percent of the cost (2 decimals).  NULL regions and months are groups.
    """
    delivered = eligible.where(F.col("order_status") == config.delivered).select(
        "order_id", "region", F.trunc(F.to_date("order_purchase_ts"), "month").alias("order_month"))
    costs = items.groupBy("order_id").agg(F.sum("price").alias("goods"),
                                          F.sum("delivery_cost").alias("delivery"))
    totals = (delivered.join(costs.where("goods is not null and delivery is not null"), "order_id")
              .groupBy("region", "order_month").agg(
                  F.count(F.lit(1)).alias("delivered_orders"),
                  F.sum("delivery").cast("decimal(28,2)").alias("delivery_charges"),
                  F.sum(F.col("goods") + F.col("delivery")).cast("decimal(28,2)").alias("total_cost")))
    cents = (F.col("total_cost") * 100).cast("decimal(20,0)")
    return totals.withColumn("delivery_share", round_div(F.col("delivery_charges") * 10_000, cents))


def promo_first_order_returns(eligible: DataFrame, payments: DataFrame,
                              config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month of first order, and whether that order used a promo code: customers, those who
    ordered again later, and their percent share.  Several orders at a person's first moment all
    count as first.
    """
    known = eligible.where(F.col("user_id").isNotNull() & F.col("order_purchase_ts").isNotNull())
    promo = F.coalesce("promo_orders", F.lit(0))
    people = (known.join(order_payment_flags(payments, config), "order_id", "left").groupBy("user_id")
              .agg(F.min(F.struct("order_purchase_ts", (-promo).alias("no_promo"))).alias("first"),
                   F.max("order_purchase_ts").alias("last_ts")))
    returned = F.count_if(F.col("last_ts") > F.col("first.order_purchase_ts"))
    return people.groupBy(F.trunc(F.to_date("first.order_purchase_ts"), "month").alias("first_month"),
                          (-F.col("first.no_promo")).alias("first_order_promo")).agg(
        F.count(F.lit(1)).alias("customers"), returned.alias("returned_customers"),
        round_div(returned * 100, F.count(F.lit(1)), precision=5).alias("return_share"))
