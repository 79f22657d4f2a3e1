"""Order-level features: repaired review scores, ratings, costs, payment flags, first payments.

Each child table (items, payments, reviews) is reduced to at most one row per order before it
meets the orders, which prevents fan-out.  All reductions are hash aggregations on ``order_id``
with a map-side partial step, so a hot order or seller never ships its raw rows through one task.

For the mart, the three children are projected onto one common row shape and reduced by a single
aggregation (``order_features``): one shuffle on ``order_id`` instead of one per child, and no
sort-merge joins between children.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.config import DEFAULT_CONFIG, MartConfig

# Exact type of per-order mean ratings when they are added up further.
RATING_TYPE = "decimal(32,12)"
COST_TYPE = "decimal(28,2)"


def repaired_score(score: Column, max_score: int = 5, divisor: int = 10,
                   integral: bool = True) -> Column:
    """Scores above ``max_score`` divided by ``divisor`` once, never clamped.

    Integral scores take the integer quotient (50 -> 5, 45 -> 4, 7 -> 0, 100 -> 10); fractional
    scores the exact quotient (45.0 -> 4.5).  Scores above 5 are positive, so the floor of the
    quotient is the truncated integer quotient.
    """
    quotient = score / F.lit(divisor)
    fixed = F.floor(quotient).cast("int") if integral else quotient
    return F.when(score > max_score, fixed).otherwise(score)


def repair_review_scores(reviews: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every review with its score repaired once (see ``repaired_score``)."""
    integral = isinstance(reviews.schema["review_score"].dataType, T.IntegralType)
    fixed = repaired_score(F.col("review_score"), config.max_score, config.score_divisor,
                           integral)
    return reviews.withColumn("review_score", fixed)


def order_ratings(reviews: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean repaired score per reviewed order; NULL when every score of the order is NULL."""
    repaired = repair_review_scores(reviews, config)
    return (repaired.groupBy("order_id")
            .agg(F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"))
            .select("order_id", _rating(F.col("_s"), F.col("_n")).alias("order_rating")))


def _rating(total: Column, count: Column) -> Column:
    return (total.cast("double") / F.nullif(count, F.lit(0))).cast("double")


def order_costs(items: DataFrame) -> DataFrame:
    """Goods plus delivery per order: sum of prices plus sum of delivery costs.

    Each sum skips NULLs, so a NULL delivery cost keeps that item's price, while an order whose
    delivery costs are all NULL has a NULL cost.  Repeated rows count each time.
    """
    return (items.groupBy("order_id")
            .agg(F.sum("price").alias("_p"), F.sum("delivery_cost").alias("_d"))
            .select("order_id", (F.col("_p") + F.col("_d")).cast(COST_TYPE).alias("order_cost")))


def installment_flag(config: MartConfig = DEFAULT_CONFIG) -> Column:
    """1 for a payment with more than ``min_installments`` installments (0 and NULL give 0)."""
    return F.when(F.col("payment_installments") > config.min_installments, 1).otherwise(0)


def promo_flag(config: MartConfig = DEFAULT_CONFIG) -> Column:
    return F.when(F.col("payment_type") == config.promo_code, 1).otherwise(0)


def order_payment_flags(payments: DataFrame, config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per paid order: 1 if any payment used installments, 1 if any used a promo code."""
    return payments.groupBy("order_id").agg(
        F.max(installment_flag(config)).cast("int").alias("installment_orders"),
        F.max(promo_flag(config)).cast("int").alias("promo_orders"),
    )


def first_payment_order(prefix: str = "") -> Column:
    """Ordering of payments within an order: lowest number first, NULL numbers after all
    numbered rows, ties by the smallest non-NULL type (code point order)."""
    seq, typ = F.col(prefix + "payment_sequential"), F.col(prefix + "payment_type")
    return F.struct(seq.isNull().alias("a"), seq.alias("b"), typ.isNull().alias("c"),
                    typ.alias("d"))


def first_payment_types(payments: DataFrame) -> DataFrame:
    """Type of each order's first payment (see ``first_payment_order``)."""
    return (payments.groupBy("order_id")
            .agg(F.min(first_payment_order()).alias("_first"))
            .select("order_id", F.col("_first.d").alias("first_payment_type")))


def ambiguous_first_payments(payments: DataFrame) -> DataFrame:
    """Orders whose first-place payments (lowest number, or all rows if every number is NULL)
    carry two or more distinct types, NULL counting as a type.

    The first position of each order is found by an aggregation (combined map-side), joined back
    to the payments, and the rows at that position are counted by a second aggregation.  No step
    gathers an order's rows in one task unreduced, so an order with a huge number of payments
    stays cheap (AQE splits a skewed join partition).
    """
    seq = F.col("payment_sequential")
    first = payments.groupBy("order_id").agg(
        F.min(F.struct(seq.isNull().alias("n"), seq.alias("s"))).alias("_first"))
    at_first = (payments.join(first, "order_id")
                .where((seq.isNull() == F.col("_first.n")) & seq.eqNullSafe(F.col("_first.s"))))
    tied = at_first.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("tied_rows"),
        (F.count_distinct("payment_type")
         + F.max(F.col("payment_type").isNull().cast("int"))).cast("bigint").alias("tied_types"))
    return tied.where(F.col("tied_types") >= 2)


# --- Fused order features -------------------------------------------------------------------

# Codes for how a payment type compares with the money-transfer literal, in sort order:
# smaller type, the transfer itself, larger type, NULL type.
_BELOW, _TRANSFER, _ABOVE, _NULL_TYPE = 0, 1, 2, 3


def first_payment_key(config: MartConfig = DEFAULT_CONFIG) -> Column:
    """A bigint whose minimum per order identifies whether the first payment is a transfer.

    It packs (NULL number, number, type code) into one long, ordered exactly like
    ``first_payment_order`` as far as the transfer test is concerned, so the fused order
    aggregation keeps fixed-width buffers and runs as a hash aggregate.
    """
    seq = F.col("payment_sequential").cast("bigint")
    typ = F.col("payment_type")
    code = (F.when(typ.isNull(), _NULL_TYPE)
            .when(typ < config.money_transfer, _BELOW)
            .when(typ == config.money_transfer, _TRANSFER)
            .otherwise(_ABOVE)).cast("bigint")
    position = F.when(seq.isNull(), F.lit(1 << 34)).otherwise(seq + F.lit(1 << 31))
    return position * 4 + code


def _transfer_first(key: Column) -> Column:
    return F.when(key.isNull(), None).otherwise(
        F.when(F.pmod(key, F.lit(4)) == _TRANSFER, 1).otherwise(0))


def _child_rows(items: DataFrame | None, reviews: DataFrame | None, payments: DataFrame | None,
                config: MartConfig) -> DataFrame:
    """The rows of the given child tables in one common shape."""
    money, score, flag, key = "decimal(18,2)", "int", "int", "bigint"
    shape = ["order_id", "price", "delivery_cost", "score", "inst", "promo", "pay_key"]

    def nulls(**given):
        types = {"price": money, "delivery_cost": money, "score": score, "inst": flag,
                 "promo": flag, "pay_key": key}
        return [given[c].alias(c) if c in given else F.lit(None).cast(types[c]).alias(c)
                for c in shape[1:]]

    parts = []
    if items is not None:
        parts.append(items.select("order_id", *nulls(price=F.col("price"),
                                                     delivery_cost=F.col("delivery_cost"))))
    if reviews is not None:
        fixed = repair_review_scores(reviews, config).select(
            "order_id", F.col("review_score").cast(score).alias("review_score"))
        parts.append(fixed.select("order_id", *nulls(score=F.col("review_score"))))
    if payments is not None:
        parts.append(payments.select("order_id", *nulls(
            inst=installment_flag(config), promo=promo_flag(config),
            pay_key=first_payment_key(config))))
    if not parts:
        raise ValueError("order_partials needs at least one child table")
    return reduce(DataFrame.unionByName, parts)


def order_partials(items: DataFrame | None = None, reviews: DataFrame | None = None,
                   payments: DataFrame | None = None,
                   config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mergeable per-order partial aggregates of the given child tables.

    Columns: ``price_sum``, ``delivery_sum``, ``score_sum``, ``score_count``, ``installment``,
    ``promo`` (NULL when the order has no payment rows) and ``payment_key``.  Partials of the same
    order from different inputs combine exactly as ``PARTIALS`` says (sums, maxima, minimum),
    which is what the incremental refresh relies on.
    """
    return _child_rows(items, reviews, payments, config).groupBy("order_id").agg(
        F.sum("price").cast("decimal(28,2)").alias("price_sum"),
        F.sum("delivery_cost").cast("decimal(28,2)").alias("delivery_sum"),
        F.sum("score").cast("bigint").alias("score_sum"),
        F.count("score").alias("score_count"),
        F.max("inst").alias("installment"), F.max("promo").alias("promo"),
        F.min("pay_key").alias("payment_key"),
    )


# Type of every partial aggregate, and the aggregation that merges several of them.
PARTIALS = {"price_sum": ("decimal(28,2)", F.sum), "delivery_sum": ("decimal(28,2)", F.sum),
            "score_sum": ("bigint", F.sum), "score_count": ("bigint", F.sum),
            "installment": ("int", F.max), "promo": ("int", F.max), "payment_key": ("bigint", F.min)}


def child_partials(items: DataFrame, reviews: DataFrame, payments: DataFrame,
                   config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partial aggregates like those of ``order_partials``, one row per child row and not yet merged."""
    values = {"price_sum": F.col("price"), "delivery_sum": F.col("delivery_cost"), "score_sum": F.col("score"),
              "score_count": F.when(F.col("score").isNotNull(), 1), "installment": F.col("inst"),
              "promo": F.col("promo"), "payment_key": F.col("pay_key")}
    return _child_rows(items, reviews, payments, config).select(
        "order_id", *[values[name].cast(kind).alias(name) for name, (kind, _) in PARTIALS.items()])


def order_feature_columns(partial: Callable[[str], Column] = F.col) -> list[Column]:
    """The order-level features, given the order's merged partial aggregates by name."""
    return [
        (partial("price_sum") + partial("delivery_sum")).cast(COST_TYPE).alias("order_cost"),
        _rating(partial("score_sum"), partial("score_count")).alias("order_rating"),
        partial("installment").cast("int").alias("installment_orders"),
        partial("promo").cast("int").alias("promo_orders"),
        _transfer_first(partial("payment_key")).cast("int").alias("transfer_first"),
    ]


def finish_order_features(partials: DataFrame) -> DataFrame:
    """Order-level features from one partial row per order."""
    return partials.select("order_id", *order_feature_columns())


def order_features(items: DataFrame | None = None, reviews: DataFrame | None = None,
                   payments: DataFrame | None = None,
                   config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per order found in any given child table, with the order-level features the
    mart needs: ``order_cost``, ``order_rating``, ``installment_orders``, ``promo_orders``
    (NULL when the order has no payment rows) and ``transfer_first``.
    """
    return finish_order_features(order_partials(items, reviews, payments, config))
