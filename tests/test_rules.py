"""Single-rule cases: region ranking, score repair, first payments, NULL keys, ranking with
NULLs, segment bands, unweighted means, percent text, long lifetimes, exact rounding, empty
inputs, and schema validation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketmart.config import CORRECTED_BANDS, DEFAULT_CONFIG
from marketmart.functions import minutes_interval, percent_text, round_div
from marketmart.operators import features, orders, reports, scope
from marketmart.sources.tables import SchemaError, conform
from tests.compare import rows_of_spark
from tests.fixture_data import ENGLISH, ORDERS, USERS, make_tables, ts


def test_top_regions_counts_only_eligible_orders(spark):
    rows = [("A", 3), ("B", 2), ("C", 1), ("D", 1)]
    eligible = spark.createDataFrame(
        [(f"o{r}{i}", r) for r, n in rows for i in range(n)], "order_id string, region string")
    top = scope.top_regions(scope.region_order_counts(eligible), 3).collect()
    assert [(r.region, r.order_count) for r in top] == [("A", 3), ("B", 2), ("C", 1)]


def test_null_region_takes_a_top_slot(spark):
    extra = [("o18", "b9", "delivered", ts("2023-07-02 00:00:00")),
             ("o19", None, "delivered", ts("2023-07-03 00:00:00"))]
    tables = make_tables(spark, orders=ORDERS + extra)
    counts = scope.eligible_region_counts(tables.orders, tables.users, ENGLISH)
    top = [r.region for r in scope.top_regions(counts, 3).collect()]
    assert top == ["North", "South", None]
    mart = features.user_features(tables, ENGLISH)
    assert {r.region for r in mart.collect()} == {"North", "South"}


def test_score_repair_integer_and_fractional(spark):
    ints = spark.createDataFrame([("r", "o", 100), ("s", "o", 45), ("t", "o", 7), ("u", "o", 5)],
                                 "review_id string, order_id string, review_score int")
    assert [r.review_score for r in orders.repair_review_scores(ints).collect()] == [10, 4, 0, 5]
    decs = spark.createDataFrame([("r", "o", Decimal("45.0"))],
                                 "review_id string, order_id string, review_score decimal(4,1)")
    assert float(orders.repair_review_scores(decs).first().review_score) == 4.5


@pytest.mark.parametrize("rows,expected", [
    ([("o", 1, "transfer"), ("o", 1, "card")], "card"),
    ([("o", None, "transfer")], "transfer"),
    ([("o", None, "card"), ("o", 2, "transfer")], "transfer"),
    ([("o", 1, None), ("o", 1, "transfer")], "transfer"),
    ([("o", 1, None)], None),
])
def test_first_payment_type(spark, rows, expected):
    payments = spark.createDataFrame([(o, s, t, 1) for o, s, t in rows],
                                     "order_id string, payment_sequential int, "
                                     "payment_type string, payment_installments int")
    assert orders.first_payment_types(payments).first().first_payment_type == expected
    flag = orders.order_features(payments=payments, config=ENGLISH).first().transfer_first
    assert flag == (1 if expected == "transfer" else 0)


def test_null_user_group_masks_spend_and_flags(spark):
    users = USERS + [("b10", None, "North")]
    extra = [("o20", "b10", "delivered", ts("2023-08-01 00:00:00"))]
    items = [("o20", 1, "p", "s", Decimal("10.00"), Decimal("1.00"))]
    payments = [("o20", 1, "transfer", 3)]
    from tests.fixture_data import ITEMS, PAYMENTS

    tables = make_tables(spark, orders=ORDERS + extra, users=users, items=ITEMS + items,
                         payments=PAYMENTS + payments)
    mart = features.user_features(tables, ENGLISH)
    row = mart.where(F.col("user_id").isNull()).first()
    assert row.total_orders == 1
    assert all(row[c] is None for c in features.MASKED_COLUMNS)
    north = reports.region_summary(mart).where(F.col("region") == "North").first()
    assert north.count_users == 2 and north.sum_orders == 7


def test_top_users_ranks_before_the_cut(spark):
    schema = features.MART_SCHEMA
    base = dict.fromkeys(features.MART_COLUMNS)

    def row(user, cost):
        r = dict(base, user_id=user, region="R", total_orders=3,
                 avg_order_cost=None if cost is None else Decimal(cost))
        return tuple(r[c] for c in features.MART_COLUMNS)

    mart = spark.createDataFrame([row("a", "30"), row("b", "30"), row("c", "20")], schema)
    ranks = [(r.user_id, r.order_cost_rank) for r in reports.top_users(mart).collect()]
    assert ranks == [("a", 1), ("b", 1), ("c", 2)]
    many = spark.createDataFrame([row(f"u{i:02d}", "5") for i in range(20)], schema)
    top = reports.top_users(many).collect()
    assert [r.user_id for r in top] == [f"u{i:02d}" for i in range(15)]
    assert {r.order_cost_rank for r in top} == {1}
    with_null = spark.createDataFrame([row("a", "30"), row("b", None)], schema)
    first = [(r.user_id, r.order_cost_rank) for r in reports.top_users(with_null).collect()]
    assert first == [("b", 1), ("a", 2)]
    last = reports.top_users(with_null, DEFAULT_CONFIG.with_(nulls_first=False)).collect()
    assert [(r.user_id, r.order_cost_rank) for r in last] == [("a", 1), ("b", 2)]


def test_segment_bands(spark):
    counts = spark.createDataFrame([(n,) for n in (1, 2, 5, 6, 10, 11, 12)], "n bigint")
    default = reports.segment_label(F.col("n"))
    corrected = reports.segment_label(F.col("n"), CORRECTED_BANDS)
    got = counts.select(default.alias("a"), corrected.alias("b")).collect()
    labels = [b[0] for b in DEFAULT_CONFIG.bands]
    assert [r.a for r in got] == [labels[0], labels[1], labels[1], labels[2], labels[2],
                                  DEFAULT_CONFIG.unknown_segment, labels[3]]
    assert got[5].b == labels[3]


def test_region_cost_is_unweighted_mean_of_means(spark):
    base = dict.fromkeys(features.MART_COLUMNS)
    rows = [dict(base, user_id="a", region="R", total_orders=1, avg_order_cost=Decimal("100")),
            dict(base, user_id="b", region="R", total_orders=3, avg_order_cost=Decimal("20"))]
    mart = spark.createDataFrame([tuple(r[c] for c in features.MART_COLUMNS) for r in rows],
                                 features.MART_SCHEMA)
    row = reports.region_summary(mart).first()
    assert row.avg_cost == Decimal("60.00")
    assert row.part_installments is None and row.part_promo is None


def test_exact_rounding(spark):
    df = spark.createDataFrame([(Decimal("100.00"), 20001), (Decimal("2.01"), 2),
                                (Decimal("-2.01"), 2), (Decimal("0.00"), 0)],
                               "n decimal(28,2), d bigint")
    got = [r[0] for r in df.select(round_div("n", "d")).collect()]
    assert got == [Decimal("0.00"), Decimal("1.01"), Decimal("-1.01"), None]
    text = spark.createDataFrame([(Decimal("50"),), (None,)], "x decimal(18,2)").select(
        percent_text("x")).collect()
    assert [r[0] for r in text] == ["50.00%", None]


def test_mean_lifetime_survives_long_durations(spark):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 2 == 0, F.make_dt_interval(F.lit(365)))
        .otherwise(F.make_dt_interval(F.lit(366))).alias("lifetime"))
    from marketmart.functions import interval_seconds

    mean = rows.agg(minutes_interval(F.sum(interval_seconds("lifetime")), F.count("lifetime")))
    assert mean.first()[0] == dt.timedelta(days=365, hours=12)


def test_empty_inputs_give_empty_results_with_schemas(spark):
    tables = make_tables(spark, orders=[], users=[], items=[], payments=[], reviews=[])
    mart = features.user_features(tables, ENGLISH)
    assert mart.count() == 0 and mart.columns == features.MART_COLUMNS
    for report in (reports.segment_summary(mart), reports.top_users(mart),
                   reports.region_summary(mart), reports.monthly_cohorts(mart)):
        assert report.count() == 0


def test_schema_validation(spark):
    missing = spark.createDataFrame([("o",)], "order_id string")
    with pytest.raises(SchemaError):
        conform(missing, "orders")
    wrong = spark.createDataFrame([("o", 1.5, None)], "order_id string, price double, "
                                  "delivery_cost decimal(18,2)")
    with pytest.raises(SchemaError):
        conform(wrong, "order_items")
    ints = spark.createDataFrame([(1, 2, "x", None)], "order_id bigint, buyer_id int, "
                                 "order_status string, order_purchase_ts timestamp_ntz")
    assert conform(ints, "orders").schema["order_id"].dataType.simpleString() == "string"


def test_results_do_not_depend_on_partitioning(spark):
    tables = make_tables(spark)
    mart = rows_of_spark(features.user_features(tables, ENGLISH))
    shuffled = make_tables(spark)
    repartitioned = type(shuffled)(**{
        name: shuffled.get(name).repartition(7) for name in
        ("orders", "users", "order_items", "order_payments", "order_reviews")})
    assert sorted(map(str, rows_of_spark(features.user_features(repartitioned, ENGLISH)))) == \
        sorted(map(str, mart))


def test_uncommitted_output_is_not_read(spark):
    import tempfile

    from marketmart.sources import IncompleteOutputError, read_stored, store_and_reload

    folder = tempfile.mkdtemp(prefix="store-test-")
    stored = store_and_reload(spark.range(3), f"{folder}/t")
    assert stored.count() == 3
    # A folder with data files but no commit marker, as a failed write would leave it.
    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{folder}/partial")
    with pytest.raises(IncompleteOutputError):
        read_stored(spark, f"{folder}/partial")
