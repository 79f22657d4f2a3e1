"""Laws the outputs must satisfy on the sample tables, including the odd copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketmart.operators import features, reports, scope
from marketmart.sources import load_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(spark, request):
    location = request.getfixturevalue("sf001" if request.param == "sf0.01" else "odd")
    tables = load_tables(spark, location)
    scoped = scope.scoped_orders(tables.orders, tables.users)
    return tables, scoped, features.user_features(tables), features.all_region_user_features(tables)


def test_mart_laws(built):
    _, scoped, mart, _ = built
    stats = mart.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*features.KEYS)).alias("keys"),
        F.sum("total_orders").alias("orders"),
        F.count_if(F.col("num_orders_with_rating") > F.col("total_orders")).alias("bad_rating"),
        F.count_if(F.col("num_canceled_orders") > F.col("total_orders")).alias("bad_cancel"),
        F.count_if((F.col("canceled_orders_ratio") < 0)
                   | (F.col("canceled_orders_ratio") > 100)).alias("bad_ratio"),
    ).first()
    assert stats.rows == stats.keys
    assert stats.orders == scoped.count() == scoped.select("order_id").distinct().count()
    assert stats.bad_rating == stats.bad_cancel == stats.bad_ratio == 0


def test_top_region_mart_is_a_slice_of_the_all_region_mart(built):
    tables, _, mart, all_regions = built
    top = scope.top_regions(scope.eligible_region_counts(tables.orders, tables.users))
    sliced = all_regions.join(top.select("region"), "region", "left_semi").select(
        *features.MART_COLUMNS)
    assert sliced.exceptAll(mart).count() == 0 and mart.exceptAll(sliced).count() == 0


def test_segment_sizes_add_up_to_people(built):
    _, _, mart, _ = built
    people = mart.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    corrected = reports.segment_summary_corrected(mart).agg(F.sum("count_users")).first()[0]
    assert corrected == people


def test_ranked_regions_agree_with_top_regions(built):
    tables, _, _, _ = built
    counts = scope.eligible_region_counts(tables.orders, tables.users)
    ranked = scope.rank_regions(counts).where(F.col("region_rank") <= 3).orderBy("region_rank")
    top = scope.top_regions(counts)
    assert [(r.region, r.order_count) for r in ranked.collect()] == \
        [(r.region, r.order_count) for r in top.collect()]


def test_results_do_not_depend_on_session_time_zone(spark, built):
    _, _, mart, _ = built
    before = sorted(map(str, reports.monthly_cohorts(mart).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Vladivostok")
        after = sorted(map(str, reports.monthly_cohorts(mart).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_reports_reuse_the_stored_mart_only_while_inputs_are_unchanged(spark, sf0001):
    import tempfile

    from marketmart.plans import runs
    from marketmart.sources.tables import TABLE_FILES

    source = tempfile.mkdtemp(prefix="source-test-")
    for stem in TABLE_FILES.values():
        spark.read.parquet(f"{sf0001}/{stem}.parquet").write.parquet(f"{source}/{stem}.parquet")
    built = runs.run_user_features_mart(spark, source).count()
    first = runs.input_fingerprint(spark, source)
    assert runs.run_region_statistics(spark, source).agg(F.sum("sum_orders")).first()[0] == \
        runs.stored_mart(spark, source).agg(F.sum("total_orders")).first()[0]
    assert runs.input_fingerprint(spark, source) == first
    # Replace the orders with only half of them: the fingerprint changes and the mart is rebuilt.
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    half = orders.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0)
    half.write.mode("overwrite").parquet(f"{source}/shop_orders.parquet")
    assert runs.input_fingerprint(spark, source) != first
    rebuilt = runs.stored_mart(spark, source).count()
    assert rebuilt < built
