"""Physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

import re

import pytest

from marketmart.operators import features, reports, reviews, sellers
from marketmart.plans import runs
from marketmart.sources import load_tables

PYTHON_OR_CARTESIAN = re.compile(
    r"BatchEvalPython|ArrowEvalPython|PythonUDF|CartesianProduct|BroadcastNestedLoopJoin")


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


def test_mart_plan(tables, capsys):
    plan = plan_of(features.user_features(tables), capsys)
    assert not PYTHON_OR_CARTESIAN.search(plan)
    # Each child table is scanned once: the three feed one fused order aggregation.
    assert plan.count("order_payments.parquet") == 1
    assert plan.count("order_items.parquet") == 1
    assert plan.count("order_reviews.parquet") == 1
    assert "PushedFilters: [In(order_status" in plan
    # Only the columns the mart needs are read from the payments.
    assert ("ReadSchema: struct<order_id:string,payment_sequential:int,payment_type:string,"
            "payment_installments:int>") in plan
    assert "SortAggregate" not in plan


def test_top_users_limits_before_ranking(spark, sf001, capsys):
    mart = runs.build_and_store_mart(spark, sf001)
    plan = plan_of(reports.top_users(mart), capsys)
    tree = plan.split("\n\n")[0]
    assert "TakeOrderedAndProject" in tree
    assert tree.index("Window") < tree.index("TakeOrderedAndProject")


def test_cohort_year_filter_reaches_the_scan(spark, sf001, capsys):
    mart = runs.build_and_store_mart(spark, sf001)
    plan = plan_of(reports.monthly_cohorts(mart), capsys)
    assert re.search(r"PushedFilters: \[IsNotNull\(first_order_ts\), "
                     r"GreaterThanOrEqual\(first_order_ts", plan)


@pytest.mark.parametrize("job", [runs.run_order_count_segments, runs.run_region_statistics,
                                 runs.run_first_order_month_cohorts,
                                 runs.run_approx_order_cost_quantiles_by_region,
                                 runs.run_input_table_profile, runs.run_cohort_retention,
                                 runs.run_seller_concentration, runs.run_review_response_times,
                                 runs.run_repeat_purchase_intervals,
                                 runs.run_payment_type_mix_by_region])
def test_reports_stay_in_the_jvm(spark, sf001, job, capsys):
    assert not PYTHON_OR_CARTESIAN.search(plan_of(job(spark, sf001), capsys))


def nodes_of(plan: str) -> dict[int, str]:
    """Formatted-plan node details by node number."""
    return {int(m.group(1)): m.group(2) for m in
            re.finditer(r"^\((\d+)\) (.*?)(?=^\(\d+\) |^=====|\Z)", plan, re.M | re.S)}


def test_seller_sales_combine_before_the_seller_shuffle(tables, capsys):
    plan = plan_of(sellers.seller_sales(tables.orders, tables.order_items), capsys)
    assert not PYTHON_OR_CARTESIAN.search(plan)
    assert plan.count("order_items.parquet") == 1
    nodes = nodes_of(plan)
    shuffles = [n for n, text in nodes.items()
                if text.startswith("Exchange") and "hashpartitioning(seller_id#" in text
                and "order_id" not in text.split("Arguments:")[1]]
    assert len(shuffles) == 1
    # Its input is the map-side partial aggregate, not item rows.
    below = nodes[shuffles[0] - 1]
    assert below.startswith("HashAggregate") and "partial_count" in below


def test_review_times_combine_per_buyer_before_the_buyers_join(tables, capsys):
    plan = plan_of(reviews.review_response_times(tables.order_reviews, tables.orders,
                                                 tables.users), capsys)
    assert not PYTHON_OR_CARTESIAN.search(plan)
    nodes = nodes_of(plan)
    per_buyer = [n for n, text in nodes.items()
                 if text.startswith("HashAggregate") and re.search(r"Keys \[1\]: \[buyer_id#", text)]
    joins = [n for n, text in nodes.items() if "Join" in text.split("\n")[0]
             and re.search(r"Left keys \[1\]: \[buyer_id#", text)]
    assert per_buyer and joins
    # Post-order numbering: the per-buyer aggregation finishes before the buyers join runs.
    assert max(per_buyer) < min(joins)


def test_cohort_window_is_keyed_by_customer(spark, sf001, capsys):
    plan = plan_of(runs.run_cohort_retention(spark, sf001), capsys)
    # The first-month window partitions by customer; no window runs over a single partition.
    windows = [text for text in nodes_of(plan).values() if text.startswith("Window")]
    assert windows and all(re.search(r"\[user_id#\d+, region#\d+\]", w) for w in windows)
