"""Jobs on customers, baskets, events and cleaning: against their SQL, with hot keys, and step by step."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketmart.operators import (abc_classes, baskets, bursts, categories, cleaning, features, forecast, funnels, history,
                                  migrations, restatements, scope)
from marketmart.sources import load_tables
from marketmart.streaming import sessions
from marketmart.streaming.jobs import read_stream, run_until_caught_up
from tests.compare import diff, rows_of_spark, same_rows
from tests.conftest import data_root
from tests.test_random_marketplaces import  write_marketplace


# --- Hot keys ---------------------------------------------------------------------------------


def test_order_history_moves_each_customers_rows_once(spark):
    # Made-up marketplace with orders and reviews without ids, status, score or answer, and orders of one moment.
    day = dt.datetime(2023, 5, 1)
    orders = [("o1", "u1", day, "Отменено"), ("o2", "u1", day, None), (None, "u1", day + dt.timedelta(microseconds=1), "Доставлено"),
              ("o3", "u1", day + dt.timedelta(days=1), "Доставлено"), ("o3", "u1", day + dt.timedelta(days=1), "Доставлено"),
              ("o4", "u1", day + dt.timedelta(days=3), "Отменено"), ("o5", "u2", day, "Доставлено")]
    eligible = spark.createDataFrame(orders, "order_id string, user_id string, order_purchase_ts timestamp_ntz, order_status string")
    items = spark.createDataFrame([("o3", 5, 1), (None, 7, 1)], "order_id string, price int, delivery_cost int")
    reviews = spark.createDataFrame([("o1", 40, day + dt.timedelta(hours=1)), ("o3", 1, day), (None, 5, day), ("o2", None, day), ("o5", 5, None)],
                                    "order_id string, review_score int, review_answer_timestamp timestamp_ntz")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        past = history.order_history_features(eligible, items, reviews)
        found = sorted([row.order_id or "", *row[4:]] for row in past.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert [[x if x is None else float(x) for x in row[1:]] for row in found] == [
        [2, 1, None, 0, 0, None], [0, 0, None, None, 0, None], [0, 0, None, None, 0, None],
        [3, 1, None, 86399, 1, 4], [3, 1, None, 86399, 1, 4], [5, 1, 12, 172800, 3, 2], [0, 0, None, None, 0, None]]
    # By customer and day, the days by customer, and these back to their day.
    final = past._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(user_id", final)) == 3


def test_one_huge_order_is_cut_into_blocks(spark):
    items = spark.createDataFrame([("big", f"p{i}") for i in range(300)] + [("a", "p1"), ("a", "p2"), ("b", "p1"), ("c", None)],
                                  "order_id string, product_id string")
    whole = rows_of_spark(baskets.products_bought_together(items))
    assert len(whole) == 300 * 299 // 2
    assert same_rows(whole, rows_of_spark(baskets.products_bought_together(items, block_products=7)))
    (pair,) = [r for r in whole if r[:2] == ("p1", "p2")]
    assert pair[:5] == ("p1", "p2", 2, 3, 2) and pair[5] == pytest.approx(2 * 4 / (3 * 2))


# --- Cleaning -----------------------------------------------------------------------------------

def test_cleaned_tables_are_replaced_together(spark, odd, tmp_path, monkeypatch):
    root, tables = str(tmp_path), load_tables(spark, odd, complete=True)
    with pytest.raises(FileNotFoundError):
        cleaning.cleaned_tables(spark, root)
    report = {r.table_name: r for r in cleaning.clean_source_tables(tables, root).collect()}
    for r in report.values():
        assert r.rows_read == r.repeats_dropped + r.rows_rejected + r.rows_kept
    clean = cleaning.cleaned_tables(spark, root)
    assert clean.order_items.count() == report["order_items"].rows_kept
    assert clean.orders.where("order_status <> trim(order_status)").isEmpty()
    mart = features.all_region_user_features(clean)
    assert mart.where("user_id is null").count() <= 60 and not mart.isEmpty()

    # A run that stops before its last output leaves the earlier set in force.
    monkeypatch.setattr(cleaning, "counts_of", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        cleaning.clean_source_tables(tables, root)
    monkeypatch.undo()
    assert cleaning.latest_version(spark, root) is not None
    assert cleaning.cleaned_tables(spark, root).order_items.count() == report["order_items"].rows_kept
    again = cleaning.clean_source_tables(tables, root).collect()
    assert {r.table_name: r for r in again} == report
    rejected = spark.read.parquet(f"{cleaning.latest_version(spark, root)}/rejected_rows")
    assert {r.table_name: r["count"] for r in rejected.groupBy("table_name").count().collect()} == {
        name: r.rows_rejected for name, r in report.items() if r.rows_rejected}
    assert rejected.where("reason is null or row is null").isEmpty()


# --- Site events ----------------------------------------------------------------------------------

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def made_up_events(seed: int, n: int, minutes: int) -> list[tuple]:
    """Events with repeats, simultaneous ones and NULLs."""
    pick, start = random.Random(seed), dt.datetime(2024, 3, 30, 22)
    rows = [(pick.choice([i, None]), start + dt.timedelta(minutes=pick.randrange(minutes), seconds=pick.choice([0, 30])),
             pick.choice([1, 1, 1, 2, 3, None]), pick.choice(["view", "click", "purchase", "error", None]), None, None) for i in range(n)]
    return rows + rows[::5] + [(1, None, 1, "view", None, None)]


def visits(rows: list[tuple], gap: int) -> list[tuple]:
    found = []
    for user in {r[2] for r in rows if r[2] is not None}:
        last = None
        for row in sorted({r for r in rows if r[2] == user and r[1]}, key=lambda r: r[1]):
            if last is None or row[1] - last > dt.timedelta(minutes=gap):
                found.append([user, row[1], row[1], 0, 0])
            last = found[-1][2] = row[1]
            found[-1][3] += 1
            found[-1][4] += row[3] == "purchase"
    return [tuple(x) for x in found]


@pytest.mark.parametrize("gap", [1, 30])
def test_visits_grow_and_join_as_late_events_arrive(spark, tmp_path, gap):
    rows, source = made_up_events(gap, 250, 4000), str(tmp_path / "events")
    random.Random(1).shuffle(rows)
    for part in range(3):
        spark.createDataFrame(rows[part::3], EVENTS).coalesce(2).write.parquet(f"{source}/{part}")
        for _ in range(2):  # the second run finds nothing new and counts nothing twice
            stream = sessions.events_per_minute(read_stream(spark, source, "events", max_files_per_trigger=1))
            current = sessions.sessions(run_until_caught_up(stream, sessions.MINUTE_KEYS, str(tmp_path / "state")), gap)
        arrived = [r for p in range(part + 1) for r in rows[p::3]]
        assert same_rows(rows_of_spark(current), visits(arrived, gap))


@pytest.mark.parametrize(("steps", "hours"), [(("view", "click", "purchase"), 24), (("view", "error"), 3), (("click", "view", "error", "purchase"), 50)])
def test_funnels_match_trying_every_path(spark, steps, hours):
    rows, limit = made_up_events(hours, 160, 9000), dt.timedelta(hours=hours)
    expected = {}
    for _, at, user, kind, _, _ in rows:
        if at and user is not None and kind == steps[0]:
            ends, completed = {at}, 1
            for step in steps[1:]:
                ends = {r[1] for r in rows if r[2] == user and r[3] == step and r[1] and r[1] > min(ends) and r[1] - at <= limit}
                if not ends:
                    break
                completed += 1
            expected[user, at.date()] = max(completed, expected.get((user, at.date()), 1))
    found = funnels.step_completions(spark.createDataFrame(rows, EVENTS), steps, hours).collect()
    assert {(r.user_id, r.entry_date): r.completed for r in found} == expected and len(found) == len(expected)


# --- Forecast and recommendations -----------------------------------------------------------------

def test_forecast_beats_repeating_the_last_week(spark):
    t = load_tables(spark, os.path.join(data_root(), "sf0.1"))
    orders = scope.orders_with_users(t.orders, t.users).where("region is not null").cache()
    for end in (dt.date(2024, 9, 15), dt.date(2025, 1, 1)):
        start = end - dt.timedelta(28)
        found = forecast.region_order_forecast(orders.where(F.col("order_purchase_ts") < F.lit(str(start)))).collect()
        regions = {r.region for r in found}
        assert len(found) == 28 * len(regions) and {r.order_date for r in found} == {start + dt.timedelta(i) for i in range(28)}
        counts = {(r.region, r.day): r["count"] for r in orders.groupBy("region", F.to_date("order_purchase_ts").alias("day")).count().collect()}
        model = sum(abs(r.expected_orders - counts.get((r.region, r.order_date), 0)) for r in found)
        week = sum(abs(counts.get((r.region, start - dt.timedelta(7 - (r.order_date - start).days % 7)), 0)
                       - counts.get((r.region, r.order_date), 0)) for r in found)
        assert model < 0.9 * week


def test_forecast_of_few_and_of_no_orders(spark):
    kind = "region string, order_purchase_ts timestamp_ntz"
    few = spark.createDataFrame([("North", dt.datetime(2024, 5, 1, 9)), ("North", dt.datetime(2024, 5, 9)), (None, None)], kind)
    found = forecast.region_order_forecast(few, horizon=3).collect()
    assert len(found) == 3 and all(0 < r.expected_orders < 1 for r in found)
    assert forecast.region_order_forecast(few.limit(0)).count() == 0


# --- Bursts, cube and migrations ---------------------------------------------------------------

def test_a_span_leaves_out_the_moment_it_ends(spark):
    at = dt.datetime(2024, 3, 1, 12)
    day, tick = dt.timedelta(hours=24), dt.timedelta(microseconds=1)
    moments = {"edge": [at, at + day], "inside": [at, at + day - tick], "same": [at, at, at + 2 * day],
               "tie": [at, at + tick, at + 3 * day, at + 3 * day + tick], "before_1970": [dt.datetime(1969, 12, 31, 23), dt.datetime(1970, 1, 1, 1)],
               None: [at]}
    orders = spark.createDataFrame([(u, t) for u, ts in moments.items() for t in [*ts, None]], "user_id string, order_purchase_ts timestamp_ntz")
    assert {r[0]: tuple(r[1:]) for r in bursts.order_bursts(orders).collect()} == {
        "edge": (2, 1, at), "inside": (2, 2, at), "same": (3, 2, at), "tie": (4, 2, at),
        "before_1970": (2, 2, dt.datetime(1969, 12, 31, 23))}


def test_bursts_of_a_reseller_equal_a_plain_scan(spark):
    draw = random.Random(5)
    start, span = dt.datetime(2024, 1, 1), dt.timedelta(hours=5)
    times = sorted(start + dt.timedelta(minutes=draw.randrange(20_000)) for _ in range(3_000))
    held = [sum(t <= other < t + span for other in times) for t in times]
    orders = spark.createDataFrame([("u", t) for t in times], "user_id string, order_purchase_ts timestamp_ntz")
    [found] = bursts.order_bursts(orders, span).collect()
    assert tuple(found) == ("u", len(times), max(held), times[held.index(max(held))])


def test_a_new_cube_replaces_the_published_one(spark, tmp_path):
    cells = spark.createDataFrame([("u", "North", None, dt.date(2024, 1, 1), 2, 1, 3, 10)],
                                  "user_id string, region string, category string, order_month date, orders bigint, "
                                  "whole_orders bigint, items bigint, spend int")
    with pytest.raises(FileNotFoundError):
        categories.current_sales_cube(spark, f"{tmp_path}/cube")
    for factor in (1, 2):
        categories.publish_sales_cube(cells.withColumn("items", F.col("items") * factor), f"{tmp_path}/cube")
    cube = categories.current_sales_cube(spark, f"{tmp_path}/cube")
    assert cube.count() == 8 and {r.items_ for r in cube.withColumnRenamed("items", "items_").collect()} == {6}
    # The NULL category holds two orders, which are parts of one whole order.
    assert {(r.all_categories, r.orders) for r in cube.collect()} == {(0, 2), (1, 1)}


def test_cube_moves_a_persons_cells_once_for_all_levels(spark):
    cells = spark.createDataFrame([("u", "North", "toys", dt.date(2024, 1, 1), 1, 1, 1, 10), ("u", "North", "art", dt.date(2024, 2, 1), 1, 1, 2, 5),
                                   (None, "North", "art", dt.date(2024, 2, 1), 1, 1, 1, 1)],
                                  "user_id string, region string, category string, order_month date, orders bigint, "
                                  "whole_orders bigint, items bigint, spend int")
    cube = categories.sales_cube(cells)
    exchanges = re.findall(r"Exchange (hashpartitioning\(.*?\))", cube._jdf.queryExecution().executedPlan().toString())
    assert [re.sub(r"#\d+L?", "", x) for x in exchanges if "user_id" in x] == ["hashpartitioning(user_id, 8)"]
    [total] = cube.where("all_regions + all_categories + all_months = 3").collect()
    assert (total.orders, total.persons, total["items"], total.spend) == (3, 1, 4, 16)


def test_months_without_orders_keep_everybody_in_place(spark, tmp_path):
    months = {"a": [1, 1, 5], "b": [5], None: [3]}
    orders = spark.createDataFrame([(u, dt.datetime(2024, m, 9)) for u, ms in months.items() for m in ms],
                                   "user_id string, order_purchase_ts timestamp_ntz")
    rows = {(r[0].month, *r[1:]) for r in migrations.segment_migrations(orders, str(tmp_path)).collect()}
    one, few = "1 заказ", "2 — 5 заказов"
    assert rows == {(1, None, few, 1, 2), *((m, few, few, 1, 0) for m in (2, 3, 4)), (5, few, few, 1, 1), (5, None, one, 1, 1)}


def test_new_jobs_accept_empty_tables(spark, tmp_path):
    location = write_marketplace([[], [], [], [], []])
    t = load_tables(spark, location)
    products = spark.createDataFrame([], "product_id string, product_category string")
    arrivals = spark.createDataFrame([], "order_id string, order_arrived date, items_arrived date")
    attributed = scope.orders_with_users(t.orders, t.users)
    for result in (bursts.order_bursts(attributed), migrations.segment_migrations(attributed, f"{tmp_path}/a"),
                   categories.spend_by_category(t.orders, t.order_items, products),
                   categories.sales_cube(categories.sales_cells(attributed, t.order_items, products)),
                   abc_classes.product_abc_classes(abc_classes.product_sales(t.orders, t.order_items), f"{tmp_path}/b"),
                   restatements.revenue_restatements(restatements.revenue_by_day_known(t.orders, t.order_items, arrivals))):
        assert result.count() == 0
