"""Streaming jobs: late and out-of-order rows, restarts from the checkpoint, equality with the
batch operators."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from marketmart.operators import orders
from marketmart.streaming import jobs
from tests.compare import rows_of_duckdb, rows_of_spark, same_rows
from marketmart.operators import reference_sql as R

PAYMENTS = "order_id string, payment_sequential int, payment_type string, payment_installments int"
ITEMS = ("order_id string, order_item_id int, product_id string, seller_id string, "
         "price decimal(18,2), delivery_cost decimal(18,2)")


def _drop(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}")


def test_late_earlier_payment_corrects_first_type(spark):
    # Made-up payment rows arriving in three files.
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, state = f"{work}/payments", f"{work}/state"
    _drop(spark, source, [("a", 2, "card", 1), ("b", None, "transfer", 1)], PAYMENTS, "f1")

    def run():
        stream = jobs.streaming_first_payment_types(
            jobs.read_stream(spark, source, "order_payments", max_files_per_trigger=1))
        return {r.order_id: r.first_payment_type
                for r in jobs.run_until_caught_up(stream, ["order_id"], state).collect()}

    assert run() == {"a": "card", "b": "transfer"}
    _drop(spark, source, [("a", 1, "transfer", 1)], PAYMENTS, "f2")
    _drop(spark, source, [("b", 3, "card", 1), ("a", 1, "promo", 2)], PAYMENTS, "f3")
    assert run() == {"a": "promo", "b": "card"}
    assert run() == {"a": "promo", "b": "card"}


def test_snapshots_keep_the_result_of_every_batch(spark):
    # Made-up payment rows; a snapshot is stored after every run, and later rows still correct it.
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, state = f"{work}/payments", f"{work}/state"

    def run():
        stream = jobs.streaming_first_payment_types(
            jobs.read_stream(spark, source, "order_payments", max_files_per_trigger=1))
        return {r.order_id: r.first_payment_type for r in
                jobs.run_until_caught_up(stream, ["order_id"], state, compact_every=1).collect()}

    _drop(spark, source, [("a", 2, "card", 1), ("b", 1, "transfer", 1)], PAYMENTS, "f1")
    assert run() == {"a": "card", "b": "transfer"}
    log = jobs.UpsertLog(f"{state}/output", ["order_id"])
    first = log.snapshot_upto(spark)
    assert first is not None
    _drop(spark, source, [("a", 1, "transfer", 1)], PAYMENTS, "f2")
    _drop(spark, source, [("c", None, "promo", 1)], PAYMENTS, "f3")
    assert run() == {"a": "transfer", "b": "transfer", "c": "promo"}
    assert log.snapshot_upto(spark) > first
    assert run() == {"a": "transfer", "b": "transfer", "c": "promo"}


def test_restart_does_not_double_count_costs(spark):
    # Made-up item rows, including an exact repeat that must count twice.
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, state = f"{work}/items", f"{work}/state"
    row = ("a", 1, "p", "s", Decimal("10.00"), Decimal("1.00"))
    _drop(spark, source, [row], ITEMS, "f1")

    def run():
        stream = jobs.streaming_order_costs(jobs.read_stream(spark, source, "order_items"))
        return {r.order_id: r.order_cost
                for r in jobs.run_until_caught_up(stream, ["order_id"], state).collect()}

    assert run() == {"a": Decimal("11.00")}
    assert run() == {"a": Decimal("11.00")}
    _drop(spark, source, [row, ("b", 1, "p", "s", Decimal("5.00"), None)], ITEMS, "f2")
    assert run() == {"a": Decimal("22.00"), "b": None}


def test_stream_jobs_equal_batch_results(spark, odd):
    assert same_rows(rows_of_spark(jobs.run_streaming_first_payment_types(spark, odd)),
                     rows_of_duckdb(R.FIRST_PAYMENT_TYPES_SQL, odd))
    assert same_rows(rows_of_spark(jobs.run_streaming_order_ratings(spark, odd)),
                     rows_of_duckdb(R.ORDER_RATINGS_SQL, odd))
    assert same_rows(rows_of_spark(jobs.run_streaming_region_order_counts(spark, odd)),
                     rows_of_duckdb(R.REGION_ORDER_COUNTS_SQL, odd))
    assert same_rows(rows_of_spark(jobs.run_streaming_user_activity(spark, odd)),
                     rows_of_duckdb(R.RUNNING_USER_ACTIVITY_SQL, odd))
    assert same_rows(rows_of_spark(jobs.run_streaming_order_costs(spark, odd)),
                     rows_of_spark(orders.order_costs(
                         spark.read.parquet(f"{odd}/order_items.parquet"))))
    assert same_rows(rows_of_spark(jobs.run_streaming_daily_revenue(spark, odd)),
                     rows_of_duckdb(R.DAILY_REVENUE_SQL, odd))
