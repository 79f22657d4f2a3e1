"""Sources that look like production: folders of part files, changing schemas, remote locations."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketmart.operators.approx import approx_distinct_persons_by_region
from marketmart.plans import runs
from marketmart.sources import SchemaError, dataset_root
from marketmart.streaming import jobs

TABLES = ("buyers", "shop_orders", "order_items", "order_payments", "order_reviews")


def copy_tables(spark, source, target, parts=3):
    for name in TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{target}/{name}.parquet")


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    copy_tables(spark, sf0001, tmp_path)
    for stream, batch in ((jobs.run_streaming_order_costs, runs.run_order_costs),
                          (jobs.run_streaming_order_ratings, runs.run_order_ratings),
                          (jobs.run_streaming_first_payment_types, runs.run_first_payment_types)):
        expected = batch(spark, str(tmp_path))
        result = stream(spark, str(tmp_path)).select(*expected.columns)
        assert expected.count() > 0
        assert set(map(tuple, result.collect())) == set(map(tuple, expected.collect()))


def test_a_column_dropped_between_two_runs_is_noticed(spark, sf0001, tmp_path):
    copy_tables(spark, sf0001, tmp_path)
    earlier = runs.run_user_features_mart(spark, str(tmp_path))
    rows = earlier.count()
    again = runs.run_user_features_mart(spark, str(tmp_path))
    assert again.count() == earlier.count() == rows
    payments = f"{tmp_path}/order_payments.parquet"
    (spark.read.parquet(f"{sf0001}/order_payments.parquet").drop("payment_installments")
     .write.mode("overwrite").parquet(payments))
    with pytest.raises(SchemaError):
        runs.run_user_features_mart(spark, str(tmp_path))


def test_remote_locations_do_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    here = dataset_root(spark, "s3a://bucket/market")
    monkeypatch.chdir(tmp_path)
    assert dataset_root(spark, "s3a://bucket/market") == here
    assert dataset_root(spark, "market") != dataset_root(spark, os.path.join("other", "market"))


def test_small_groups_are_counted_within_five_percent(spark):
    people = spark.range(60_000).select((F.col("id") % 3000).cast("string").alias("region"),
                                        F.sha2(F.col("id").cast("string"), 256).alias("user_id"))
    assert approx_distinct_persons_by_region(people).where("approx_persons <> 20").count() == 0
