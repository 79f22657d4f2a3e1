"""Runnable jobs: each function takes a session and the folder holding the five source tables.

These are the entry points a scheduler calls.  Jobs that read "the stored mart" first build it
and store it under the session's storage root (``spark.checkpoint.dir``), then read the stored
copy, which also cuts the lineage between the mart and its reports.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.config import DEFAULT_CONFIG, MartConfig
from marketmart.operators import (
    approx,
    features,
    habits,
    history,
    models,
    orders,
    profile,
    reports,
    reviews,
    scope,
    sellers,
)
from marketmart.sources import (
    dataset_root,
    is_complete,
    load_tables,
    read_stored,
    store_and_reload,
    write_table,
)
from marketmart.sources.tables import TABLE_FILES, table_path

MART_TABLE = "product_user_features"
ALL_REGION_TABLE = "all_region_user_features"
VERSION_SCHEMA = "built_at bigint, fingerprint string, folder string"
REPORT_TABLES = ("order_count_segments", "top_repeat_customers", "region_statistics",
                 "first_order_month_cohorts")


def _eligible(spark: SparkSession, location: str, config: MartConfig = DEFAULT_CONFIG):
    t = load_tables(spark, location)
    return t, scope.status_filtered_orders(t.orders, t.users, config)


def _scoped(spark: SparkSession, location: str, config: MartConfig = DEFAULT_CONFIG):
    t = load_tables(spark, location)
    return t, scope.scoped_orders(t.orders, t.users, config)


def _region_counts(spark: SparkSession, location: str):
    t = load_tables(spark, location)
    return scope.eligible_region_counts(t.orders, t.users)


# --- Scope ----------------------------------------------------------------------------------

def run_orders_with_users(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return scope.orders_with_users(t.orders, t.users)


def run_status_filtered_orders(spark: SparkSession, location: str) -> DataFrame:
    return _eligible(spark, location)[1]


def run_top_regions(spark: SparkSession, location: str) -> DataFrame:
    return scope.top_regions(_region_counts(spark, location), DEFAULT_CONFIG.top_n_regions)


def run_eligible_orders_by_region(spark: SparkSession, location: str) -> DataFrame:
    return scope.rank_regions(_region_counts(spark, location))


def run_scoped_orders(spark: SparkSession, location: str) -> DataFrame:
    return _scoped(spark, location)[1]


def run_scoped_order_items(spark: SparkSession, location: str) -> DataFrame:
    t, scoped = _scoped(spark, location)
    return scope.restrict_to_scope(t.order_items, scoped)


def run_scoped_order_payments(spark: SparkSession, location: str) -> DataFrame:
    t, scoped = _scoped(spark, location)
    return scope.restrict_to_scope(t.order_payments, scoped)


def run_orders_without_buyer(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return scope.orders_without_buyer(t.orders, t.users)


# --- Order level ----------------------------------------------------------------------------

def run_repaired_review_scores(spark: SparkSession, location: str) -> DataFrame:
    return orders.repair_review_scores(load_tables(spark, location).order_reviews)


def run_order_ratings(spark: SparkSession, location: str) -> DataFrame:
    return orders.order_ratings(load_tables(spark, location).order_reviews)


def run_order_costs(spark: SparkSession, location: str) -> DataFrame:
    return orders.order_costs(load_tables(spark, location).order_items)


def run_order_payment_flags(spark: SparkSession, location: str) -> DataFrame:
    return orders.order_payment_flags(load_tables(spark, location).order_payments)


def run_first_payment_types(spark: SparkSession, location: str) -> DataFrame:
    return orders.first_payment_types(load_tables(spark, location).order_payments)


def run_ambiguous_first_payments(spark: SparkSession, location: str) -> DataFrame:
    return orders.ambiguous_first_payments(load_tables(spark, location).order_payments)


# --- Customer level -------------------------------------------------------------------------

def run_user_activity(spark: SparkSession, location: str) -> DataFrame:
    t, scoped = _scoped(spark, location)
    return features.user_activity(scoped, t.order_reviews)


def run_user_spend(spark: SparkSession, location: str) -> DataFrame:
    t, scoped = _scoped(spark, location)
    return features.user_spend(scoped, t.order_items, t.order_payments)


def run_user_payment_flags(spark: SparkSession, location: str) -> DataFrame:
    t, scoped = _scoped(spark, location)
    return features.user_payment_flags(scoped, t.order_payments)


def mart_path(spark: SparkSession, location: str, name: str = MART_TABLE) -> str:
    return dataset_root(spark, location, name)


def input_fingerprint(spark: SparkSession, location: str,
                      config: MartConfig = DEFAULT_CONFIG) -> str:
    """A digest of the source files (path, size, modification time) and the mart settings.

    The files are listed through the ``binaryFile`` source without reading their contents, and
    the digest is a sum of per-file hashes computed on the executors, so no file list passes
    through the driver.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(location, t) for t in TABLE_FILES])
             .select("path", "length", "modificationTime"))
    digest = files.agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{config!r}|{digest.n}|{digest.h}"


def build_and_store_mart(spark: SparkSession, location: str, config: MartConfig = DEFAULT_CONFIG,
                         name: str = MART_TABLE) -> DataFrame:
    """Build the mart from the tables at ``location``, store it, and return the stored copy.

    Every build has a folder of its own.  Only when it has committed does a row with the folder and the
    inputs' fingerprint join the list of versions, so earlier results stay readable and a
    failed write leaves the previous mart in force.
    """
    fingerprint = input_fingerprint(spark, location, config)
    build = features.all_region_user_features if name == ALL_REGION_TABLE else features.user_features
    mart = build(load_tables(spark, location), config)
    path = mart_path(spark, location, name)
    folder = f"build-{uuid.uuid4().hex}"
    write_table(mart, f"{path}/{folder}")
    (spark.createDataFrame([(time.time_ns(), fingerprint, folder)], VERSION_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{path}/versions"))
    return read_stored(spark, f"{path}/{folder}", mart.schema)


def stored_mart(spark: SparkSession, location: str, config: MartConfig = DEFAULT_CONFIG,
                name: str = MART_TABLE) -> DataFrame:
    """The latest stored mart of ``location`` if it was built from the current inputs with the same
    settings; otherwise build and store it first."""
    path = mart_path(spark, location, name)
    if is_complete(spark, f"{path}/versions"):
        latest = read_stored(spark, f"{path}/versions").orderBy(F.desc("built_at")).first()
        if latest is not None and latest.fingerprint == input_fingerprint(spark, location, config):
            return read_stored(spark, f"{path}/{latest.folder}", features.MART_SCHEMA)
    return build_and_store_mart(spark, location, config, name)


def run_user_features_mart(spark: SparkSession, location: str) -> DataFrame:
    return build_and_store_mart(spark, location)


def run_stored_mart_roundtrip(spark: SparkSession, location: str) -> DataFrame:
    return build_and_store_mart(spark, location)


def run_all_region_user_features(spark: SparkSession, location: str) -> DataFrame:
    return build_and_store_mart(spark, location, name=ALL_REGION_TABLE)


# --- Reports on the stored mart -------------------------------------------------------------

def run_user_totals(spark: SparkSession, location: str) -> DataFrame:
    return reports.user_totals(stored_mart(spark, location))


def run_user_segments(spark: SparkSession, location: str) -> DataFrame:
    return reports.assign_segments(reports.user_totals(stored_mart(spark, location)))


def run_order_count_segments(spark: SparkSession, location: str) -> DataFrame:
    return reports.segment_summary(stored_mart(spark, location))


def run_order_count_segments_corrected(spark: SparkSession, location: str) -> DataFrame:
    return reports.segment_summary_corrected(stored_mart(spark, location))


def run_top_repeat_customers(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_users(stored_mart(spark, location))


def run_top_repeat_customers_nulls_last(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_users(stored_mart(spark, location),
                             DEFAULT_CONFIG.with_(nulls_first=False))


def run_region_statistics(spark: SparkSession, location: str) -> DataFrame:
    return reports.region_summary(stored_mart(spark, location))


def run_region_statistics_all_regions(spark: SparkSession, location: str) -> DataFrame:
    return reports.region_summary(stored_mart(spark, location, name=ALL_REGION_TABLE))


def run_first_order_month_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_cohorts(stored_mart(spark, location))


def run_first_order_month_cohorts_all_years(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_cohorts_all_years(stored_mart(spark, location))


def run_multi_region_persons(spark: SparkSession, location: str) -> DataFrame:
    return reports.multi_region_persons(stored_mart(spark, location))


def run_region_mean_delivered_order_cost(spark: SparkSession, location: str) -> DataFrame:
    t, scoped = _scoped(spark, location)
    return reports.region_mean_delivered_order_cost(scoped, t.order_items)


def run_mart_and_reports(spark: SparkSession, location: str,
                         config: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build and store the mart, compute the four reports from the stored copy, store each
    report, and return a manifest (output, row_count) of the five stored outputs.

    The four reports only read the stored mart, so they are submitted as concurrent Spark jobs
    and share the executors.  Every output is written with replace semantics, so a rerun after a
    failure rewrites all five completely.  Row counts are read from the stored outputs.
    """
    mart = build_and_store_mart(spark, location, config)
    outputs = {
        "order_count_segments": reports.segment_summary(mart, config),
        "top_repeat_customers": reports.top_users(mart, config),
        "region_statistics": reports.region_summary(mart),
        "first_order_month_cohorts": reports.monthly_cohorts(mart, config),
    }

    def store_and_count(name: str) -> tuple[str, int]:
        if name == MART_TABLE:
            return name, mart.count()
        path = mart_path(spark, location, name)
        write_table(outputs[name], path)
        return name, read_stored(spark, path).count()

    names = [MART_TABLE, *outputs]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        counts = list(pool.map(store_and_count, names))
    return spark.createDataFrame(counts, "output string, row_count bigint")


# --- Purchase habits -----------------------------------------------------------------------

def run_repeat_purchase_intervals(spark: SparkSession, location: str) -> DataFrame:
    return habits.repeat_purchase_intervals(_scoped(spark, location)[1])


def run_payment_type_mix_by_region(spark: SparkSession, location: str) -> DataFrame:
    t, scoped = _scoped(spark, location)
    return habits.payment_type_mix_by_region(scoped, t.order_payments)


def run_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return habits.cohort_retention(_scoped(spark, location)[1])


def run_promo_first_order_returns(spark: SparkSession, location: str) -> DataFrame:
    t, eligible = _eligible(spark, location)
    return habits.promo_first_order_returns(eligible, t.order_payments)


# --- Sellers and reviews -------------------------------------------------------------------

def run_seller_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Per-seller delivered sales, stored under the session's storage root, with market shares."""
    t = load_tables(spark, location, complete=True)
    sales = store_and_reload(sellers.seller_sales(t.orders, t.order_items),
                             dataset_root(spark, location, "seller_sales"))
    return sellers.seller_shares(sales)


def run_seller_service_quality(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location, complete=True)
    return sellers.seller_service_quality(t.orders, t.order_items, t.order_reviews)


def run_review_response_times(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location, complete=True)
    return reviews.review_response_times(t.order_reviews, t.orders, t.users)


def run_review_score_distribution(spark: SparkSession, location: str) -> DataFrame:
    t, eligible = _eligible(spark, location)
    return reviews.review_score_distribution(t.order_reviews, eligible)


def run_delivery_charge_share_by_region(spark: SparkSession, location: str) -> DataFrame:
    t, eligible = _eligible(spark, location)
    return habits.delivery_charge_share_by_region(eligible, t.order_items)


# --- Profiles and checks --------------------------------------------------------------------

def run_input_table_profile(spark: SparkSession, location: str) -> DataFrame:
    return profile.input_table_profile(load_tables(spark, location))


def run_source_checkpoints(spark: SparkSession, location: str) -> DataFrame:
    t, scoped = _scoped(spark, location)
    mart = stored_mart(spark, location)
    return profile.source_checkpoints(t, scoped, mart)


# --- Approximate dashboards -----------------------------------------------------------------

def run_approx_distinct_persons_by_region(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_distinct_persons_by_region(_eligible(spark, location)[1])


def run_approx_monthly_active_persons(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_monthly_active_persons(_eligible(spark, location)[1])


def run_approx_order_cost_quantiles_by_region(spark: SparkSession, location: str) -> DataFrame:
    t, eligible = _eligible(spark, location)
    return approx.approx_order_cost_quantiles_by_region(eligible, t.order_items)


# --- Models ---------------------------------------------------------------------------------

def run_customer_clusters(spark: SparkSession, location: str) -> DataFrame:
    return models.customer_clusters(stored_mart(spark, location))


def run_cancel_propensity(spark: SparkSession, location: str) -> DataFrame:
    """Learn from the orders of all regions; score the persons of the busiest ones."""
    t, eligible = _eligible(spark, location)
    table = store_and_reload(
        models.history_table(history.order_history_features(eligible, t.order_items, t.order_reviews)),
        dataset_root(spark, location, "order_history"))
    scoped = scope.scoped_orders(t.orders, t.users)
    return models.cancel_propensity(models.score_orders(models.fit_cancel_model(table), table), scoped)
