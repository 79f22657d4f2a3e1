"""Hot keys: one buyer record places a third of all orders and one seller sells a third of all
items (a made-up marketplace built here).  With broadcasts off and AQE's skew thresholds set
low, the orders-buyers join is split by AQE, and every result still equals the reference SQL.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketmart.operators import features, reference_sql as R, reports, reviews, scope, sellers
from marketmart.sources import load_tables
from tests.compare import diff, rows_of_duckdb, rows_of_spark, same_rows
from tests.test_random_marketplaces import SCHEMAS

N_ORDERS = 3000
REGIONS = ["North", "South", "East", "West", "Hills"]
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    # Small scan splits, so the hot buyer's orders come from many map tasks and can be split.
    "spark.sql.files.maxPartitionBytes": "4k",
    "spark.sql.files.openCostInBytes": "1k",
}


def _marketplace():
    buyers = [("hot", "u_hot", "North")] + [
        (f"b{i}", f"u{i % 150}", REGIONS[i % len(REGIONS)]) for i in range(300)]
    start = dt.datetime(2023, 1, 1)
    statuses = ["Доставлено", "Доставлено", "Отменено", "В пути"]
    orders = [(f"o{i}", "hot" if i % 3 == 0 else f"b{i % 300}", statuses[i % 4],
               start + dt.timedelta(hours=7 * i)) for i in range(N_ORDERS)]
    items = []
    for i in range(N_ORDERS):
        for k in range(1, 1 + i % 3):
            seller = "s_hot" if (i + k) % 3 == 0 else f"s{(i * k) % 40}"
            items.append((f"o{i}", k, f"p{i % 90}", seller, Decimal(f"{10 + i % 97}.50"),
                          None if i % 50 == 0 else Decimal(f"{i % 7}.00")))
    pay_types = ["денежный перевод", "промокод", "банковская карта"]
    payments = [(f"o{i}", 1 + (i % 2), pay_types[i % 3], i % 4) for i in range(N_ORDERS)]
    review_rows = [(f"r{i}", f"o{i}", [5, 4, 50, 1][i % 4], start + dt.timedelta(days=i % 300),
                    start + dt.timedelta(days=i % 300, hours=i % 90))
                   for i in range(0, N_ORDERS, 2)]
    return buyers, orders, items, payments, review_rows


@pytest.fixture(scope="module")
def hot_location():
    folder = tempfile.mkdtemp(prefix="marketmart-hot-")
    for (name, schema), rows in zip(SCHEMAS.items(), _marketplace()):
        columns = list(zip(*rows))
        table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)],
                         schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet", row_group_size=200)
    return folder


@pytest.fixture()
def skewed_session(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _check(df, sql, location, ordered=False):
    actual, expected = rows_of_spark(df), rows_of_duckdb(sql, location)
    assert same_rows(actual, expected, ordered), diff(actual, expected)


def test_hot_buyer_join_is_split_and_results_hold(skewed_session, hot_location):
    spark = skewed_session
    tables = load_tables(spark, hot_location)
    scoped = scope.scoped_orders(tables.orders, tables.users)
    _check(scoped, R.SCOPED_ORDERS_SQL, hot_location)
    plan = scoped._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan
    mart = features.user_features(tables)
    _check(mart, R.USER_FEATURES_MART_SQL, hot_location)
    _check(reports.region_summary(mart), R.REGION_STATISTICS_SQL, hot_location)
    _check(reports.segment_summary(mart), R.ORDER_COUNT_SEGMENTS_SQL, hot_location, ordered=True)


def test_hot_seller_and_hot_buyer_views(skewed_session, hot_location):
    spark = skewed_session
    tables = load_tables(spark, hot_location)
    sales = sellers.seller_sales(tables.orders, tables.order_items)
    _check(sellers.seller_shares(sales), R.SELLER_CONCENTRATION_SQL, hot_location)
    _check(reviews.review_response_times(tables.order_reviews, tables.orders, tables.users),
           R.REVIEW_RESPONSE_TIMES_SQL, hot_location)
    hot = sellers.seller_shares(sales).where("seller_id = 's_hot'").first()
    assert hot.item_share_pct > Decimal("25")
