"""Random small marketplaces (made up for the tests) checked against the reference SQL.

Hypothesis draws tables with NULL keys and values, unknown buyers and orders, status variants,
scores stored ten times too large, tied or missing payment numbers, zero installments and
copied item rows, within what the source tables promise (unique buyer, order and review ids,
filled request dates, item copies equal in every column).  Each drawn marketplace is written as
Parquet and every job below must equal its SQL exactly.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketmart.operators import features, habits, reports, reviews, scope, sellers
from marketmart.operators import reference_sql as R
from marketmart.sources import load_tables
from tests.compare import diff, rows_of_duckdb, rows_of_spark, same_rows

STATUSES = ["Доставлено", "Отменено", "доставлено", "Отменено ", "В пути", None]
PAY_TYPES = ["денежный перевод", "промокод", "банковская карта", None]
REGIONS = ["North", "South", "East", "West", None]
TIMES = [dt.datetime(2022, 12, 31, 23, 59, 59), dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 5, 9),
         dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 2, 29, 12, 30), None]
MONEY = [Decimal("0.00"), Decimal("1.00"), Decimal("10.50"), Decimal("99.99"), Decimal("1234.56")]

ids = st.integers(min_value=0, max_value=7)


@st.composite
def marketplaces(draw):
    n_buyers = draw(st.integers(1, 6))
    buyers = [(f"b{i}", draw(st.sampled_from(["u0", "u1", "u2", "u3", None])),
               draw(st.sampled_from(REGIONS))) for i in range(n_buyers)]
    buyer_ids = [b[0] for b in buyers] + ["b_unknown", None]
    n_orders = draw(st.integers(1, 14))
    orders = [(f"o{i}", draw(st.sampled_from(buyer_ids)), draw(st.sampled_from(STATUSES)),
               draw(st.sampled_from(TIMES))) for i in range(n_orders)]
    order_ids = [o[0] for o in orders] + ["o_unknown"]
    items, seen = [], set()
    for _ in range(draw(st.integers(0, 20))):
        key = (draw(st.sampled_from(order_ids)), draw(st.integers(1, 3)))
        if key in seen:
            continue
        seen.add(key)
        row = (*key, f"p{draw(ids)}", f"s{draw(st.integers(0, 3))}", draw(st.sampled_from(MONEY)),
               draw(st.sampled_from(MONEY + [None])))
        items += [row] * draw(st.integers(1, 2))
    payments = [(draw(st.sampled_from(order_ids)), draw(st.sampled_from([1, 2, 3, None])),
                 draw(st.sampled_from(PAY_TYPES)), draw(st.sampled_from([0, 1, 3, None])))
                for _ in range(draw(st.integers(0, 16)))]
    payments += payments[:draw(st.integers(0, 2))]
    review_rows = []
    for i in range(draw(st.integers(0, 12))):
        asked = draw(st.sampled_from(TIMES[:-1]))
        answer = draw(st.sampled_from([None, asked - dt.timedelta(hours=1),
                                       asked + dt.timedelta(hours=5),
                                       asked + dt.timedelta(days=1),
                                       asked + dt.timedelta(days=3, minutes=7)]))
        review_rows.append((f"r{i}", draw(st.sampled_from(order_ids)),
                            draw(st.sampled_from([1, 3, 5, 7, 45, 50, None])), asked, answer))
    return buyers, orders, items, payments, review_rows


SCHEMAS = {
    "buyers": pa.schema([("buyer_id", pa.string()), ("user_id", pa.string()),
                         ("region", pa.string())]),
    "shop_orders": pa.schema([("order_id", pa.string()), ("buyer_id", pa.string()),
                              ("order_status", pa.string()),
                              ("order_purchase_ts", pa.timestamp("us"))]),
    "order_items": pa.schema([("order_id", pa.string()), ("order_item_id", pa.int32()),
                              ("product_id", pa.string()), ("seller_id", pa.string()),
                              ("price", pa.decimal128(18, 2)),
                              ("delivery_cost", pa.decimal128(18, 2))]),
    "order_payments": pa.schema([("order_id", pa.string()), ("payment_sequential", pa.int32()),
                                 ("payment_type", pa.string()),
                                 ("payment_installments", pa.int32())]),
    "order_reviews": pa.schema([("review_id", pa.string()), ("order_id", pa.string()),
                                ("review_score", pa.int32()),
                                ("review_creation_date", pa.timestamp("us")),
                                ("review_answer_timestamp", pa.timestamp("us"))]),
}


def write_marketplace(tables) -> str:
    folder = tempfile.mkdtemp(prefix="marketmart-random-")
    for (name, schema), rows in zip(SCHEMAS.items(), tables):
        columns = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)],
                         schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def check(df, sql: str, location: str, ordered: bool = False) -> None:
    actual, expected = rows_of_spark(df), rows_of_duckdb(sql, location)
    assert same_rows(actual, expected, ordered), diff(actual, expected)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(marketplaces())
def test_random_marketplace_matches_reference_sql(spark, drawn):
    location = write_marketplace(drawn)
    tables = load_tables(spark, location)
    mart = features.user_features(tables)
    check(mart, R.USER_FEATURES_MART_SQL, location)
    check(features.all_region_user_features(tables), R.ALL_REGION_USER_FEATURES_SQL, location)
    check(reports.segment_summary(mart), R.ORDER_COUNT_SEGMENTS_SQL, location, ordered=True)
    check(reports.top_users(mart), R.TOP_REPEAT_CUSTOMERS_SQL, location, ordered=True)
    check(reports.region_summary(mart), R.REGION_STATISTICS_SQL, location)
    check(reports.monthly_cohorts(mart), R.FIRST_ORDER_MONTH_COHORTS_SQL, location, ordered=True)
    check(habits.cohort_retention(scope.scoped_orders(tables.orders, tables.users)),
          R.COHORT_RETENTION_SQL, location)
    check(sellers.seller_shares(sellers.seller_sales(tables.orders, tables.order_items)),
          R.SELLER_CONCENTRATION_SQL, location)
    check(reviews.review_response_times(tables.order_reviews, tables.orders, tables.users),
          R.REVIEW_RESPONSE_TIMES_SQL, location)
