"""The mart and the four reports on the hand-derived fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketmart.config import DEFAULT_CONFIG
from marketmart.operators import features, reports
from tests.compare import normalize, rows_of_spark, same_rows
from tests.fixture_data import (
    ENGLISH,
    EXPECTED_MART,
    ORDERS,
    PAYMENTS,
    d,
    days,
    make_tables,
)

RUSSIAN = {"delivered": DEFAULT_CONFIG.delivered, "canceled": DEFAULT_CONFIG.canceled,
           "promo": DEFAULT_CONFIG.promo_code, "transfer": DEFAULT_CONFIG.money_transfer}


def norm(rows):
    return [tuple(normalize(v) for v in r) for r in rows]


@pytest.fixture(scope="module", params=["english", "russian"])
def marts(spark, request):
    """The mart built with stand-in literals, and with the real literals and default config."""
    if request.param == "english":
        tables, config = make_tables(spark), ENGLISH
    else:
        orders = [(o, b, RUSSIAN.get(s, s), t) for o, b, s, t in ORDERS]
        payments = [(o, n, RUSSIAN.get(p, p), i) for o, n, p, i in PAYMENTS]
        tables, config = make_tables(spark, orders=orders, payments=payments), DEFAULT_CONFIG
    return features.user_features(tables, config), config


def test_mart(marts):
    mart, _ = marts
    assert mart.columns == features.MART_COLUMNS
    assert same_rows(rows_of_spark(mart), norm(EXPECTED_MART))


def test_mart_schema(marts):
    mart, _ = marts
    types = {f.name: f.dataType.simpleString() for f in mart.schema.fields}
    assert types["lifetime"] == "interval day to second"
    assert types["total_order_costs"] == "decimal(28,2)"
    assert types["avg_order_cost"] == "decimal(18,2)"
    assert types["avg_order_rating"] == "double"
    assert types["used_cancel"] == "int"
    assert types["total_orders"] == "bigint"


def test_segment_summary(marts):
    mart, config = marts
    expected = [("2 — 5 заказов", 3, d("3.33"), d("37.50")), ("1 заказ", 2, d("1.00"), d("16.50"))]
    assert rows_of_spark(reports.segment_summary(mart, config)) == norm(expected)


def test_top_users(marts):
    mart, config = marts
    top = reports.top_users(mart, config).select("user_id", "region", "avg_order_cost",
                                                 "order_cost_rank")
    expected = [("u2", "North", None, 1), ("u1", "North", d("100.01"), 2),
                ("u3", "South", d("100.01"), 2)]
    assert rows_of_spark(top) == norm(expected)


def test_region_summary(marts):
    mart, _ = marts
    expected = [
        ("East", 2, 2, d("16.50"), "50.00%", "0.00%", "0.00%"),
        ("North", 2, 6, d("100.01"), "16.67%", "16.67%", "100.00%"),
        ("South", 2, 4, d("87.51"), "0.00%", "25.00%", "0.00%"),
    ]
    assert same_rows(rows_of_spark(reports.region_summary(mart)), norm(expected))


def test_monthly_cohorts(marts):
    mart, config = marts
    expected = [
        ("Январь", 2, 6, d("100.01"), d("3.75"), d("0.00"), days(12, 1, 15)),
        ("Март", 2, 4, d("87.51"), d("3.25"), d("50.00"), days(15)),
        ("Декабрь", 1, 1, d("22.00"), d("5.00"), d("100.00"), days(0)),
    ]
    assert rows_of_spark(reports.monthly_cohorts(mart, config)) == norm(expected)


def test_monthly_cohorts_all_years(marts):
    mart, config = marts
    rows = rows_of_spark(reports.monthly_cohorts_all_years(mart, config))
    assert [r[0] for r in rows] == [dt.date(2022, 12, 1), dt.date(2023, 1, 1),
                                    dt.date(2023, 3, 1), dt.date(2023, 12, 1)]
    assert rows[0][1:] == norm([("Декабрь", 1, 1, d("11.00"), None, d("0.00"), days(0))])[0]


def test_user_totals_merge_regions(marts):
    mart, _ = marts
    totals = dict((r[0], r[1:]) for r in rows_of_spark(reports.user_totals(mart)))
    assert totals["u1"] == (4, Decimal("275.01"))
    assert totals["u2"] == (3, None)


def test_standalone_operators_equal_fused_mart(spark):
    tables = make_tables(spark)
    from marketmart.operators.scope import scoped_orders

    scope = scoped_orders(tables.orders, tables.users, ENGLISH)
    mart = features.user_features(tables, ENGLISH)
    activity = features.user_activity(scope, tables.order_reviews, ENGLISH)
    spend = features.user_spend(scope, tables.order_items, tables.order_payments, ENGLISH)
    flags = features.user_payment_flags(scope, tables.order_payments, ENGLISH)
    joined = (activity.join(spend, features.KEYS, "left").join(flags, features.KEYS, "left")
              .select(*features.MART_COLUMNS))
    assert same_rows(rows_of_spark(joined), rows_of_spark(mart))
