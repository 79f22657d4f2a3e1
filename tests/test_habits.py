"""Purchase habits on small hand-made scope orders (made up for the tests): reorder intervals,
first-payment mix and cohort retention, with NULL times and persons and a customer in two
regions."""

from __future__ import annotations

from decimal import Decimal

from marketmart.operators import habits
from tests.fixture_data import ENGLISH, ts

SCOPE_SCHEMA = ("order_id string, buyer_id string, order_status string, "
                "order_purchase_ts timestamp_ntz, user_id string, region string")
PAYMENT_SCHEMA = ("order_id string, payment_sequential int, payment_type string, "
                  "payment_installments int")

SCOPE = [
    ("o1", "b1", "delivered", ts("2023-01-05 10:00:00"), "u1", "North"),
    ("o2", "b1", "delivered", ts("2023-01-25 10:00:00"), "u1", "North"),
    ("o3", "b1", "canceled", ts("2023-03-02 00:00:00"), "u1", "North"),
    ("o4", "b2", "delivered", ts("2023-03-09 00:00:00"), "u1", "South"),
    ("o5", "b3", "delivered", ts("2023-01-31 23:59:59"), "u2", "North"),
    ("o6", "b3", "delivered", None, "u2", "North"),
    ("o7", "b4", "delivered", ts("2023-02-01 00:00:00"), None, "North"),
    ("o8", "b3", "delivered", ts("2023-02-11 23:59:59"), "u2", "North"),
]


def test_repeat_purchase_intervals(spark):
    scope = spark.createDataFrame(SCOPE, SCOPE_SCHEMA)
    rows = {(r.user_id, r.region): r for r in
            habits.repeat_purchase_intervals(scope, ENGLISH).collect()}
    # u1/North: delivered on Jan 5 and Jan 25 (the canceled order does not count): 20 days.
    assert rows[("u1", "North")].delivered_orders == 2
    assert rows[("u1", "North")].mean_days_between == Decimal("20.00")
    # u2/North: the order without a time is left out; Jan 31 23:59:59 to Feb 11 23:59:59.
    assert rows[("u2", "North")].delivered_orders == 2
    assert rows[("u2", "North")].mean_days_between == Decimal("11.00")
    assert rows[("u1", "South")].mean_days_between is None


def test_payment_type_mix(spark):
    scope = spark.createDataFrame(SCOPE, SCOPE_SCHEMA)
    payments = spark.createDataFrame(
        [("o1", 1, "card", 1), ("o2", 2, "transfer", 1), ("o2", 1, "card", 1),
         ("o5", 1, "transfer", 1), ("o3", None, None, 0)], PAYMENT_SCHEMA)
    rows = {(r.region, str(r.order_month), r.first_payment_type): (r.orders, r.share_pct)
            for r in habits.payment_type_mix_by_region(scope, payments).collect()}
    assert rows == {
        ("North", "2023-01-01", "card"): (2, Decimal("66.67")),
        ("North", "2023-01-01", "transfer"): (1, Decimal("33.33")),
        ("North", "2023-03-01", None): (1, Decimal("100.00")),
    }


def test_cohort_retention(spark):
    scope = spark.createDataFrame(SCOPE, SCOPE_SCHEMA)
    rows = {(str(r.cohort_month), r.months_since_first):
            (r.active_customers, r.cohort_customers, r.retention_pct)
            for r in habits.cohort_retention(scope).collect()}
    # January cohort: u1/North and u2/North.  u1/North orders again in March, u2/North in
    # February.  u1/South starts in March.  The order without a person is left out.
    assert rows == {
        ("2023-01-01", 0): (2, 2, Decimal("100.00")),
        ("2023-01-01", 1): (1, 2, Decimal("50.00")),
        ("2023-01-01", 2): (1, 2, Decimal("50.00")),
        ("2023-03-01", 0): (1, 1, Decimal("100.00")),
    }
