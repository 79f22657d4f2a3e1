"""A small hand-made marketplace (made up for the tests) with English stand-in literals.

Seventeen orders exercise the tricky rules: a person with two buyer records in one region and a
third in another, a customer who only cancels, an order without items, a NULL delivery cost,
scores stored ten times too large, zero installments, a first payment numbered 2, a NULL payment
number, the first and last second of the cohort year and an order from an unknown buyer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketmart.config import MartConfig
from marketmart.sources.tables import tables_from

ENGLISH = MartConfig(delivered="delivered", canceled="canceled", promo_code="promo",
                     money_transfer="transfer")

USERS = [
    ("b1", "u1", "North"), ("b2", "u1", "North"), ("b3", "u1", "South"), ("b4", "u2", "North"),
    ("b5", "u3", "South"), ("b6", "u4", "East"), ("b7", "u5", "East"), ("b8", "u6", "West"),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ORDERS = [
    ("o1", "b1", "delivered", ts("2023-01-10 10:00:00")),
    ("o2", "b2", "delivered", ts("2023-01-20 10:00:00")),
    ("o3", "b1", "canceled", ts("2023-02-01 12:31:45")),
    ("o4", "b3", "delivered", ts("2023-03-05 09:00:00")),
    ("o5", "b4", "canceled", ts("2023-01-01 00:00:00")),
    ("o6", "b4", "canceled", ts("2023-01-02 00:00:00")),
    ("o7", "b4", "canceled", ts("2023-01-03 00:00:00")),
    ("o8", "b5", "delivered", ts("2023-03-01 00:00:00")),
    ("o9", "b5", "delivered", ts("2023-03-11 00:00:00")),
    ("o10", "b5", "delivered", ts("2023-03-31 00:00:00")),
    ("o11", "b6", "delivered", ts("2023-12-31 23:59:59")),
    ("o12", "b7", "delivered", ts("2022-12-31 23:59:59")),
    ("o13", "b8", "delivered", ts("2023-05-01 00:00:00")),
    ("o14", "b8", "other", ts("2023-05-02 00:00:00")),
    ("o15", "b8", "other", ts("2023-05-03 00:00:00")),
    ("o16", "b1", "other", ts("2022-06-01 00:00:00")),
    ("o17", "b9", "delivered", ts("2023-07-01 00:00:00")),
]


def d(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


ITEMS = [
    ("o1", 1, "p1", "s1", d("100.00"), d("10.00")),
    ("o1", 2, "p2", "s1", d("50.00"), None),
    ("o2", 1, "p1", "s1", d("40.00"), d("0.01")),
    ("o3", 1, "p3", "s2", d("999.00"), d("1.00")),
    ("o4", 1, "p1", "s1", d("70.00"), d("5.00")),
    ("o8", 1, "p1", "s1", d("100.00"), d("0.01")),
    ("o9", 1, "p1", "s1", d("30.00"), None),
    ("o11", 1, "p1", "s1", d("20.00"), d("2.00")),
    ("o12", 1, "p1", "s1", d("10.00"), d("1.00")),
    ("o13", 1, "p1", "s1", d("500.00"), d("5.00")),
]

PAYMENTS = [
    ("o1", 1, "card", 3), ("o1", 2, "transfer", 1), ("o1", 3, "card", 2),
    ("o2", 1, "card", 0), ("o3", 1, "promo", 1), ("o4", 2, "transfer", 1), ("o4", 3, "promo", 1),
    ("o8", None, "transfer", 1), ("o8", 1, "card", None), ("o11", 1, "transfer", 1),
    ("o12", 1, "card", 6),
]

REVIEWS = [
    ("r1", "o1", 5), ("r2", "o1", 40), ("r3", "o2", 3), ("r4", "o4", 45), ("r5", "o8", 7),
    ("r6", "o9", None), ("r7", "o10", 5), ("r8", "o11", 50),
]

SCHEMAS = {
    "users": "buyer_id string, user_id string, region string",
    "orders": "order_id string, buyer_id string, order_status string, "
              "order_purchase_ts timestamp_ntz",
    "order_items": "order_id string, order_item_id int, product_id string, seller_id string, "
                   "price decimal(18,2), delivery_cost decimal(18,2)",
    "order_payments": "order_id string, payment_sequential int, payment_type string, "
                      "payment_installments int",
    "order_reviews": "review_id string, order_id string, review_score int",
}


def make_tables(spark, orders=ORDERS, users=USERS, items=ITEMS, payments=PAYMENTS,
                reviews=REVIEWS):
    def frame(rows, table):
        return spark.createDataFrame(list(rows), SCHEMAS[table])

    return tables_from(frame(orders, "orders"), frame(users, "users"),
                       frame(items, "order_items"), frame(payments, "order_payments"),
                       frame(reviews, "order_reviews"))


def days(n: int, hours: int = 0, minutes: int = 0, seconds: float = 0) -> dt.timedelta:
    return dt.timedelta(days=n, hours=hours, minutes=minutes, seconds=seconds)


# Expected mart, derived by hand; columns in mart order.
EXPECTED_MART = [
    ("u1", "North", ts("2023-01-10 10:00:00"), ts("2023-02-01 12:31:45"), days(22, 2, 31, 45),
     3, 3.75, 2, 1, 100 / 3, d("200.01"), d("100.01"), 1, 1, 0, 1, 1),
    ("u2", "North", ts("2023-01-01 00:00:00"), ts("2023-01-03 00:00:00"), days(2),
     3, None, 0, 3, 100.0, None, None, None, None, 0, None, 1),
    ("u3", "South", ts("2023-03-01 00:00:00"), ts("2023-03-31 00:00:00"), days(30),
     3, 2.5, 2, 0, 0.0, d("100.01"), d("100.01"), 0, 0, 0, 0, 0),
    ("u1", "South", ts("2023-03-05 09:00:00"), ts("2023-03-05 09:00:00"), days(0),
     1, 4.0, 1, 0, 0.0, d("75.00"), d("75.00"), 0, 1, 1, 0, 0),
    ("u4", "East", ts("2023-12-31 23:59:59"), ts("2023-12-31 23:59:59"), days(0),
     1, 5.0, 1, 0, 0.0, d("22.00"), d("22.00"), 0, 0, 1, 0, 0),
    ("u5", "East", ts("2022-12-31 23:59:59"), ts("2022-12-31 23:59:59"), days(0),
     1, None, 0, 0, 0.0, d("11.00"), d("11.00"), 1, 0, 0, 1, 0),
]
