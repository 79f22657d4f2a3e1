"""Seller concentration and review response times on small hand-made rows (made up for the
tests), including copied item rows, NULL sellers and costs, answers before the request, missing
answers, and reviews of unknown orders or buyers."""

from __future__ import annotations

from decimal import Decimal

from marketmart.operators import reviews, sellers
from tests.fixture_data import ENGLISH, ts

ORDER_SCHEMA = "order_id string, buyer_id string, order_status string, order_purchase_ts timestamp_ntz"
ITEM_SCHEMA = ("order_id string, order_item_id int, product_id string, seller_id string, "
               "price decimal(18,2), delivery_cost decimal(18,2)")
REVIEW_SCHEMA = ("review_id string, order_id string, review_score int, "
                 "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")

ORDERS = [
    ("o1", "b1", "delivered", ts("2023-01-01 10:00:00")),
    ("o2", "b1", "delivered", ts("2023-01-02 10:00:00")),
    ("o3", "b2", "canceled", ts("2023-01-03 10:00:00")),
    ("o4", "b9", "delivered", ts("2023-01-04 10:00:00")),
]


def _d(x: str) -> Decimal:
    return Decimal(x)


def test_seller_concentration_counts_each_delivered_item_once(spark):
    orders = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    items = spark.createDataFrame([
        ("o1", 1, "p", "s1", _d("10.00"), _d("1.00")),
        ("o1", 1, "p", "s1", _d("10.00"), _d("1.00")),   # a copy of the row above
        ("o1", 2, "p", "s2", _d("30.00"), None),
        ("o2", 1, "p", "s1", _d("20.00"), _d("2.00")),
        ("o3", 1, "p", "s2", _d("99.00"), _d("9.00")),    # canceled order: not counted
        ("o4", 1, "p", None, _d("40.00"), _d("0.00")),
    ], ITEM_SCHEMA)
    rows = {r.seller_id: r for r in
            sellers.seller_shares(sellers.seller_sales(orders, items, ENGLISH)).collect()}
    assert set(rows) == {"s1", "s2", None}
    s1, s2, none = rows["s1"], rows["s2"], rows[None]
    assert (s1.delivered_orders, s1.items, s1.goods_value, s1.delivery_value) == \
        (2, 2, _d("30.00"), _d("3.00"))
    assert (s2.delivered_orders, s2.items, s2.goods_value, s2.delivery_value) == \
        (1, 1, _d("30.00"), None)
    assert (none.items, none.goods_value) == (1, _d("40.00"))
    assert (s1.item_share_pct, s2.item_share_pct, none.item_share_pct) == \
        (_d("50.00"), _d("25.00"), _d("25.00"))
    # goods 30 + 30 + 40 = 100
    assert (s1.goods_share_pct, s2.goods_share_pct, none.goods_share_pct) == \
        (_d("30.00"), _d("30.00"), _d("40.00"))


def test_seller_shares_round_half_away_from_zero(spark):
    sales = spark.createDataFrame(
        [("a", 1, 1, _d("1.00"), None), ("b", 1, 2, _d("2.00"), None),
         ("c", 1, 5, _d("5.00"), None)],
        "seller_id string, delivered_orders bigint, items bigint, goods_value decimal(28,2), "
        "delivery_value decimal(28,2)")
    shares = {r.seller_id: r.item_share_pct for r in sellers.seller_shares(sales).collect()}
    # 1/8 = 12.5%, 2/8 = 25%, 5/8 = 62.5%
    assert shares == {"a": _d("12.50"), "b": _d("25.00"), "c": _d("62.50")}


def test_review_response_times(spark):
    orders = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    users = spark.createDataFrame([("b1", "u1", "North"), ("b2", "u2", "South")],
                                  "buyer_id string, user_id string, region string")
    day = ts("2023-02-01 00:00:00")
    reviews_df = spark.createDataFrame([
        ("r1", "o1", 5, day, ts("2023-02-01 12:00:00")),   # 12 hours
        ("r2", "o2", 4, day, ts("2023-02-02 00:00:00")),   # exactly one day
        ("r3", "o2", 3, day, ts("2023-02-04 00:00:00")),   # 72 hours
        ("r4", "o1", 1, day, None),                        # never answered
        ("r5", "o1", 2, day, ts("2023-01-31 23:00:00")),   # stamped before the request
        ("r6", "o3", 5, day, ts("2023-02-01 01:30:00")),   # South, 1.5 hours
        ("r7", "o4", 5, day, ts("2023-02-01 02:00:00")),   # unknown buyer
        ("r8", "o99", 5, day, ts("2023-02-01 03:00:00")),  # unknown order
    ], REVIEW_SCHEMA)
    rows = {r.region: r for r in
            reviews.review_response_times(reviews_df, orders, users).collect()}
    assert set(rows) == {"North", "South", None}
    north = rows["North"]
    assert (north.reviews, north.unanswered, north.answered_before_request, north.answered) == \
        (5, 1, 1, 3)
    assert north.mean_response_hours == _d("36.00")   # (12 + 24 + 72) / 3
    assert north.max_response_hours == _d("72.00")
    assert north.answered_within_day_pct == _d("66.67")
    south = rows["South"]
    assert (south.reviews, south.answered, south.mean_response_hours) == (1, 1, _d("1.50"))
    unknown = rows[None]
    assert (unknown.reviews, unknown.answered, unknown.mean_response_hours,
            unknown.answered_within_day_pct) == (2, 2, _d("2.50"), _d("100.00"))


def test_review_response_times_without_answers(spark):
    orders = spark.createDataFrame(ORDERS[:1], ORDER_SCHEMA)
    users = spark.createDataFrame([("b1", "u1", "North")],
                                  "buyer_id string, user_id string, region string")
    reviews_df = spark.createDataFrame(
        [("r1", "o1", 5, ts("2023-02-01 00:00:00"), None)], REVIEW_SCHEMA)
    row = reviews.review_response_times(reviews_df, orders, users).first()
    assert (row.reviews, row.unanswered, row.answered) == (1, 1, 0)
    assert row.mean_response_hours is None and row.max_response_hours is None
    assert row.answered_within_day_pct is None
