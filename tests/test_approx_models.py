"""Sketch-based dashboards against exact brute-force counts, and the learned models against
held-out data."""

from __future__ import annotations
from pyspark.sql import functions as F

from marketmart.operators import approx, orders
from marketmart.operators.scope import status_filtered_orders
from marketmart.sources import load_tables


def test_distinct_persons_within_five_percent(spark, sf001):
    t = load_tables(spark, sf001)
    eligible = status_filtered_orders(t.orders, t.users)
    exact = eligible.groupBy("region").agg(F.count_distinct("user_id").alias("exact"))
    est = approx.approx_distinct_persons_by_region(eligible)
    for r in est.join(exact, est.region.eqNullSafe(exact.region)).collect():
        assert abs(r.approx_persons - r.exact) <= 0.05 * r.exact
        assert (r.approx_persons == 0) == (r.exact == 0)
    month = F.trunc(F.to_date("order_purchase_ts"), "month").alias("order_month")
    exact_m = (eligible.where(F.col("order_purchase_ts").isNotNull()).groupBy(month)
               .agg(F.count_distinct("user_id").alias("exact")))
    joined = approx.approx_monthly_active_persons(eligible).join(exact_m, "order_month")
    assert joined.count() == exact_m.count()
    for r in joined.collect():
        assert abs(r.approx_persons - r.exact) <= 0.05 * r.exact


def test_quantiles_within_rank_error(spark, sf001):
    t = load_tables(spark, sf001)
    eligible = status_filtered_orders(t.orders, t.users)
    result = approx.approx_order_cost_quantiles_by_region(eligible, t.order_items).collect()
    costs = (eligible.where(F.col("order_status") == "Доставлено")
             .join(orders.order_costs(t.order_items), "order_id")
             .where(F.col("order_cost").isNotNull()))
    by_region = {}
    for r in costs.select("region", "order_cost").collect():
        by_region.setdefault(r.region, []).append(r.order_cost)
    assert {r.region for r in result} == set(by_region)
    for r in result:
        values = sorted(by_region[r.region])
        n = len(values)
        assert r.delivered_orders == n
        for q, got in ((0.25, r.cost_p25), (0.5, r.cost_p50), (0.9, r.cost_p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)
