"""Every query with an exact definition equals its reference SQL run by DuckDB.

The reference SQL is unfused (per-topic aggregates joined back, window before limit), so these
tests also check the fused aggregation, the packed first-payment key and the top-k-then-rank
rewrite of the Spark plans.  Both the regular tables and the odd copy (NULLs, repeated rows and
keys) are used.
"""

from __future__ import annotations

import pytest

from marketmart.operators import reference_sql as R
from marketmart.plans import runs
from tests.compare import diff, rows_of_duckdb, rows_of_spark, same_rows

# query -> (job, reference SQL, whether row order is part of the result)
CASES = {
    "orders_with_users": (runs.run_orders_with_users, R.ORDERS_WITH_USERS_SQL, False),
    "status_filtered_orders": (runs.run_status_filtered_orders, R.STATUS_FILTERED_ORDERS_SQL, False),
    "top_regions": (runs.run_top_regions, R.TOP_REGIONS_SQL, True),
    "eligible_orders_by_region": (runs.run_eligible_orders_by_region,
                                  R.ELIGIBLE_ORDERS_BY_REGION_SQL, False),
    "scoped_orders": (runs.run_scoped_orders, R.SCOPED_ORDERS_SQL, False),
    "scoped_order_items": (runs.run_scoped_order_items, R.SCOPED_ORDER_ITEMS_SQL, False),
    "scoped_order_payments": (runs.run_scoped_order_payments, R.SCOPED_ORDER_PAYMENTS_SQL, False),
    "orders_without_buyer": (runs.run_orders_without_buyer, R.ORDERS_WITHOUT_BUYER_SQL, False),
    "repaired_review_scores": (runs.run_repaired_review_scores, R.REPAIRED_REVIEW_SCORES_SQL,
                               False),
    "order_ratings": (runs.run_order_ratings, R.ORDER_RATINGS_SQL, False),
    "order_costs": (runs.run_order_costs, R.ORDER_COSTS_SQL, False),
    "order_payment_flags": (runs.run_order_payment_flags, R.ORDER_PAYMENT_FLAGS_SQL, False),
    "first_payment_types": (runs.run_first_payment_types, R.FIRST_PAYMENT_TYPES_SQL, False),
    "ambiguous_first_payments": (runs.run_ambiguous_first_payments,
                                 R.AMBIGUOUS_FIRST_PAYMENTS_SQL, False),
    "user_activity": (runs.run_user_activity, R.USER_ACTIVITY_SQL, False),
    "user_spend": (runs.run_user_spend, R.USER_SPEND_SQL, False),
    "user_payment_flags": (runs.run_user_payment_flags, R.USER_PAYMENT_FLAGS_SQL, False),
    "user_features_mart": (runs.run_user_features_mart, R.USER_FEATURES_MART_SQL, False),
    "stored_mart_roundtrip": (runs.run_stored_mart_roundtrip, R.USER_FEATURES_MART_SQL, False),
    "all_region_user_features": (runs.run_all_region_user_features,
                                 R.ALL_REGION_USER_FEATURES_SQL, False),
    "user_totals": (runs.run_user_totals, R.USER_TOTALS_SQL, False),
    "user_segments": (runs.run_user_segments, R.USER_SEGMENTS_SQL, False),
    "order_count_segments": (runs.run_order_count_segments, R.ORDER_COUNT_SEGMENTS_SQL, True),
    "order_count_segments_corrected": (runs.run_order_count_segments_corrected,
                                       R.ORDER_COUNT_SEGMENTS_CORRECTED_SQL, True),
    "top_repeat_customers": (runs.run_top_repeat_customers, R.TOP_REPEAT_CUSTOMERS_SQL, True),
    "top_repeat_customers_nulls_last": (runs.run_top_repeat_customers_nulls_last,
                                        R.TOP_REPEAT_CUSTOMERS_NULLS_LAST_SQL, True),
    "region_statistics": (runs.run_region_statistics, R.REGION_STATISTICS_SQL, False),
    "region_statistics_all_regions": (runs.run_region_statistics_all_regions,
                                      R.REGION_STATISTICS_ALL_REGIONS_SQL, False),
    "first_order_month_cohorts": (runs.run_first_order_month_cohorts,
                                  R.FIRST_ORDER_MONTH_COHORTS_SQL, True),
    "first_order_month_cohorts_all_years": (runs.run_first_order_month_cohorts_all_years,
                                            R.FIRST_ORDER_MONTH_COHORTS_ALL_YEARS_SQL, True),
    "multi_region_persons": (runs.run_multi_region_persons, R.MULTI_REGION_PERSONS_SQL, False),
    "region_mean_delivered_order_cost": (runs.run_region_mean_delivered_order_cost,
                                         R.REGION_MEAN_DELIVERED_ORDER_COST_SQL, False),
    "input_table_profile": (runs.run_input_table_profile, R.INPUT_TABLE_PROFILE_SQL, False),
    "source_checkpoints": (runs.run_source_checkpoints, R.SOURCE_CHECKPOINTS_SQL, False),
    "mart_and_reports_run": (runs.run_mart_and_reports, R.MART_AND_REPORTS_RUN_SQL, False),
    "repeat_purchase_intervals": (runs.run_repeat_purchase_intervals,
                                  R.REPEAT_PURCHASE_INTERVALS_SQL, False),
    "payment_type_mix_by_region": (runs.run_payment_type_mix_by_region,
                                   R.PAYMENT_TYPE_MIX_BY_REGION_SQL, False),
    "seller_concentration": (runs.run_seller_concentration, R.SELLER_CONCENTRATION_SQL, False),
    "review_response_times": (runs.run_review_response_times, R.REVIEW_RESPONSE_TIMES_SQL, False),
    "review_score_distribution": (runs.run_review_score_distribution,
                                  R.REVIEW_SCORE_DISTRIBUTION_SQL, False),
    "delivery_charge_share_by_region": (runs.run_delivery_charge_share_by_region,
                                        R.DELIVERY_CHARGE_SHARE_BY_REGION_SQL, False),
    "seller_service_quality": (runs.run_seller_service_quality, R.SELLER_SERVICE_QUALITY_SQL, False),
    "promo_first_order_returns": (runs.run_promo_first_order_returns,
                                  R.PROMO_FIRST_ORDER_RETURNS_SQL, False),
    "cohort_retention": (runs.run_cohort_retention, R.COHORT_RETENTION_SQL, False),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, dataset, request):
    location = request.getfixturevalue("sf001" if dataset == "sf0.01" else "odd")
    job, sql, ordered = CASES[name]
    actual = rows_of_spark(job(spark, location))
    expected = rows_of_duckdb(sql, location)
    assert same_rows(actual, expected, ordered), diff(actual, expected)
