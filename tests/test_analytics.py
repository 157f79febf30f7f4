"""Analytics queries compared with their reference SQL; approximate ones checked against exact answers."""

from __future__ import annotations

import math

import pytest
from comparing import duckdb_rows, assert_same_rows

from marketlake.plans import analytics as A
from marketlake.plans.curated_sql import CURATED_TABLES_SQL

CASES = [
    ("seller_performance", A.seller_performance, A.SELLER_PERFORMANCE_SQL),
    ("monthly_sales", A.monthly_sales, A.MONTHLY_SALES_SQL),
    ("payment_mix_by_month", A.payment_mix_by_month, A.PAYMENT_MIX_BY_MONTH_SQL),
    ("category_sales", A.category_sales, A.CATEGORY_SALES_SQL),
    ("late_delivery_by_state", A.late_delivery_by_state, A.LATE_DELIVERY_BY_STATE_SQL),
    ("repeat_shoppers", A.repeat_shoppers, A.REPEAT_SHOPPERS_SQL),
    ("shopper_spend", A.shopper_spend, A.SHOPPER_SPEND_SQL),
    ("order_payment_reconciliation", A.order_payment_reconciliation, A.ORDER_PAYMENT_RECONCILIATION_SQL),
    ("seller_customer_distance", A.seller_customer_distance, A.SELLER_CUSTOMER_DISTANCE_SQL),
    ("active_promotions_at", A.active_promotions_at, A.ACTIVE_PROMOTIONS_AT_SQL),
    ("promoted_item_sales", A.promoted_item_sales, A.PROMOTED_ITEM_SALES_SQL),
    ("freight_ratio_by_route", A.freight_ratio_by_route, A.FREIGHT_RATIO_BY_ROUTE_SQL),
    ("shopper_cohorts", A.shopper_cohorts, A.SHOPPER_COHORTS_SQL),
    ("delivery_lead_times", A.delivery_lead_times, A.DELIVERY_LEAD_TIMES_SQL),
    ("installment_profile", A.installment_profile, A.INSTALLMENT_PROFILE_SQL),
    ("seller_review_scores", A.seller_review_scores, A.SELLER_REVIEW_SCORES_SQL),
    ("top_sellers_per_state", A.top_sellers_per_state, A.TOP_SELLERS_PER_STATE_SQL),
    ("order_status_by_period", A.order_status_by_period, A.ORDER_STATUS_BY_PERIOD_SQL),
    ("seller_monthly_scorecard", A.seller_monthly_scorecard, A.SELLER_MONTHLY_SCORECARD_SQL),
    ("review_response_times", A.review_response_times, A.REVIEW_RESPONSE_TIMES_SQL),
    ("late_delivery_by_category", A.late_delivery_by_category, A.LATE_DELIVERY_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_analytics_match_sql(spark, sf001, odd_dir, name, job, sql):
    for folder in (sf001, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_approx_delivery_quantiles_within_rank_error(spark, sf001):
    got = {r["customer_state"]: r for r in A.approx_delivery_quantiles_by_state(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, CURATED_TABLES_SQL + """
        SELECT c.customer_state,
               (epoch_us(o.delivered_customer_date) - epoch_us(o.purchase_timestamp)) / 86400000000.0 AS d
        FROM orders o JOIN customers c ON c.customer_id = o.customer_id
        WHERE o.order_status = 'delivered' AND o.delivered_customer_date IS NOT NULL""")
    by_state: dict[str, list[float]] = {}
    for state, d in rows:
        by_state.setdefault(state, []).append(d)
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state]["orders"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            est = got[state][col]
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-9]
            assert ranks, (state, col, est)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_shoppers_within_five_percent(spark, sf001):
    got = {r["customer_city"]: r for r in A.approx_distinct_shoppers_by_city(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, CURATED_TABLES_SQL + """
        SELECT c.customer_city, count(*), count(DISTINCT c.customer_unique_id)
        FROM orders o JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1""")
    assert len(got) == len(rows)
    for city, orders, exact in rows:
        assert got[city]["orders"] == orders
        assert abs(got[city]["approx_shoppers"] - exact) <= 0.05 * exact
