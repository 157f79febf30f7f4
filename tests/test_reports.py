"""Report queries compared with their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest
from comparing import assert_same_rows

from marketlake.plans import reports

ORDERED = [
    ("product_quality", reports.product_quality, reports.PRODUCT_QUALITY_SQL),
    ("catalog_by_category", reports.catalog_by_category, reports.CATALOG_BY_CATEGORY_SQL),
    ("catalog_best_sellers", reports.catalog_best_sellers, reports.CATALOG_BEST_SELLERS_SQL),
    ("orders_by_city", reports.orders_by_city, reports.ORDERS_BY_CITY_SQL),
    ("top_payments", reports.top_payments, reports.TOP_PAYMENTS_SQL),
    ("top_products_by_revenue", reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
]

UNORDERED = [
    ("order_tracking", reports.order_tracking, reports.ORDER_TRACKING_SQL),
    ("unsold_products", reports.unsold_products, reports.UNSOLD_PRODUCTS_SQL),
    ("zip_points_in_box", reports.zip_points_in_box, reports.ZIP_POINTS_IN_BOX_SQL),
    ("category_catalog_summary", reports.category_catalog_summary, reports.CATEGORY_CATALOG_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORDERED, ids=[x[0] for x in ORDERED])
def test_ordered_reports(spark, sf001, odd_dir, name, job, sql):
    for folder in (sf001, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql, ordered=True)


@pytest.mark.parametrize("name,job,sql", UNORDERED, ids=[x[0] for x in UNORDERED])
def test_unordered_reports(spark, sf001, odd_dir, name, job, sql):
    for folder in (sf001, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("needle", ["SKU-A", "SKU-0", "7"])
def test_best_sellers_count_all_stored_items(spark, sf001, odd_dir, needle):
    for folder in (sf001, odd_dir):
        cur = reports.curated(spark, folder)
        sold = {r["product_id"]: r["count"] for r in cur.order_items.groupBy("product_id").count().collect()}
        products = reports.best_seller_candidates(cur, needle).collect()
        expected = sorted(((r["product_id"], r["sku"], sold.get(r["product_id"], 0)) for r in products),
                          key=lambda r: (-r[2], r[0]))[:1000]
        found = reports.catalog_best_sellers(spark, folder, needle=needle, k=1000)
        assert [tuple(r) for r in found.collect()] == expected
