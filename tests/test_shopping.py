"""Baskets, shopper scores, monthly ranks, city names and document links, against reference SQL and small cases."""

from __future__ import annotations

import pytest
from comparing import assert_same_rows

from marketlake.plans import documents, shopping

CASES = [
    (shopping.products_bought_together, shopping.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (shopping.shopper_rfm_scores, shopping.SHOPPER_RFM_SCORES_SQL),
    (shopping.best_sellers_by_month, shopping.BEST_SELLERS_BY_MONTH_SQL),
    (shopping.cross_store_links, shopping.CROSS_STORE_LINKS_SQL),
    (documents.refresh_product_metrics, documents.REFRESH_PRODUCT_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_sql(spark, sf0001, odd_dir, job, sql):
    for folder in (sf0001, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_city_spellings_share_the_most_used_name(spark):
    # Made-up spellings: accents, capitals, white space, a hyphen, a tie and nulls.
    rows = ["São Paulo"] * 2 + ["sao paulo"] * 3 + [" SAO  PAULO"] + ["sao-paulo", "Itu", "itu", None, None, "", "  "]
    cities = spark.createDataFrame([(r,) for r in rows], "city string")
    got = {r["city_text"]: (r["city_name"], r["uses"]) for r in shopping.city_spellings_from(cities).collect()}
    assert got == {"São Paulo": ("sao paulo", 2), "sao paulo": ("sao paulo", 3), " SAO  PAULO": ("sao paulo", 1),
                   "sao-paulo": ("sao-paulo", 1), "Itu": ("Itu", 1), "itu": ("Itu", 1), None: (None, 2),
                   "": ("", 1), "  ": ("", 1)}


def test_city_spellings_cover_all_rows(spark, odd_dir):
    rows = shopping.city_spellings(spark, odd_dir).collect()
    names = {r["city_text"]: r["city_name"] for r in rows}
    assert len(names) == len(rows) > 0
    assert all(names[name] == name for name in names.values())


def test_refreshed_metrics_stay_in_the_documents(spark, odd_dir, scratch):
    from marketlake.sources.store import TableStore

    documents.product_documents(spark, odd_dir, scratch)
    first = sorted(map(tuple, documents.refresh_product_metrics(spark, odd_dir, scratch).collect()))
    assert sorted(map(tuple, documents.refresh_product_metrics(spark, odd_dir, scratch).collect())) == first
    assert TableStore(spark, scratch).read("product_docs").columns == [
        "product_id_pg", "name", "display_price", "seller", "average_rating", "total_units_sold"]
