"""Document jobs and the flexible catalog, compared with reference SQL or brute force."""

from __future__ import annotations

import json

import pytest
from comparing import assert_same_rows, duckdb_rows

from marketlake.plans import documents


def test_review_documents_shuffle_each_table_once(spark, sf0001):
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        docs = documents.review_documents_from(documents.RawTables(spark, sf0001))
        assert docs._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)


def test_document_collections_are_written_and_replaced(spark, sf001, scratch):
    store_dir = f"{scratch}/docs"
    docs = documents.review_documents(spark, sf001, store_dir)
    assert_same_rows(docs, sf001, documents.REVIEW_DOCUMENTS_SQL)
    again = documents.review_documents(spark, sf001, store_dir)
    assert again.count() == docs.count()
    products = documents.product_documents(spark, sf001, store_dir)
    assert_same_rows(products, sf001, documents.PRODUCT_DOCUMENTS_SQL)


def test_named_report_uses_fallback_when_product_docs_capped(spark):
    # Made-up review and product documents for the test.
    reviews = spark.createDataFrame(
        [("o1", "p1", 1), ("o2", "p1", 2), ("o3", "p2", 1), ("o4", None, 1), ("o5", "p3", 5)],
        "order_id_pg string, product_id_pg string, score int")
    products = spark.createDataFrame([("p1", "cama")], "product_id string, product_category_name string")
    top = documents.critical_reviews_from(reviews, 3, 5)
    named = documents.name_top_list(top, documents.product_documents_from(products))
    rows = [tuple(r) for r in named.collect()]
    assert rows == [("p1", "cama", 1.5, 2), ("p2", "Nombre no disponible", 1.0, 1),
                    (None, "Nombre no disponible", 1.0, 1)]


def _brute_force_specs(folder):
    _, rows = duckdb_rows(folder, "SELECT catalog_id, category, specifications FROM catalog_products")
    out = []
    for cid, cat, text in rows:
        if text is None:
            continue
        seen = []

        def hook(pairs):
            seen.append([k for k, _ in pairs])
            return dict(pairs)
        try:
            obj = json.loads(text, object_pairs_hook=hook)
        except ValueError:
            continue
        if not isinstance(obj, dict) or any(len(set(keys)) != len(keys) for keys in seen):
            continue
        for key, value in obj.items():
            if value is None:
                text_value = None
            elif isinstance(value, str):
                text_value = value
            elif isinstance(value, bool):
                text_value = "true" if value else "false"
            elif isinstance(value, (int, float)):
                text_value = repr(value)
            else:
                text_value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            out.append((cid, cat, key, text_value))
    return sorted(out, key=str)


@pytest.mark.parametrize("page_size,parts", [(3, 4), (100, 64), (1, 2)])
def test_product_review_pages_are_exact_and_bounded(spark, odd_dir, page_size, parts):
    from collections import Counter

    from marketlake.sources.raw import RawTables

    raw = RawTables(spark, odd_dir)
    docs = documents.review_documents_from(raw)
    products = documents.product_documents_from(raw.shop_products)
    pages = documents.product_review_pages_from(products, docs, page_size, parts).collect()
    by_product: dict[str, list] = {}
    for row in pages:
        assert len(row["reviews"]) <= page_size
        by_product.setdefault(row["product_id_pg"], []).append(row)
    product_ids = {r["product_id_pg"] for r in products.collect()}
    assert set(by_product) == product_ids
    expected = Counter()
    for r in docs.collect():
        if r["product_id_pg"] in product_ids:
            expected[(r["product_id_pg"], r["order_id_pg"], r["score"], r["creation_date"])] += 1
    got = Counter()
    for pid, rows in by_product.items():
        numbers = sorted(r["page"] for r in rows)
        assert numbers == list(range(len(numbers)))
        total = sum(len(r["reviews"]) for r in rows)
        assert all(r["review_count"] == total for r in rows)
        for r in rows:
            for rev in r["reviews"]:
                got[(pid, rev["order_id_pg"], rev["score"], rev["creation_date"])] += 1
    assert got == expected
