"""Layout jobs: stored layouts return the plain query's rows, and their plans read less."""

from __future__ import annotations

from comparing import assert_same_rows, spark_rows

from marketlake.plans import extras, layout, reports
from marketlake.plans.curated import Curated
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.plans.documents import REVIEW_DOCUMENTS_SQL, critical_reviews_from, review_documents_from
from marketlake.sources.raw import RawTables
from marketlake.sources.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _same(a, b):
    assert sorted(map(str, spark_rows(a))) == sorted(map(str, spark_rows(b)))


def test_orders_clustered_by_customer(spark, odd_dir, scratch):
    stored = layout.orders_clustered_by_customer(spark, odd_dir, f"{scratch}/l")
    assert_same_rows(stored, odd_dir, CURATED_TABLES_SQL + "SELECT * FROM orders")
    some = [r["customer_id"] for r in stored.select("customer_id").where("customer_id IS NOT NULL").limit(3).collect()]
    plain = Curated(RawTables(spark, odd_dir)).orders
    for cid in some:
        _same(stored.filter(stored.customer_id == cid), plain.filter(plain.customer_id == cid))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id" in _plan(
        stored.filter(stored.customer_id == some[0]))


def test_reviews_clustered_and_low_score_subset(spark, odd_dir, scratch):
    stored = layout.reviews_clustered_by_product(spark, odd_dir, f"{scratch}/l")
    assert_same_rows(stored, odd_dir, REVIEW_DOCUMENTS_SQL)
    low = layout.low_score_reviews_subset(spark, odd_dir, f"{scratch}/l")
    assert_same_rows(low, odd_dir, REVIEW_DOCUMENTS_SQL.replace("FROM review_documents",
                                                                "FROM review_documents WHERE score < 3"))
    _same(critical_reviews_from(low), critical_reviews_from(review_documents_from(RawTables(spark, odd_dir))))


def test_active_products_subset_prunes(spark, odd_dir, scratch):
    subset = layout.active_products_subset(spark, odd_dir, f"{scratch}/l")
    assert "PartitionFilters" in _plan(subset) and "is_active" in _plan(subset)
    plain = Curated(RawTables(spark, odd_dir)).products.filter("is_active")
    _same(subset.drop("created_at"), plain.drop("created_at"))


def test_sku_gram_search_equals_plain_filter(spark, odd_dir, scratch):
    grams = layout.sku_trigram_index(spark, odd_dir, f"{scratch}/l")
    products = Curated(RawTables(spark, odd_dir)).products
    counts = TableStore(spark, f"{scratch}/l").read("sku_gram_counts")
    for needle in ("SKU-A", "SKU-", "A1", "K", "SKU-AB", "-0", "ZZZZ"):
        found = layout.search_sku(products, grams, counts, needle)
        plain = products.filter(products.is_active & products.sku.contains(needle)).select("product_id", "sku")
        _same(found, plain)
    # Every SKU has the gram 'SKU', so the search looks up the one that few have.
    assert "EqualTo(gram,U-A)" in _plan(layout.search_sku(products, grams, counts, "SKU-A"))
    rows = grams.collect()
    assert len(rows) == len({(r["gram"], r["product_id"]) for r in rows})
    assert all(len(r["gram"]) == 3 for r in rows)
    found = layout.sku_substring_search(spark, odd_dir, "SKU-A", f"{scratch}/l")
    assert_same_rows(found, odd_dir, CURATED_TABLES_SQL +
                     "SELECT product_id, sku FROM products WHERE is_active AND contains(sku, 'SKU-A')")


def test_geo_grid_box_search_equals_plain(spark, odd_dir, scratch):
    grid = layout.geo_grid_index(spark, odd_dir, store_dir=f"{scratch}/l")
    on_grid = layout.points_in_box_on_grid(grid)
    plain = reports.zip_points_in_box(spark, odd_dir).drop("geolocation_city")
    _same(on_grid, plain)
    assert "cell_x" in _plan(on_grid)


def test_promoted_gateway_fields_give_same_top_payments(spark, odd_dir, scratch):
    promoted = layout.payments_gateway_promoted(spark, odd_dir, f"{scratch}/l")
    assert_same_rows(layout.top_payments_promoted(promoted), odd_dir, reports.TOP_PAYMENTS_SQL, ordered=True)
    assert "GreaterThan(payment_value" in _plan(layout.top_payments_promoted(promoted))


def test_bucketed_join_has_no_exchange(spark, odd_dir, scratch):
    joined = layout.reviews_bucketed_by_product(spark, odd_dir, f"{scratch}/b", buckets=4)
    assert_same_rows(joined, odd_dir, CURATED_TABLES_SQL + """
        SELECT d.order_id_pg, d.product_id_pg, d.score, p.name AS product_name
        FROM review_documents d LEFT JOIN product_documents p ON p.product_id_pg = d.product_id_pg""")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(joined)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_extras_match_sql(spark, odd_dir, scratch):
    assert_same_rows(extras.order_item_facts(spark, odd_dir, f"{scratch}/f"), odd_dir, extras.ORDER_ITEM_FACTS_SQL)
    assert_same_rows(extras.customer_geo_enrichment(spark, odd_dir), odd_dir, extras.CUSTOMER_GEO_ENRICHMENT_SQL)
    assert_same_rows(extras.duplicate_export_rows(spark, odd_dir), odd_dir, extras.DUPLICATE_EXPORT_ROWS_SQL)
    assert_same_rows(extras.parse_review_dates(spark, odd_dir), odd_dir, extras.PARSE_REVIEW_DATES_SQL)


def test_parse_review_dates_edge_cases(spark):
    from pyspark.sql import functions as F

    from marketlake.functions.columns import parse_text_timestamp

    # Made-up review date texts: valid, padded, blank, day-first, impossible day, wrong form.
    texts = ["2018-02-28 10:00:00", "  2018-03-01 00:00:01 ", "", "01/02/2018", "2018-02-30 10:00:00",
             "2018-2-03 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_text_timestamp("t"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2018-02-28 10:00:00", "2018-03-01 00:00:01", None, None, None, None, None]


def test_build_document_store_rerun(spark, odd_dir, scratch):
    root = f"{scratch}/docs"
    first = {r["collection"]: (r["documents_written"], r["documents_rejected"])
             for r in extras.build_document_store(spark, odd_dir, root).collect()}
    again = {r["collection"]: (r["documents_written"], r["documents_rejected"])
             for r in extras.build_document_store(spark, odd_dir, root).collect()}
    assert first == again
    raw = RawTables(spark, odd_dir)
    assert sum(first["review_docs"]) == review_documents_from(raw).count()
    assert sum(first["product_docs"]) == raw.shop_products.count()
    store = TableStore(spark, root)
    assert store.read("review_docs").count() == first["review_docs"][0]
    assert store.read("critical_reviews_report").count() == 5


def test_grid_search_equals_plain_for_many_boxes(spark, odd_dir, scratch):
    grid = layout.geo_grid_index(spark, odd_dir, store_dir=f"{scratch}/g")
    geo = Curated(RawTables(spark, odd_dir)).geolocation
    boxes = [(-47.5, -24.0, -46.0, -23.0), (-48.0, -25.0, -47.5, -24.5), (-46.7, -23.8, -46.6, -23.7),
             (-180.0, -90.0, 180.0, 90.0), (10.0, 10.0, 11.0, 11.0), (-47.25, -23.75, -47.0, -23.5)]
    for box in boxes:
        on_grid = layout.points_in_box_on_grid(grid, box)
        plain = reports.zip_points_in_box_from(geo, box).drop("geolocation_city")
        _same(on_grid, plain)
