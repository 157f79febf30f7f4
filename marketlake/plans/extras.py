"""Fact table, enrichment and hygiene jobs, and the document-store load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators.rows import union_all
from marketlake.plans.checks import (
    PRODUCT_DOC_REQUIRED, PRODUCT_DOC_TYPES, REVIEW_DOC_REQUIRED, REVIEW_DOC_TYPES, ROW_KEYS, validate_documents,
)
from marketlake.plans.curated import Curated
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.plans.documents import (
    critical_reviews_from, name_top_list, product_documents_from, review_documents_from,
)
from marketlake.session import new_run_dir, stored
from marketlake.sources.raw import RawTables
from marketlake.sources.store import TableStore

FACT_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "purchase_timestamp", "order_status",
                "price", "freight_value", "customer_state", "seller_state", "product_category_name_english",
                "is_late"]


def order_item_facts_from(cur: Curated) -> DataFrame:
    """Every stored order item with status, states, English category and late flag.

    The fact table keeps ``order_period`` so it can be stored partitioned by it.
    """
    lines = cur.order_items.join(cur.orders, ["order_id", "purchase_timestamp"])
    enriched = (
        lines.join(cur.customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(cur.sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(cur.products.select("product_id", "product_category_name"), "product_id", "left")
        .join(cur.categories, "product_category_name", "left")
    )
    return enriched.select(
        *FACT_COLUMNS[:-1],
        C.is_late("delivered_customer_date", "estimated_delivery_date").alias("is_late"),
        "order_period",
    )


def order_item_facts(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the wide order-item fact table partitioned by purchase period; return its rows."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "facts"))
    facts = order_item_facts_from(Curated(RawTables(spark, source_dir)))
    return store.replace("order_item_facts", facts, ["order_period"]).select(*FACT_COLUMNS)


def customer_geo_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer with its zip point, flagging zip prefixes without geodata."""
    cur = Curated(RawTables(spark, source_dir))
    geo = cur.geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        "geolocation_lat", "geolocation_lng", F.lit(True).alias("_has"))
    joined = cur.customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix").join(
        geo, "customer_zip_code_prefix", "left")
    return joined.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "geolocation_lat",
                         "geolocation_lng", F.coalesce("_has", F.lit(False)).alias("has_geo"))


DUPLICATE_TABLES = ("order_headers", "order_lines", "order_payments", "order_reviews")


def duplicate_export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the raw exports repeat verbatim, with their number of copies.

    Grouping by every column treats nulls as equal; partial aggregation
    collapses a row with many copies before the shuffle.
    """
    raw = RawTables(spark, source_dir)
    parts = []
    for table in DUPLICATE_TABLES:
        df = raw.table(table)
        repeats = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
        parts.append(repeats.select(F.lit(table).alias("table_name"), C.key_text(*ROW_KEYS[table]).alias("row_key"),
                                    "copies"))
    return union_all(parts)


def parse_review_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review creation and answer texts parsed as UTC timestamps; bad non-empty text is flagged."""
    reviews = RawTables(spark, source_dir).order_reviews
    created = C.parse_text_timestamp("review_creation_date")
    text = F.col("review_creation_date")
    return reviews.select(
        "review_id", "order_id",
        created.alias("creation_ts"),
        C.parse_text_timestamp("review_answer_timestamp").alias("answer_ts"),
        (text.isNotNull() & (F.trim(text) != F.lit("")) & created.isNull()).alias("creation_bad"),
    )


def build_document_store(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild both document collections, validate, write, then store the critical-reviews report.

    Failing documents go to ``rejected_documents`` with their broken rules;
    both collections and the rejects are committed together, replacing the
    earlier contents, so a rerun never doubles them.
    """
    raw = RawTables(spark, source_dir)
    store = TableStore(spark, store_dir or new_run_dir(spark, "documents"))
    products = stored(validate_documents(product_documents_from(raw.shop_products), PRODUCT_DOC_REQUIRED,
                                         PRODUCT_DOC_TYPES), "judged-products")
    reviews = stored(validate_documents(review_documents_from(raw), REVIEW_DOC_REQUIRED,
                                        REVIEW_DOC_TYPES), "judged-reviews")
    rejected = [
        df.filter(F.size("_failed") > 0).select(
            F.lit(name).alias("collection"), F.col("_failed").alias("rules"),
            F.to_json(F.struct(*[c for c in df.columns if c != "_failed"]),
                      {"ignoreNullFields": "false"}).alias("document"))
        for name, df in (("product_docs", products), ("review_docs", reviews))
    ]
    writes = {
        "product_docs": store.write_batch("product_docs", products.filter(F.size("_failed") == 0).drop("_failed")),
        "review_docs": store.write_batch("review_docs", reviews.filter(F.size("_failed") == 0).drop("_failed")),
        "rejected_documents": store.write_batch("rejected_documents", rejected[0].unionByName(rejected[1]),
                                                ["collection"]),
    }
    store.commit(writes, "replace")
    report = name_top_list(critical_reviews_from(store.read("review_docs")), store.read("product_docs"))
    store.replace("critical_reviews_report", report)
    written = [store.read(name).agg(F.count(F.lit(1)).alias("documents_written")).select(
        F.lit(name).alias("collection"), "documents_written") for name in ("product_docs", "review_docs")]
    rej = store.read("rejected_documents").groupBy("collection").agg(F.count(F.lit(1)).alias("documents_rejected"))
    return written[0].unionByName(written[1]).join(rej, "collection", "left").select(
        "collection", "documents_written", F.coalesce("documents_rejected", F.lit(0)).cast("long").alias(
            "documents_rejected"))


ORDER_ITEM_FACTS_SQL = CURATED_TABLES_SQL + """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.purchase_timestamp, o.order_status,
       i.price, i.freight_value, c.customer_state, s.seller_state, cat.product_category_name_english,
       coalesce(o.delivered_customer_date > o.estimated_delivery_date, FALSE) AS is_late
FROM order_items i
JOIN orders o ON o.order_id = i.order_id AND o.purchase_timestamp = i.purchase_timestamp
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN categories cat ON cat.product_category_name = p.product_category_name
"""

CUSTOMER_GEO_ENRICHMENT_SQL = CURATED_TABLES_SQL + """
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, g.geolocation_lat, g.geolocation_lng,
       g.geolocation_zip_code_prefix IS NOT NULL AS has_geo
FROM customers c LEFT JOIN geolocation g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix
"""

DUPLICATE_EXPORT_ROWS_SQL = """
SELECT 'order_headers' AS table_name, order_id AS row_key, count(*) AS copies FROM order_headers
GROUP BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
HAVING count(*) >= 2
UNION ALL SELECT 'order_lines', order_id || '|' || order_item_id, count(*) FROM order_lines
GROUP BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value HAVING count(*) >= 2
UNION ALL SELECT 'order_payments', order_id || '|' || payment_sequential, count(*) FROM order_payments
GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value HAVING count(*) >= 2
UNION ALL SELECT 'order_reviews', review_id || '|' || order_id, count(*) FROM order_reviews
GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
         review_answer_timestamp HAVING count(*) >= 2
"""

PARSE_REVIEW_DATES_SQL = """
SELECT review_id, order_id,
       CASE WHEN trim(review_creation_date) <> '' THEN try_strptime(trim(review_creation_date), '%Y-%m-%d %H:%M:%S') END
         AS creation_ts,
       CASE WHEN trim(review_answer_timestamp) <> '' THEN try_strptime(trim(review_answer_timestamp), '%Y-%m-%d %H:%M:%S')
         END AS answer_ts,
       coalesce(review_creation_date IS NOT NULL AND trim(review_creation_date) <> ''
                AND try_strptime(trim(review_creation_date), '%Y-%m-%d %H:%M:%S') IS NULL, FALSE) AS creation_bad
FROM order_reviews
"""
