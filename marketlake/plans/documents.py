"""Nested product and review documents, and the critical-reviews reports over them.

Documents are rows with struct columns: a product document embeds its seller,
a review document its customer. Building them is two joins on ``order_id``;
the reports are a filter, one aggregation and a top-k, and the named variant
looks the top products up after the top-k, so only ``k`` rows meet the
product documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.plans.curated import Curated
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.session import new_run_dir
from marketlake.sources.raw import RawTables
from marketlake.sources.store import TableStore

# Fixed values the document load writes: the name of an uncategorised product,
# the display price and default seller of every product document, the first
# name of every embedded customer, and the name shown when no product matches.
UNCATEGORISED_NAME = "Sin Categoria"
DISPLAY_PRICE = 50.0
DEFAULT_SELLER_ID = "S_001"
DEFAULT_SELLER_NAME = "Vendedor Default"
DEFAULT_SELLER_SCORE = 5.0
DEFAULT_FIRST_NAME = "N/A"
MISSING_PRODUCT_NAME = "Nombre no disponible"


def product_documents_from(products: DataFrame) -> DataFrame:
    """One document per raw product row."""
    return products.select(
        F.col("product_id").alias("product_id_pg"),
        F.coalesce(F.col("product_category_name"), F.lit(UNCATEGORISED_NAME)).alias("name"),
        F.lit(DISPLAY_PRICE).alias("display_price"),
        F.struct(
            F.lit(DEFAULT_SELLER_ID).alias("seller_id_pg"),
            F.lit(DEFAULT_SELLER_NAME).alias("name"),
            F.lit(DEFAULT_SELLER_SCORE).alias("reputation_score"),
        ).alias("seller"),
    )


def review_documents_from(raw: RawTables) -> DataFrame:
    """One document per (review, order header row, order line) sharing an order id.

    Exact repeated rows of each input count once. All three inputs are
    shuffled by ``order_id`` once and joined without re-shuffling.
    """
    distinct = lambda rows: rows.repartition("order_id").distinct()
    reviews = distinct(raw.order_reviews).select("order_id", "review_score", "review_creation_date")
    headers = distinct(raw.order_headers).select("order_id", "customer_id")
    lines = distinct(raw.order_lines).select("order_id", "product_id")
    joined = reviews.join(headers, "order_id").join(lines, "order_id")
    return joined.select(
        F.col("order_id").alias("order_id_pg"),
        F.col("product_id").alias("product_id_pg"),
        F.struct(F.col("customer_id").alias("customer_id_pg"),
                 F.lit(DEFAULT_FIRST_NAME).alias("first_name")).alias("customer"),
        F.col("review_score").alias("score"),
        F.col("review_creation_date").alias("creation_date"),
    )


def critical_reviews_from(review_docs: DataFrame, below: int = 3, k: int = 5) -> DataFrame:
    """Products with the most documents scoring below ``below``, with the mean of those scores."""
    low = review_docs.filter(F.col("score") < below)
    per_product = low.groupBy("product_id_pg").agg(
        F.avg("score").cast("double").alias("promedio_score"),
        F.count(F.lit(1)).alias("total_reviews"),
    )
    return per_product.select(F.col("product_id_pg").alias("_id"), "promedio_score", "total_reviews").orderBy(
        F.desc("total_reviews"), F.asc_nulls_last("_id")).limit(k)


def name_top_list(top: DataFrame, product_docs: DataFrame) -> DataFrame:
    """Attach each top-list product's document name, or the fallback name.

    The top list has at most ``k`` rows, so it is the broadcast side: the
    product documents are scanned once and probed against it, and the few
    matches are joined back to the list.
    """
    ids = top.select(F.col("_id").alias("product_id_pg")).filter(F.col("product_id_pg").isNotNull())
    names = product_docs.select("product_id_pg", "name").join(F.broadcast(ids), "product_id_pg")
    named = top.join(F.broadcast(names), top["_id"] == names["product_id_pg"], "left")
    return named.select(
        "_id", F.coalesce(F.col("name"), F.lit(MISSING_PRODUCT_NAME)).alias("product_name"),
        "promedio_score", "total_reviews",
    ).orderBy(F.desc("total_reviews"), F.asc_nulls_last("_id"))


def critical_reviews(spark: SparkSession, source_dir: str, below: int = 3, k: int = 5) -> DataFrame:
    """Top ``k`` products by count of low-score review documents."""
    return critical_reviews_from(review_documents_from(RawTables(spark, source_dir)), below, k)


def critical_reviews_named(spark: SparkSession, source_dir: str, below: int = 3, k: int = 5) -> DataFrame:
    """The critical-reviews top list with product names (fallback when no document matches)."""
    raw = RawTables(spark, source_dir)
    top = critical_reviews_from(review_documents_from(raw), below, k)
    return name_top_list(top, product_documents_from(raw.shop_products))


def product_documents(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the product documents and replace the ``product_docs`` collection with them."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "documents"))
    docs = product_documents_from(RawTables(spark, source_dir).shop_products)
    return store.replace("product_docs", docs)


def review_documents(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the review documents and replace the ``review_docs`` collection with them."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "documents"))
    return store.replace("review_docs", review_documents_from(RawTables(spark, source_dir)))


def review_score_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review score profile per product category over the review documents.

    Documents are aggregated per product first, so the product join and the
    category aggregation see one row per product.
    """
    raw = RawTables(spark, source_dir)
    docs = review_documents_from(raw)
    per_product = docs.groupBy("product_id_pg").agg(
        F.count(F.lit(1)).alias("_docs"),
        F.count("score").alias("_scored"),
        F.sum("score").alias("_score_sum"),
        F.count_if(F.col("score") < 3).alias("_low"),
    )
    products = Curated(raw).products.select(F.col("product_id").alias("product_id_pg"), "product_category_name")
    per_cat = per_product.join(products, "product_id_pg").groupBy("product_category_name").agg(
        F.sum("_docs").alias("documents"), F.sum("_scored").alias("scored"),
        F.sum("_score_sum").alias("_sum"), F.sum("_low").alias("_low"))
    return per_cat.select(
        "product_category_name",
        F.col("documents").cast("long"), F.col("scored").cast("long"),
        F.when(F.col("scored") > 0, F.col("_sum") / F.col("scored")).cast("double").alias("mean_score"),
        F.when(F.col("scored") > 0, F.col("_low") / F.col("scored")).cast("double").alias("low_share"),
    )


CRITICAL_REVIEWS_SQL = CURATED_TABLES_SQL + """
SELECT product_id_pg AS _id, avg(score)::DOUBLE AS promedio_score, count(*) AS total_reviews
FROM review_documents WHERE score < 3
GROUP BY product_id_pg
ORDER BY total_reviews DESC, _id ASC NULLS LAST
LIMIT 5
"""

CRITICAL_REVIEWS_NAMED_SQL = CURATED_TABLES_SQL + """
, top AS (
  SELECT product_id_pg AS _id, avg(score)::DOUBLE AS promedio_score, count(*) AS total_reviews
  FROM review_documents WHERE score < 3
  GROUP BY product_id_pg
  ORDER BY total_reviews DESC, _id ASC NULLS LAST
  LIMIT 5
)
SELECT t._id, coalesce(p.name, 'Nombre no disponible') AS product_name, t.promedio_score, t.total_reviews
FROM top t LEFT JOIN product_documents p ON p.product_id_pg = t._id
ORDER BY t.total_reviews DESC, t._id ASC NULLS LAST
"""

REVIEW_SCORE_BY_CATEGORY_SQL = CURATED_TABLES_SQL + """
SELECT p.product_category_name, count(*) AS documents, count(d.score) AS scored,
       avg(d.score)::DOUBLE AS mean_score,
       CASE WHEN count(d.score) > 0 THEN (count(*) FILTER (WHERE d.score < 3))::DOUBLE / count(d.score) END AS low_share
FROM review_documents d JOIN products p ON p.product_id = d.product_id_pg
GROUP BY 1
"""

REVIEW_DOCUMENTS_SQL = CURATED_TABLES_SQL + """
SELECT order_id_pg, product_id_pg, {'customer_id_pg': customer_id_pg, 'first_name': 'N/A'} AS customer,
       score, creation_date
FROM review_documents
"""

PRODUCT_DOCUMENTS_SQL = CURATED_TABLES_SQL + """
SELECT product_id_pg, name, 50.0::DOUBLE AS display_price,
       {'seller_id_pg': 'S_001', 'name': 'Vendedor Default', 'reputation_score': 5.0::DOUBLE} AS seller
FROM product_documents
"""


# Reviews embedded per product document page, and the parts in which one product's reviews are numbered.
REVIEWS_PER_PAGE = 100
NUMBERING_PARTS = 64


def product_review_pages_from(product_docs: DataFrame, review_docs: DataFrame,
                              page_size: int = REVIEWS_PER_PAGE, parts: int = NUMBERING_PARTS) -> DataFrame:
    """Product documents with their review documents embedded in pages of at most ``page_size``.

    One row per (product, page): every review document whose ``product_id_pg``
    equals the product's is in exactly one page (repeats kept), and a product
    without reviews has one empty page 0. Each product's reviews are dealt by a
    hash over ``parts`` parts that are shuffled and numbered apart, so no task
    holds a whole hot product; a part starts where the ones before it end.
    Reviews are read twice, so pass stored ones.
    """
    products = product_docs.select("product_id_pg", "name")
    dealt = review_docs.select(
        "product_id_pg", "order_id_pg", "score", "creation_date",
        F.pmod(F.xxhash64("order_id_pg", "score", "creation_date"), F.lit(parts)).alias("_part"))
    whole = Window.partitionBy("product_id_pg")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("product_id_pg", "_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "product_id_pg", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
        F.sum("_size").over(whole).alias("review_count"))
    within = Window.partitionBy("product_id_pg", "_part").orderBy("order_id_pg", "score", "creation_date")
    numbered = dealt.repartition("product_id_pg", "_part").withColumn("_i", F.row_number().over(within))
    pages = numbered.join(starts, ["product_id_pg", "_part"]).groupBy(
        "product_id_pg", F.floor((F.col("_start") + F.col("_i") - 1) / F.lit(page_size)).cast("int").alias("page")).agg(
        F.collect_list(F.struct("order_id_pg", "score", "creation_date")).alias("reviews"),
        F.first("review_count").alias("review_count"))
    filled = pages.join(products, "product_id_pg").select("product_id_pg", "name", "page", "reviews", "review_count")
    empty = products.join(starts, "product_id_pg", "left_anti").select(
        "product_id_pg", "name", F.lit(0).alias("page"),
        F.array().cast(pages.schema["reviews"].dataType).alias("reviews"), F.lit(0).cast("long").alias("review_count"))
    return filled.unionByName(empty)


def product_review_pages(spark: SparkSession, source_dir: str, page_size: int = REVIEWS_PER_PAGE) -> DataFrame:
    """Each product document with its review documents embedded in bounded pages (bucket pattern)."""
    products = product_documents_from(RawTables(spark, source_dir).shop_products)
    return product_review_pages_from(products, review_documents(spark, source_dir), page_size)


def refresh_product_metrics(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store units sold and mean review score in every product document; return both per product.

    Both are counted anew from all sales and reviews, so running the job again
    changes nothing. Documents already in the store keep their other fields;
    without any, they are built first.
    """
    raw = RawTables(spark, source_dir)
    store = TableStore(spark, store_dir or new_run_dir(spark, "documents"))
    docs = store.read("product_docs") if store.has_table("product_docs") else product_documents_from(raw.shop_products)
    sold = Curated(raw).order_items.groupBy(F.col("product_id").alias("product_id_pg")).agg(
        F.count(F.lit(1)).alias("_sold"))
    rated = review_documents_from(raw).groupBy("product_id_pg").agg(F.avg("score").alias("average_rating"))
    fresh = docs.drop("total_units_sold", "average_rating").join(sold, "product_id_pg", "left").join(
        rated, "product_id_pg", "left").withColumn("total_units_sold", F.coalesce("_sold", F.lit(0)).cast("long"))
    return store.replace("product_docs", fresh.drop("_sold")).select(
        "product_id_pg", "total_units_sold", "average_rating")


REFRESH_PRODUCT_METRICS_SQL = CURATED_TABLES_SQL + """
SELECT p.product_id_pg,
       (SELECT count(*) FROM order_items i WHERE i.product_id = p.product_id_pg) AS total_units_sold,
       (SELECT avg(r.score)::DOUBLE FROM review_documents r WHERE r.product_id_pg = p.product_id_pg) AS average_rating
FROM product_documents p
"""
