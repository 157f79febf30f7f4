"""Table layouts that make frequent lookups cheap, each proven equal to the plain query.

* Range-clustered, sorted tables keep tight per-file and per-row-group min/max
  statistics, so a filter on the clustering key reads few files.
* Flag-partitioned subsets let a filter on the flag read one partition.
* A three-character gram table narrows SKU substring searches before the
  exact recheck.
* Grid cells let a box search skip far-away points by their cell numbers.
* Promoted JSON fields turn JSON filters into pushed-down column filters.
* Bucketed collections join on the bucket key without a shuffle.

Clustering includes a unique tiebreak column after the key, so one hot key's
rows are spread over several ranges instead of landing in a single file.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.plans.curated import ORDER_COLUMNS, Curated
from marketlake.plans.documents import product_documents_from, review_documents_from
from marketlake.plans.reports import DEFAULT_BOX
from marketlake.session import new_run_dir
from marketlake.sources.raw import RawTables
from marketlake.sources.store import TableStore


def _store(spark: SparkSession, store_dir: str | None, name: str) -> TableStore:
    return TableStore(spark, store_dir or new_run_dir(spark, name))


def bloom_filter_on(column: str) -> dict[str, str]:
    """Parquet writer options that store a bloom filter for ``column`` in every row group,
    sized adaptively from the distinct values actually written."""
    return {f"parquet.bloom.filter.enabled#{column}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def orders_clustered_by_customer(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the curated orders range-clustered and sorted by customer; return the stored rows."""
    orders = Curated(RawTables(spark, source_dir)).orders
    store = _store(spark, store_dir, "layout")
    return store.replace("orders_by_customer", orders, range_by=["customer_id", "order_id"],
                         sort_within=["customer_id", "order_id"],
                         options=bloom_filter_on("customer_id")).select(*ORDER_COLUMNS)


def reviews_clustered_by_product(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the review documents clustered by product, highest score first within a product."""
    docs = review_documents_from(RawTables(spark, source_dir))
    order = [F.asc("product_id_pg"), F.desc("score"), F.asc("order_id_pg")]
    store = _store(spark, store_dir, "layout")
    return store.replace("reviews_by_product", docs, range_by=order, sort_within=order,
                         options=bloom_filter_on("product_id_pg"))


def active_products_subset(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store products partitioned by ``is_active`` and read back only the active partition."""
    products = Curated(RawTables(spark, source_dir)).products
    store = _store(spark, store_dir, "layout")
    stored = store.replace("products_by_active", products, ["is_active"])
    return stored.filter(F.col("is_active")).select(*products.columns)


def low_score_reviews_subset(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                             below: int = 3) -> DataFrame:
    """Store review documents partitioned by a score-below flag; return the low-score partition."""
    docs = review_documents_from(RawTables(spark, source_dir))
    flagged = docs.withColumn("score_below", F.coalesce(F.col("score") < below, F.lit(False)))
    store = _store(spark, store_dir, "layout")
    stored = store.replace("reviews_by_score_flag", flagged, ["score_below"])
    return stored.filter(F.col("score_below")).select(*docs.columns)


def sku_grams(products: DataFrame, n: int = 3) -> DataFrame:
    """Distinct ``(gram, product_id)`` for every n-character substring of each active product's SKU."""
    active = products.filter(F.col("is_active") & (F.length("sku") >= n)).select("product_id", "sku")
    starts = F.sequence(F.lit(1), F.length("sku") - (n - 1))
    grams = active.select(
        F.explode(F.transform(starts, lambda p: F.substring(F.col("sku"), p, F.lit(n)))).alias("gram"), "product_id")
    return grams.distinct()


def sku_trigram_index(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build and store the SKU gram table of active products, clustered by gram."""
    store = _store(spark, store_dir, "layout")
    _store_sku_grams(store, Curated(RawTables(spark, source_dir)).products)
    return store.read("sku_grams")


def _store_sku_grams(store: TableStore, products: DataFrame) -> None:
    """Store the gram table, and how many products have each gram."""
    order = ["gram", "product_id"]
    grams = store.replace("sku_grams", sku_grams(products), range_by=order, sort_within=order)
    store.replace("sku_gram_counts", grams.groupBy("gram").agg(F.count(F.lit(1)).alias("products")))


def search_sku(products: DataFrame, grams: DataFrame, counts: DataFrame, needle: str, n: int = 3) -> DataFrame:
    """Active products whose SKU contains ``needle`` (case-sensitive).

    Needles of at least ``n`` characters are looked up by the gram that fewest
    products have, a pushed-down filter on the gram table, and then checked
    exactly. Shorter needles use the plain filter.
    """
    active = products.filter("is_active").select("product_id", "sku").filter(F.col("sku").contains(needle))
    if len(needle) < n:
        return active
    wanted = {needle[i:i + n]: 0 for i in range(len(needle) - n + 1)}
    # At most one row per gram of the needle.
    wanted |= {r["gram"]: r["products"] for r in counts.filter(F.col("gram").isin(list(wanted))).collect()}
    rarest = min(wanted, key=lambda gram: (wanted[gram], gram))
    return active.join(grams.filter(F.col("gram") == rarest), "product_id", "left_semi")


def sku_substring_search(spark: SparkSession, source_dir: str, needle: str = "SKU-A",
                         store_dir: str | None = None) -> DataFrame:
    """SKU substring search through the stored gram table, with an exact recheck.

    A store without the gram table gets it first, for later searches too.
    """
    products = Curated(RawTables(spark, source_dir)).products
    store = _store(spark, store_dir, "layout")
    if not store.has_table("sku_gram_counts"):
        _store_sku_grams(store, products)
    return search_sku(products, store.read("sku_grams"), store.read("sku_gram_counts"), needle)


def grid_cells(geo: DataFrame, cell: float = 0.5) -> DataFrame:
    return geo.select(
        "geolocation_zip_code_prefix", "geolocation_lng", "geolocation_lat",
        F.floor(F.col("geolocation_lng") / F.lit(cell)).cast("long").alias("cell_x"),
        F.floor(F.col("geolocation_lat") / F.lit(cell)).cast("long").alias("cell_y"),
    )


def geo_grid_index(spark: SparkSession, source_dir: str, cell: float = 0.5, store_dir: str | None = None) -> DataFrame:
    """Store the zip points with grid cell numbers, sorted by cell."""
    cells = grid_cells(Curated(RawTables(spark, source_dir)).geolocation, cell)
    store = _store(spark, store_dir, "layout")
    order = ["cell_x", "cell_y", "geolocation_zip_code_prefix"]
    return store.replace("geo_grid", cells, range_by=order, sort_within=order)


def points_in_box_on_grid(grid: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX,
                          cell: float = 0.5) -> DataFrame:
    """Box search on the grid table: a cell-range filter (pushed to the scan), then the exact test."""
    xmin, ymin, xmax, ymax = box
    near = grid.filter(
        F.col("cell_x").between(math.floor(xmin / cell), math.floor(xmax / cell))
        & F.col("cell_y").between(math.floor(ymin / cell), math.floor(ymax / cell)))
    exact = near.filter(C.strictly_inside_box("geolocation_lng", "geolocation_lat", xmin, ymin, xmax, ymax))
    return exact.select("geolocation_zip_code_prefix", "geolocation_lng", "geolocation_lat")


def promote_gateway_fields(payments: DataFrame) -> DataFrame:
    """Payments with the gateway JSON fields as typed columns beside the JSON text."""
    g = F.col("gateway_response")
    return payments.withColumns({
        "gateway_status": F.get_json_object(g, "$.status"),
        "gateway_processor": F.get_json_object(g, "$.processor"),
        "installments_selected": F.get_json_object(g, "$.meta.installments_selected").try_cast("int"),
        "fallback_payment": F.get_json_object(g, "$.meta.fallback_payment"),
    })


PROMOTED_COLUMNS = ["order_id", "payment_sequential", "payment_value", "gateway_status", "gateway_processor",
                    "installments_selected", "fallback_payment"]


def payments_gateway_promoted(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store payments with promoted gateway columns; return the promoted columns."""
    payments = Curated(RawTables(spark, source_dir)).payments
    store = _store(spark, store_dir, "layout")
    stored = store.replace("payments_promoted", promote_gateway_fields(payments))
    return stored.select(*PROMOTED_COLUMNS)


def top_payments_promoted(promoted: DataFrame, above: float = 300, status: str = "approved",
                          method: str = "credit_card", k: int = 30) -> DataFrame:
    """The top-payments report over promoted columns: every filter is a plain column filter."""
    rows = promoted.filter((F.col("payment_value") > F.lit(above)) & (F.col("gateway_status") == status)
                           & (F.col("fallback_payment") == method))
    return rows.orderBy(F.desc("payment_value"), F.asc("order_id"), F.asc("payment_sequential")).limit(k).select(
        "order_id", "payment_value", F.col("gateway_processor").alias("pasarela_utilizada"),
        F.col("installments_selected").cast("string").alias("cuotas_solicitadas"))


def reviews_bucketed_by_product(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                                buckets: int = 64) -> DataFrame:
    """Store product and review documents bucketed by product id, then join them without a shuffle.

    Both collections use the same bucket count, so the sort-merge join reads
    matching buckets side by side. Rows are dealt by bucket before they are
    written, which gives one file per bucket; choose ``buckets`` so that a file
    fits a task. A bucket cannot be split: all reviews of one product share a
    task, so read a very hot product from the clustered layout instead.
    """
    raw = RawTables(spark, source_dir)
    root = store_dir or new_run_dir(spark, "buckets")
    tag = uuid.uuid4().hex[:10]
    names = {}
    for name, df in (("product_docs", product_documents_from(raw.shop_products)),
                     ("review_docs", review_documents_from(raw))):
        table = f"{name}_bucketed_{tag}"
        (df.repartition(buckets, "product_id_pg").write.bucketBy(buckets, "product_id_pg").sortBy("product_id_pg")
         .option("path", f"{root}/{table}").saveAsTable(table))
        names[name] = table
    products = spark.table(names["product_docs"]).select("product_id_pg", F.col("name").alias("product_name"))
    reviews = spark.table(names["review_docs"]).select("order_id_pg", "product_id_pg", "score")
    return reviews.join(products, "product_id_pg", "left").select("order_id_pg", "product_id_pg", "score",
                                                                  "product_name")
