"""Catalog, order-tracking, geographic, delivery-quality and payment reports.

Each public function takes ``(spark, source_dir, ...)`` and returns a lazy
DataFrame over the curated tables of that raw export folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.plans.curated import Curated
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.session import stored
from marketlake.sources.raw import RawTables

# Map rectangle of the city report and the box search: longitude then latitude.
DEFAULT_BOX = (-47.5, -24.0, -46.0, -23.0)


def curated(spark: SparkSession, source_dir) -> Curated:
    """Curated tables of a raw export folder; curated tables given directly (for example a
    ``StoredCurated`` over a loaded warehouse) are used as they are."""
    if isinstance(source_dir, str):
        return Curated(RawTables(spark, source_dir))
    return source_dir


def product_quality_from(cur: Curated, more_than: int = 5, k: int = 20) -> DataFrame:
    """Products with more than ``more_than`` items sold, ranked by late items.

    Items are joined to their order on the composite key and aggregated per
    product before the product join, so the join sees one row per product and
    a hot product is reduced by partial aggregation.
    """
    lines = cur.items_with_orders().select(
        "product_id",
        C.is_late("delivered_customer_date", "estimated_delivery_date").alias("late"),
        C.smoothed_ratio("freight_value", "price").alias("ratio"),
    )
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items_vendidos"),
        F.count_if("late").alias("entregas_con_retraso"),
        F.avg("ratio").alias("ratio_costo_envio"),
    ).filter(F.col("items_vendidos") > more_than)
    joined = per_product.join(cur.products.select("product_id", "sku"), "product_id")
    return joined.select(
        "product_id", "sku", "items_vendidos", "entregas_con_retraso",
        F.col("ratio_costo_envio").cast("double").alias("ratio_costo_envio"),
    ).orderBy(F.desc("entregas_con_retraso"), F.asc("product_id")).limit(k)


def product_quality(spark: SparkSession, source_dir: str, more_than: int = 5, k: int = 20) -> DataFrame:
    """Delivery-quality dashboard: late items and mean freight-to-price ratio per product."""
    return product_quality_from(curated(spark, source_dir), more_than, k)


def catalog_by_category(spark: SparkSession, source_dir: str, category: str = "cozinha_basico",
                        n: int = 20) -> DataFrame:
    """Catalog page: the first ``n`` products (by id) of one category, with English name."""
    cur = curated(spark, source_dir)
    products = cur.products.filter(F.col("product_category_name") == F.lit(category))
    joined = products.join(cur.categories, "product_category_name")
    return joined.select(
        "product_id", F.col("weight_g").alias("product_weight_g"), "product_category_name_english",
    ).orderBy("product_id").limit(n)


def best_seller_candidates(cur: Curated, needle: str = "SKU-A", min_cm3: int = 1000) -> DataFrame:
    """Active products whose SKU contains ``needle`` and whose volume exceeds ``min_cm3``."""
    return cur.products.filter(
        F.col("is_active") & F.col("sku").contains(needle) & (C.packed_volume("dimensions_cm") > min_cm3)
    ).select("product_id", "sku")


def catalog_best_sellers_from(cur: Curated, needle: str = "SKU-A", min_cm3: int = 1000, k: int = 50) -> DataFrame:
    """Best-seller candidates ranked by items sold (unsold ones count 0).

    From raw exports, the load rules run only on the orders that contain a
    candidate: the same rows, with far less data shuffled.
    """
    candidates = best_seller_candidates(cur, needle, min_cm3)
    if isinstance(cur, Curated):
        orders = cur.raw.order_lines.join(candidates.select("product_id"), "product_id", "left_semi")
        cur = cur.scoped_to_orders(orders.select("order_id"))
    sold = cur.order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("items_vendidos"))
    ranked = candidates.join(sold, "product_id", "left").select(
        "product_id", "sku", F.coalesce("items_vendidos", F.lit(0)).cast("long").alias("items_vendidos"))
    return ranked.orderBy(F.desc("items_vendidos"), F.asc("product_id")).limit(k)


def catalog_best_sellers(spark: SparkSession, source_dir: str, needle: str = "SKU-A",
                         min_cm3: int = 1000, k: int = 50) -> DataFrame:
    """Best-selling active products matching a SKU text and a volume threshold."""
    return catalog_best_sellers_from(curated(spark, source_dir), needle, min_cm3, k)


def most_frequent_shopper(customers: DataFrame) -> DataFrame:
    """One row: the customer_unique_id with the most customer rows, ties to the smallest."""
    counts = customers.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc("customer_unique_id")).limit(1).select("customer_unique_id")


def order_tracking(spark: SparkSession, source_dir: str, shopper: str | None = None,
                   materialize: bool = False) -> DataFrame:
    """Order history of one shopper: one row per order, item and payment, newest first.

    Without ``shopper``, the shopper with the most customer ids in the raw
    export (or in the stored customers) is tracked. From raw exports, the
    curated rules run only on the shopper's orders: the order ids are found
    first and the order-level exports are restricted to them, like an index
    lookup, instead of curating every order.

    ``materialize``: store the shopper's ids and orders on the way (for jobs
    that write). Their real size is then known, so the orders, items and
    payments are not shuffled to meet a few rows.
    """
    cur = curated(spark, source_dir)
    keep = stored if materialize else lambda df, name: df
    from_raw = isinstance(cur, Curated)
    if shopper is not None:
        chosen = spark.range(1).select(F.lit(shopper).alias("customer_unique_id"))
    else:
        chosen = most_frequent_shopper(cur.raw.shop_customers if from_raw else cur.customers)
    customers = keep(cur.customers.join(F.broadcast(chosen), "customer_unique_id").select("customer_id"),
                     "tracked-customers")
    if from_raw:
        order_ids = cur.raw.order_headers.join(customers, "customer_id", "left_semi").select("order_id")
        scoped = cur.scoped_to_orders(order_ids)
    else:
        scoped = cur
    orders = keep(scoped.orders.join(customers, "customer_id").select("order_id", "order_status", "purchase_timestamp"),
                  "tracked-orders")
    keys = ["order_id", "purchase_timestamp"]
    items = scoped.order_items.select(*keys, "price")
    pays = scoped.payments.select(*keys, "payment_type", "payment_value")
    rows = orders.join(items, keys).join(pays, keys)
    return rows.select("order_id", "order_status", "purchase_timestamp", "price",
                       "payment_type", "payment_value").orderBy(F.desc("purchase_timestamp"))


def orders_by_city(spark: SparkSession, source_dir: str, box: tuple[float, float, float, float] = DEFAULT_BOX,
                   status: str = "delivered", k: int = 20) -> DataFrame:
    """Cities with the most orders of ``status`` among customers whose zip point is in the box.

    The box filter runs first on the one-point-per-prefix table, so only the
    prefixes inside it meet the customers and then the orders.
    """
    cur = curated(spark, source_dir)
    xmin, ymin, xmax, ymax = box
    inside = cur.geolocation.filter(
        C.strictly_inside_box("geolocation_lng", "geolocation_lat", xmin, ymin, xmax, ymax)
    ).select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"))
    customers = cur.customers.join(inside, "customer_zip_code_prefix").select("customer_id", "customer_city")
    orders = cur.orders.filter(F.col("order_status") == F.lit(status)).select("customer_id")
    per_city = orders.join(customers, "customer_id").groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("total_ordenes"))
    return per_city.orderBy(F.desc("total_ordenes"), F.asc("customer_city")).limit(k)


def top_payments_from(payments: DataFrame, above: float = 300, status: str = "approved",
                      method: str = "credit_card", k: int = 30) -> DataFrame:
    """Largest payments above ``above`` whose gateway JSON has ``status`` and fallback ``method``."""
    g = F.col("gateway_response")
    filtered = payments.filter(
        (F.col("payment_value") > F.lit(above))
        & (F.get_json_object(g, "$.status") == F.lit(status))
        & (F.get_json_object(g, "$.meta.fallback_payment") == F.lit(method))
    )
    return filtered.orderBy(F.desc("payment_value"), F.asc("order_id"), F.asc("payment_sequential")).limit(k).select(
        "order_id", "payment_value",
        F.get_json_object(g, "$.processor").alias("pasarela_utilizada"),
        F.get_json_object(g, "$.meta.installments_selected").alias("cuotas_solicitadas"),
    )


def top_payments(spark: SparkSession, source_dir: str, above: float = 300, status: str = "approved",
                 method: str = "credit_card", k: int = 30) -> DataFrame:
    """Largest approved credit-card payments, with processor and installments from the gateway JSON."""
    return top_payments_from(curated(spark, source_dir).payments, above, status, method, k)


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active catalog products that no stored order item references."""
    cur = curated(spark, source_dir)
    sold = cur.order_items.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.lit(1).alias("_s"))
    return cur.products.filter("is_active").join(sold.select("product_id"), "product_id", "left_anti").select(
        "product_id", "sku", "product_category_name")


def zip_points_in_box_from(geo: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    xmin, ymin, xmax, ymax = box
    return geo.filter(
        C.strictly_inside_box("geolocation_lng", "geolocation_lat", xmin, ymin, xmax, ymax)
    ).select("geolocation_zip_code_prefix", "geolocation_lng", "geolocation_lat", "geolocation_city")


def zip_points_in_box(spark: SparkSession, source_dir: str,
                      box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """Zip prefixes whose stored point lies strictly inside the rectangle."""
    return zip_points_in_box_from(curated(spark, source_dir).geolocation, box)


def category_catalog_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog size per category code with its English name (null when untranslated)."""
    cur = curated(spark, source_dir)
    per_cat = cur.products.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if("is_active").alias("active_products"),
        F.avg("weight_g").alias("mean_weight_g"),
    )
    return per_cat.join(cur.categories, "product_category_name", "left").select(
        "product_category_name", "product_category_name_english", "products", "active_products",
        F.col("mean_weight_g").cast("double"))


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """Products ranked by item revenue, with their share of all item revenue.

    One rollup gives the products and the total of all items together.
    """
    items = curated(spark, source_dir).order_items
    sums = items.rollup("product_id").agg(
        F.grouping("product_id").alias("_all"),
        F.count(F.lit(1)).alias("items"),
        C.sum_or_zero("price").alias("revenue"),
        C.sum_or_zero("freight_value").alias("freight"),
    ).filter((F.col("_all") == 1) | F.col("product_id").isNotNull())
    # The total comes first, so at most k + 1 rows share one window.
    top = sums.orderBy(F.desc("_all"), F.desc("revenue"), F.asc("product_id")).limit(k + 1)
    total = F.max(F.when(F.col("_all") == 1, F.col("revenue"))).over(Window.partitionBy())
    return top.withColumn("_total", total.cast("double")).filter(F.col("_all") == 0).select(
        "product_id", "items", "revenue", "freight",
        (F.col("revenue").cast("double") / F.nullif("_total", F.lit(0.0))).alias("share"),
    ).orderBy(F.desc("revenue"), F.asc("product_id"))


PRODUCT_QUALITY_SQL = CURATED_TABLES_SQL + """
SELECT i.product_id, p.sku,
       count(*) AS items_vendidos,
       count(*) FILTER (WHERE o.delivered_customer_date > o.estimated_delivery_date) AS entregas_con_retraso,
       avg(i.freight_value / (i.price + 0.01))::DOUBLE AS ratio_costo_envio
FROM order_items i
JOIN orders o ON o.order_id = i.order_id AND o.purchase_timestamp = i.purchase_timestamp
JOIN products p ON p.product_id = i.product_id
GROUP BY i.product_id, p.sku
HAVING count(*) > 5
ORDER BY entregas_con_retraso DESC, i.product_id
LIMIT 20
"""

CATALOG_BY_CATEGORY_SQL = CURATED_TABLES_SQL + """
SELECT p.product_id, p.weight_g AS product_weight_g, c.product_category_name_english
FROM products p JOIN categories c ON c.product_category_name = p.product_category_name
WHERE p.product_category_name = 'cozinha_basico'
ORDER BY p.product_id
LIMIT 20
"""

CATALOG_BEST_SELLERS_SQL = CURATED_TABLES_SQL + """
SELECT p.product_id, p.sku, count(i.product_id) AS items_vendidos
FROM products p LEFT JOIN order_items i ON i.product_id = p.product_id
WHERE p.is_active AND contains(p.sku, 'SKU-A')
  AND p.dimensions_cm[1]::BIGINT * p.dimensions_cm[2]::BIGINT * p.dimensions_cm[3]::BIGINT > 1000
GROUP BY p.product_id, p.sku
ORDER BY items_vendidos DESC, p.product_id
LIMIT 50
"""

ORDER_TRACKING_SQL = CURATED_TABLES_SQL + """
SELECT o.order_id, o.order_status, o.purchase_timestamp, i.price, pay.payment_type, pay.payment_value
FROM customers c
JOIN orders o ON o.customer_id = c.customer_id
JOIN order_items i ON i.order_id = o.order_id AND i.purchase_timestamp = o.purchase_timestamp
JOIN payments pay ON pay.order_id = o.order_id AND pay.purchase_timestamp = o.purchase_timestamp
WHERE c.customer_unique_id = (
  SELECT customer_unique_id FROM shop_customers GROUP BY customer_unique_id
  ORDER BY count(*) DESC, customer_unique_id LIMIT 1)
ORDER BY o.purchase_timestamp DESC
"""

ORDERS_BY_CITY_SQL = CURATED_TABLES_SQL + """
SELECT c.customer_city, count(*) AS total_ordenes
FROM orders o
JOIN customers c ON c.customer_id = o.customer_id
JOIN geolocation g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix
WHERE o.order_status = 'delivered'
  AND g.geolocation_lng > -47.5 AND g.geolocation_lng < -46.0
  AND g.geolocation_lat > -24.0 AND g.geolocation_lat < -23.0
GROUP BY c.customer_city
ORDER BY total_ordenes DESC, c.customer_city
LIMIT 20
"""

TOP_PAYMENTS_SQL = CURATED_TABLES_SQL + """
SELECT order_id, payment_value,
       json_extract_string(gateway_response, '$.processor') AS pasarela_utilizada,
       json_extract_string(gateway_response, '$.meta.installments_selected') AS cuotas_solicitadas
FROM payments
WHERE payment_value > 300
  AND json_extract_string(gateway_response, '$.status') = 'approved'
  AND json_extract_string(gateway_response, '$.meta.fallback_payment') = 'credit_card'
ORDER BY payment_value DESC, order_id, payment_sequential
LIMIT 30
"""

UNSOLD_PRODUCTS_SQL = CURATED_TABLES_SQL + """
SELECT product_id, sku, product_category_name FROM products
WHERE is_active AND product_id NOT IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
"""

ZIP_POINTS_IN_BOX_SQL = CURATED_TABLES_SQL + """
SELECT geolocation_zip_code_prefix, geolocation_lng, geolocation_lat, geolocation_city
FROM geolocation
WHERE geolocation_lng > -47.5 AND geolocation_lng < -46.0 AND geolocation_lat > -24.0 AND geolocation_lat < -23.0
"""

CATEGORY_CATALOG_SUMMARY_SQL = CURATED_TABLES_SQL + """
SELECT p.product_category_name, c.product_category_name_english,
       count(*) AS products, count(*) FILTER (WHERE p.is_active) AS active_products,
       avg(p.weight_g)::DOUBLE AS mean_weight_g
FROM products p LEFT JOIN categories c ON c.product_category_name = p.product_category_name
GROUP BY p.product_category_name, c.product_category_name_english
"""

TOP_PRODUCTS_BY_REVENUE_SQL = CURATED_TABLES_SQL + """
SELECT product_id, count(*) AS items,
       coalesce(sum(price), 0)::DECIMAL(20,2) AS revenue,
       coalesce(sum(freight_value), 0)::DECIMAL(20,2) AS freight,
       coalesce(sum(price), 0)::DOUBLE / (SELECT sum(price) FROM order_items)::DOUBLE AS share
FROM order_items WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY revenue DESC, product_id
LIMIT 100
"""
