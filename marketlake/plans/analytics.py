"""Sales, delivery, payment, shopper and geography analytics over the curated tables.

Each public function takes ``(spark, source_dir, ...)`` and returns a lazy
DataFrame. Aggregations run map-side first (partial aggregation), so a hot
product, seller or shopper is reduced before any shuffle; joins of a large
fact table to a dimension are planned by adaptive execution, which broadcasts
the dimension only when its measured size is small and splits skewed
partitions otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators.rows import top_k_per_group
from marketlake.plans.curated import Curated
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.plans.reports import curated


def _late() -> F.Column:
    return C.is_late("delivered_customer_date", "estimated_delivery_date")


def seller_revenue_from(cur: Curated) -> DataFrame:
    """Per-seller items, orders, revenue, freight and late items."""
    lines = cur.items_with_orders().filter(F.col("seller_id").isNotNull())
    return lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        C.sum_or_zero("price").alias("revenue"),
        C.sum_or_zero("freight_value").alias("freight"),
        F.count_if(_late()).alias("late_items"),
    )


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-seller scorecard: items, distinct orders, revenue, freight and late items."""
    return seller_revenue_from(curated(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items, item revenue and freight per purchase month ('YYYY-MM', UTC)."""
    items = curated(spark, source_dir).order_items
    return items.groupBy(C.month_label("purchase_timestamp").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        C.sum_or_zero("price").alias("revenue"),
        C.sum_or_zero("freight_value").alias("freight"),
    )


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment count, value and mean installments per month and payment type."""
    pays = curated(spark, source_dir).payments
    return pays.groupBy(C.month_label("purchase_timestamp").alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        C.sum_or_zero("payment_value").alias("total_value"),
        F.avg("payment_installments").cast("double").alias("mean_installments"),
    )


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, distinct products and revenue per product category, with English name.

    Items are aggregated per product first, so the product join sees one row
    per product however many lines a hot product has.
    """
    cur = curated(spark, source_dir)
    per_product = cur.order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue"))
    with_cat = per_product.join(cur.products.select("product_id", "product_category_name"), "product_id")
    per_cat = with_cat.groupBy("product_category_name").agg(
        F.sum("_items").alias("items"),
        F.count(F.lit(1)).alias("products"),
        C.sum_or_zero("_revenue").alias("revenue"),
    )
    return per_cat.join(cur.categories, "product_category_name", "left").select(
        "product_category_name", "product_category_name_english", "items", "products", "revenue")


def late_delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered orders that arrived after the estimate, per customer state."""
    cur = curated(spark, source_dir)
    delivered = cur.orders.filter(
        (F.col("order_status") == "delivered")
        & F.col("delivered_customer_date").isNotNull()
        & F.col("estimated_delivery_date").isNotNull()
    ).select("customer_id", _late().alias("late"))
    per_state = delivered.join(cur.customers.select("customer_id", "customer_state"), "customer_id").groupBy(
        "customer_state").agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
    return per_state.withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))


def orders_with_shopper(cur: Curated) -> DataFrame:
    return cur.orders.join(cur.customers.select("customer_id", "customer_unique_id", "customer_state",
                                                "customer_city"), "customer_id")


def repeat_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shoppers with two or more orders, with their first and last purchase times."""
    o = orders_with_shopper(curated(spark, source_dir))
    return o.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("purchase_timestamp").alias("first_purchase"),
        F.max("purchase_timestamp").alias("last_purchase"),
    ).filter(F.col("orders") >= 2)


def shopper_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total paid per shopper across all their customer ids and orders.

    Payments are summed per order first; only the per-order totals meet the
    order and customer joins.
    """
    cur = curated(spark, source_dir)
    per_order = cur.payments.groupBy("order_id", "purchase_timestamp").agg(
        F.count(F.lit(1)).alias("_payments"), F.sum("payment_value").alias("_paid"))
    o = cur.orders.select("order_id", "purchase_timestamp", "customer_id")
    joined = per_order.join(o, ["order_id", "purchase_timestamp"]).join(
        cur.customers.select("customer_id", "customer_unique_id"), "customer_id")
    return joined.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("_payments").alias("payments"),
        C.sum_or_zero("_paid").alias("total_paid"),
    )


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from their item prices plus freight."""
    cur = curated(spark, source_dir)
    items = cur.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("_items_total"),
    )
    pays = cur.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum(F.coalesce("payment_value", F.lit(0))).alias("_paid_total"),
    )
    o = cur.orders.select("order_id").join(items, "order_id", "left").join(pays, "order_id", "left")
    out = o.select(
        "order_id",
        F.coalesce("item_lines", F.lit(0)).cast("long").alias("item_lines"),
        F.coalesce("_items_total", F.lit(0)).cast("decimal(20,2)").alias("items_total"),
        F.coalesce("payment_rows", F.lit(0)).cast("long").alias("payment_rows"),
        F.coalesce("_paid_total", F.lit(0)).cast("decimal(20,2)").alias("paid_total"),
    )
    return out.filter(F.col("items_total") != F.col("paid_total")).withColumn(
        "difference", (F.col("paid_total") - F.col("items_total")).cast("decimal(21,2)"))


def zip_points(cur: Curated, prefix_col: str, lat: str, lng: str) -> DataFrame:
    return cur.geolocation.select(
        F.col("geolocation_zip_code_prefix").alias(prefix_col),
        F.col("geolocation_lat").alias(lat), F.col("geolocation_lng").alias(lng))


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Great-circle distance of each order item between the seller's and customer's zip points.

    Sellers and customers are joined to their points first, so the item table
    is shuffled once per key (order, customer, seller) rather than once per
    lookup.
    """
    cur = curated(spark, source_dir)
    seller_pts = cur.sellers.select("seller_id", "seller_zip_code_prefix").join(
        zip_points(cur, "seller_zip_code_prefix", "s_lat", "s_lng"), "seller_zip_code_prefix").drop(
        "seller_zip_code_prefix")
    customer_pts = cur.customers.select("customer_id", "customer_zip_code_prefix").join(
        zip_points(cur, "customer_zip_code_prefix", "c_lat", "c_lng"), "customer_zip_code_prefix").drop(
        "customer_zip_code_prefix")
    lines = cur.order_items.select("order_id", "order_item_id", "seller_id", "purchase_timestamp").join(
        cur.orders.select("order_id", "purchase_timestamp", "customer_id"), ["order_id", "purchase_timestamp"])
    joined = lines.join(customer_pts, "customer_id").join(seller_pts, "seller_id")
    return joined.select("order_id", "order_item_id",
                         C.haversine_km("s_lat", "s_lng", "c_lat", "c_lng").alias("distance_km"))


def active_promotions_at(spark: SparkSession, source_dir: str,
                         at: dt.datetime = dt.datetime(2018, 6, 1, tzinfo=C.UTC)) -> DataFrame:
    """Promotions whose half-open duration range contains the instant ``at``."""
    promos = curated(spark, source_dir).promotions
    return promos.filter(C.range_contains("duration_range", C.ts_lit(at))).select(
        "promotion_id", "product_id", "discount_rate")


def promoted_item_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items bought while a promotion of their product ran, with the discounted price.

    Lines meet only the promotions that run in their month, not all those their
    product ever had; the exact time decides then. Months outside the purchase
    periods hold no orders and are left out.
    """
    cur = curated(spark, source_dir)
    first, last = C.ts_lit(C.ORDER_PERIODS[0][1]), C.ts_lit(C.ORDER_PERIODS[-1][2])
    runs = F.col("duration_range")
    months = F.sequence(C.month_index(F.greatest(runs["lower"], first)), C.month_index(F.least(runs["upper"], last)))
    promos = cur.promotions.filter(
        F.col("product_id").isNotNull() & (runs["lower"] < last) & (runs["upper"].isNull() | (runs["upper"] > first))
    ).withColumn("_month", F.explode(months))
    items = cur.order_items.withColumn("_month", C.month_index("purchase_timestamp"))
    joined = items.join(promos, ["product_id", "_month"]).filter(
        C.range_contains("duration_range", "purchase_timestamp"))
    promo_price = F.round(F.col("price") * (F.lit(1) - F.col("discount_rate")), 2).cast("decimal(12,2)")
    return joined.select("order_id", "order_item_id", "promotion_id", "price", "discount_rate",
                         promo_price.alias("promo_price"))


def freight_ratio_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, mean freight and mean freight-to-price ratio per (seller state, customer state)."""
    cur = curated(spark, source_dir)
    lines = cur.order_items.select("order_id", "purchase_timestamp", "seller_id", "price", "freight_value").join(
        cur.orders.select("order_id", "purchase_timestamp", "customer_id"), ["order_id", "purchase_timestamp"])
    joined = lines.join(cur.customers.select("customer_id", "customer_state"), "customer_id").join(
        cur.sellers.select("seller_id", "seller_state"), "seller_id")
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(F.col("freight_value").cast("double")).alias("mean_freight"),
        F.avg(C.smoothed_ratio("freight_value", "price")).cast("double").alias("mean_ratio"),
    )


def shopper_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention: shoppers of each first-purchase month ordering N months later.

    Orders are first reduced to distinct (shopper, month) pairs (map-side),
    so a shopper with many orders contributes at most one row per calendar
    month. The cohort month is then a minimum over each shopper's few
    months, and the cohort size a lookup over each cohort's few offsets: both
    windows see groups bounded by the number of months, and no join is needed.
    """
    o = orders_with_shopper(curated(spark, source_dir))
    months = o.select("customer_unique_id", C.month_index("purchase_timestamp").alias("m")).distinct()
    with_cohort = months.withColumn("c", F.min("m").over(Window.partitionBy("customer_unique_id")))
    counts = with_cohort.groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("shoppers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("shoppers"))).over(Window.partitionBy("c"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"))
    return counts.select(cohort.alias("cohort"), "month_offset", "shoppers", size.alias("cohort_size"))


def delivery_lead_times_from(cur: Curated) -> DataFrame:
    delivered = cur.orders.filter(
        (F.col("order_status") == "delivered") & F.col("delivered_customer_date").isNotNull())
    return delivered.select(
        "order_id", "customer_id",
        C.hours_between("approved_at", "purchase_timestamp").alias("hours_to_approve"),
        C.days_between("delivered_customer_date", "purchase_timestamp").alias("days_to_customer"),
        C.days_between("delivered_customer_date", "estimated_delivery_date").alias("days_vs_estimate"),
        _late().cast("int").alias("is_late"),
    )


def delivery_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered order: approval delay (hours), delivery time and difference from the estimate (days)."""
    return delivery_lead_times_from(curated(spark, source_dir)).drop("customer_id")


def installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit-card payments per number of installments: count, total and mean value."""
    pays = curated(spark, source_dir).payments.filter(F.col("payment_type") == "credit_card")
    return pays.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        C.sum_or_zero("payment_value").alias("total_value"),
        F.avg(F.col("payment_value").cast("double")).alias("mean_value"),
    )


def seller_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores seen by each seller through the items of reviewed orders."""
    cur = curated(spark, source_dir)
    reviews = cur.raw.order_reviews.select("review_id", "order_id", "review_score", "review_comment_title",
                                           "review_comment_message", "review_creation_date",
                                           "review_answer_timestamp").distinct().select("order_id", "review_score")
    lines = cur.order_items.filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
    joined = lines.join(reviews, "order_id")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviewed_items"),
        F.avg("review_score").cast("double").alias("mean_score"),
        F.count_if(F.col("review_score") == 1).alias("one_star"),
    )


def top_sellers_per_state(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue sellers of each seller state (salted two-pass top-k)."""
    cur = curated(spark, source_dir)
    revenue = seller_revenue_from(cur).select("seller_id", "revenue").join(
        cur.sellers.select("seller_id", "seller_state"), "seller_id")
    ranked = top_k_per_group(revenue, ["seller_state"], [F.desc("revenue"), F.asc("seller_id")], k,
                             salt_col="seller_id")
    return ranked.select("seller_state", F.col("rank").cast("int"), "seller_id", "revenue")


def order_status_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts per purchase period and status, with how many have a delivery date."""
    o = curated(spark, source_dir).orders
    return o.groupBy("order_period", "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivered_customer_date").alias("with_delivery"),
    )


def approx_delivery_quantiles_by_state(spark: SparkSession, source_dir: str,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    cur = curated(spark, source_dir)
    joined = delivery_lead_times_from(cur).join(cur.customers.select("customer_id", "customer_state"), "customer_id")
    q = F.percentile_approx("days_to_customer", [0.5, 0.9], accuracy)
    return joined.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "customer_state", "orders", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def approx_distinct_shoppers_by_city(spark: SparkSession, source_dir: str, sketch_bits: int = 14) -> DataFrame:
    """Exact order count and approximate distinct shoppers per customer city (HLL sketches, exact for small cities)."""
    o = orders_with_shopper(curated(spark, source_dir))
    return o.groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", sketch_bits)).cast("double").alias("approx_shoppers"),
    )


SELLER_PERFORMANCE_SQL = CURATED_TABLES_SQL + """
SELECT i.seller_id, count(*) AS items, count(DISTINCT i.order_id) AS orders,
       coalesce(sum(i.price), 0)::DECIMAL(20,2) AS revenue,
       coalesce(sum(i.freight_value), 0)::DECIMAL(20,2) AS freight,
       count(*) FILTER (WHERE o.delivered_customer_date > o.estimated_delivery_date) AS late_items
FROM order_items i JOIN orders o ON o.order_id = i.order_id AND o.purchase_timestamp = i.purchase_timestamp
WHERE i.seller_id IS NOT NULL
GROUP BY i.seller_id
"""

MONTHLY_SALES_SQL = CURATED_TABLES_SQL + """
SELECT strftime(purchase_timestamp, '%Y-%m') AS month, count(DISTINCT order_id) AS orders, count(*) AS items,
       coalesce(sum(price), 0)::DECIMAL(20,2) AS revenue, coalesce(sum(freight_value), 0)::DECIMAL(20,2) AS freight
FROM order_items GROUP BY 1
"""

PAYMENT_MIX_BY_MONTH_SQL = CURATED_TABLES_SQL + """
SELECT strftime(purchase_timestamp, '%Y-%m') AS month, payment_type, count(*) AS payments,
       coalesce(sum(payment_value), 0)::DECIMAL(20,2) AS total_value,
       avg(payment_installments)::DOUBLE AS mean_installments
FROM payments GROUP BY 1, 2
"""

CATEGORY_SALES_SQL = CURATED_TABLES_SQL + """
SELECT p.product_category_name, c.product_category_name_english, count(*) AS items,
       count(DISTINCT i.product_id) AS products, coalesce(sum(i.price), 0)::DECIMAL(20,2) AS revenue
FROM order_items i JOIN products p ON p.product_id = i.product_id
LEFT JOIN categories c ON c.product_category_name = p.product_category_name
GROUP BY 1, 2
"""

LATE_DELIVERY_BY_STATE_SQL = CURATED_TABLES_SQL + """
SELECT c.customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE o.delivered_customer_date > o.estimated_delivery_date) AS late_orders,
       (count(*) FILTER (WHERE o.delivered_customer_date > o.estimated_delivery_date))::DOUBLE / count(*) AS late_rate
FROM orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.delivered_customer_date IS NOT NULL AND o.estimated_delivery_date IS NOT NULL
GROUP BY 1
"""

REPEAT_SHOPPERS_SQL = CURATED_TABLES_SQL + """
SELECT c.customer_unique_id, count(*) AS orders, min(o.purchase_timestamp) AS first_purchase,
       max(o.purchase_timestamp) AS last_purchase
FROM orders o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1 HAVING count(*) >= 2
"""

SHOPPER_SPEND_SQL = CURATED_TABLES_SQL + """
SELECT c.customer_unique_id, count(DISTINCT p.order_id) AS orders, count(*) AS payments,
       coalesce(sum(p.payment_value), 0)::DECIMAL(20,2) AS total_paid
FROM payments p JOIN orders o ON o.order_id = p.order_id AND o.purchase_timestamp = p.purchase_timestamp
JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1
"""

ORDER_PAYMENT_RECONCILIATION_SQL = CURATED_TABLES_SQL + """
, per_order AS (
  SELECT o.order_id,
         (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id) AS item_lines,
         coalesce((SELECT sum(coalesce(price, 0) + coalesce(freight_value, 0)) FROM order_items i
                   WHERE i.order_id = o.order_id), 0)::DECIMAL(20,2) AS items_total,
         (SELECT count(*) FROM payments p WHERE p.order_id = o.order_id) AS payment_rows,
         coalesce((SELECT sum(coalesce(payment_value, 0)) FROM payments p WHERE p.order_id = o.order_id), 0)::DECIMAL(20,2)
           AS paid_total
  FROM orders o
)
SELECT order_id, item_lines, items_total, payment_rows, paid_total,
       (paid_total - items_total)::DECIMAL(21,2) AS difference
FROM per_order WHERE items_total <> paid_total
"""

SELLER_CUSTOMER_DISTANCE_SQL = CURATED_TABLES_SQL + """
SELECT i.order_id, i.order_item_id,
       2 * 6371.0 * asin(sqrt(least(1.0,
         pow(sin(radians(gc.geolocation_lat - gs.geolocation_lat) / 2), 2)
         + cos(radians(gs.geolocation_lat)) * cos(radians(gc.geolocation_lat))
           * pow(sin(radians(gc.geolocation_lng - gs.geolocation_lng) / 2), 2)))) AS distance_km
FROM order_items i
JOIN sellers s ON s.seller_id = i.seller_id
JOIN orders o ON o.order_id = i.order_id AND o.purchase_timestamp = i.purchase_timestamp
JOIN customers c ON c.customer_id = o.customer_id
JOIN geolocation gs ON gs.geolocation_zip_code_prefix = s.seller_zip_code_prefix
JOIN geolocation gc ON gc.geolocation_zip_code_prefix = c.customer_zip_code_prefix
"""

ACTIVE_PROMOTIONS_AT_SQL = CURATED_TABLES_SQL + """
SELECT promotion_id, product_id, discount_rate FROM promotions_curated
WHERE starts_at <= TIMESTAMPTZ '2018-06-01 00:00:00+00'
  AND (ends_at IS NULL OR TIMESTAMPTZ '2018-06-01 00:00:00+00' < ends_at)
"""

PROMOTED_ITEM_SALES_SQL = CURATED_TABLES_SQL + """
SELECT i.order_id, i.order_item_id, p.promotion_id, i.price, p.discount_rate,
       round(i.price * (1 - p.discount_rate), 2)::DECIMAL(12,2) AS promo_price
FROM order_items i JOIN promotions_curated p ON p.product_id = i.product_id
WHERE p.starts_at <= i.purchase_timestamp AND (p.ends_at IS NULL OR i.purchase_timestamp < p.ends_at)
"""

FREIGHT_RATIO_BY_ROUTE_SQL = CURATED_TABLES_SQL + """
SELECT s.seller_state, c.customer_state, count(*) AS items, avg(i.freight_value)::DOUBLE AS mean_freight,
       avg(i.freight_value / (i.price + 0.01))::DOUBLE AS mean_ratio
FROM order_items i
JOIN sellers s ON s.seller_id = i.seller_id
JOIN orders o ON o.order_id = i.order_id AND o.purchase_timestamp = i.purchase_timestamp
JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2
"""

SHOPPER_COHORTS_SQL = CURATED_TABLES_SQL + """
, shopper_orders AS (
  SELECT c.customer_unique_id AS uid, year(o.purchase_timestamp) * 12 + month(o.purchase_timestamp) - 1 AS m
  FROM orders o JOIN customers c ON c.customer_id = o.customer_id
), firsts AS (SELECT uid, min(m) AS c FROM shopper_orders GROUP BY uid),
counts AS (
  SELECT f.c, (s.m - f.c)::INTEGER AS month_offset, count(DISTINCT s.uid) AS shoppers
  FROM shopper_orders s JOIN firsts f USING (uid) GROUP BY 1, 2
)
SELECT printf('%04d-%02d', (c // 12)::INTEGER, (c % 12 + 1)::INTEGER) AS cohort, month_offset, shoppers,
       (SELECT shoppers FROM counts c0 WHERE c0.c = counts.c AND c0.month_offset = 0) AS cohort_size
FROM counts
"""

DELIVERY_LEAD_TIMES_SQL = CURATED_TABLES_SQL + """
SELECT order_id,
       (epoch_us(approved_at) - epoch_us(purchase_timestamp)) / 3600000000.0 AS hours_to_approve,
       (epoch_us(delivered_customer_date) - epoch_us(purchase_timestamp)) / 86400000000.0 AS days_to_customer,
       (epoch_us(delivered_customer_date) - epoch_us(estimated_delivery_date)) / 86400000000.0 AS days_vs_estimate,
       CASE WHEN delivered_customer_date > estimated_delivery_date THEN 1 ELSE 0 END AS is_late
FROM orders WHERE order_status = 'delivered' AND delivered_customer_date IS NOT NULL
"""

INSTALLMENT_PROFILE_SQL = CURATED_TABLES_SQL + """
SELECT payment_installments, count(*) AS payments, coalesce(sum(payment_value), 0)::DECIMAL(20,2) AS total_value,
       avg(payment_value)::DOUBLE AS mean_value
FROM payments WHERE payment_type = 'credit_card' GROUP BY 1
"""

SELLER_REVIEW_SCORES_SQL = CURATED_TABLES_SQL + """
SELECT i.seller_id, count(*) AS reviewed_items, avg(r.review_score)::DOUBLE AS mean_score,
       count(*) FILTER (WHERE r.review_score = 1) AS one_star
FROM order_items i JOIN (SELECT DISTINCT * FROM order_reviews) r ON r.order_id = i.order_id
WHERE i.seller_id IS NOT NULL GROUP BY 1
"""

TOP_SELLERS_PER_STATE_SQL = CURATED_TABLES_SQL + """
, revenue AS (
  SELECT i.seller_id, coalesce(sum(i.price), 0)::DECIMAL(20,2) AS revenue
  FROM order_items i JOIN orders o ON o.order_id = i.order_id AND o.purchase_timestamp = i.purchase_timestamp
  WHERE i.seller_id IS NOT NULL GROUP BY 1
)
SELECT seller_state, rank, seller_id, revenue FROM (
  SELECT s.seller_state, (row_number() OVER (PARTITION BY s.seller_state ORDER BY r.revenue DESC, r.seller_id))::INTEGER
         AS rank, r.seller_id, r.revenue
  FROM revenue r JOIN sellers s ON s.seller_id = r.seller_id
) WHERE rank <= 3
"""

ORDER_STATUS_BY_PERIOD_SQL = CURATED_TABLES_SQL + """
SELECT order_period, order_status, count(*) AS orders, count(delivered_customer_date) AS with_delivery
FROM orders GROUP BY 1, 2
"""


def seller_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and purchase month: items, distinct orders, revenue and late items, for trend dashboards."""
    lines = curated(spark, source_dir).items_with_orders().filter(F.col("seller_id").isNotNull())
    return lines.groupBy("seller_id", C.month_label("purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        C.sum_or_zero("price").alias("revenue"),
        F.count_if(_late()).alias("late_items"),
    )


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per distinct review row: hours from creation to answer; null when either date text is bad or missing."""
    reviews = curated(spark, source_dir).raw.order_reviews.distinct()
    created = C.parse_text_timestamp("review_creation_date")
    answered = C.parse_text_timestamp("review_answer_timestamp")
    return reviews.select("review_id", "order_id", "review_score",
                          C.hours_between(answered, created).alias("hours_to_answer"))


def late_delivery_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items and share of late items per English category name (untranslated and uncategorised as null).

    Lines are reduced to per-product counts before the product and category
    joins, so a hot product adds one row to them.
    """
    cur = curated(spark, source_dir)
    per_product = cur.items_with_orders().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"), F.count_if(_late()).alias("_late"))
    with_cat = per_product.join(cur.products.select("product_id", "product_category_name"), "product_id").join(
        cur.categories, "product_category_name", "left")
    per_cat = with_cat.groupBy("product_category_name_english").agg(
        F.sum("_items").alias("items"), F.sum("_late").alias("late_items"))
    return per_cat.select("product_category_name_english", "items", "late_items",
                          (F.col("late_items") / F.col("items")).alias("late_share"))


SELLER_MONTHLY_SCORECARD_SQL = CURATED_TABLES_SQL + """
SELECT i.seller_id, strftime(i.purchase_timestamp, '%Y-%m') AS month, count(*) AS items,
       count(DISTINCT i.order_id) AS orders, coalesce(sum(i.price), 0)::DECIMAL(20,2) AS revenue,
       count(*) FILTER (WHERE o.delivered_customer_date > o.estimated_delivery_date) AS late_items
FROM order_items i JOIN orders o ON o.order_id = i.order_id AND o.purchase_timestamp = i.purchase_timestamp
WHERE i.seller_id IS NOT NULL
GROUP BY 1, 2
"""

REVIEW_RESPONSE_TIMES_SQL = """
SELECT review_id, order_id, review_score,
       (epoch_us(CASE WHEN trim(review_answer_timestamp) <> ''
                      THEN try_strptime(trim(review_answer_timestamp), '%Y-%m-%d %H:%M:%S') END)
        - epoch_us(CASE WHEN trim(review_creation_date) <> ''
                        THEN try_strptime(trim(review_creation_date), '%Y-%m-%d %H:%M:%S') END)) / 3600000000.0
         AS hours_to_answer
FROM (SELECT DISTINCT * FROM order_reviews)
"""

LATE_DELIVERY_BY_CATEGORY_SQL = CURATED_TABLES_SQL + """
SELECT c.product_category_name_english, count(*) AS items,
       count(*) FILTER (WHERE o.delivered_customer_date > o.estimated_delivery_date) AS late_items,
       (count(*) FILTER (WHERE o.delivered_customer_date > o.estimated_delivery_date))::DOUBLE / count(*) AS late_share
FROM order_items i
JOIN orders o ON o.order_id = i.order_id AND o.purchase_timestamp = i.purchase_timestamp
JOIN products p ON p.product_id = i.product_id
LEFT JOIN categories c ON c.product_category_name = p.product_category_name
GROUP BY 1
"""
