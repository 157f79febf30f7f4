"""What shoppers buy together, how valuable they are, and which products gain or lose sales.

Each job takes ``(spark, source_dir, ...)``. Intermediate tables that are read
more than once are stored in a fresh folder of the run instead of being built again.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.functions import columns as C
from marketlake.operators.rows import placed_in_order, union_all
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.plans.documents import product_documents_from, review_documents
from marketlake.plans.reports import best_seller_candidates, curated
from marketlake.session import new_run_dir
from marketlake.sources.raw import RawTables
from marketlake.sources.store import TableStore


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each pair of products that share an order, with the orders that hold both and either.

    A product counts once per order. Pairs meet by order, so a product in many
    orders is spread over them.
    """
    items = curated(spark, source_dir).order_items.filter(F.col("product_id").isNotNull())
    baskets = TableStore(spark, new_run_dir(spark, "baskets")).replace(
        "baskets", items.select("order_id", "product_id").distinct())
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    orders = baskets.groupBy("product_id").count()
    return pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(
        orders.toDF("product_b", "orders_b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b")


def shopper_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every shopper's last purchase, orders and spending, each scored from 1 to 5 (best).

    A score is 1 plus the whole fifths of all shoppers that have a smaller
    value. It rises at four values of each measure. These are found at their
    places in one sorted table, so no shopper is compared with all others.
    """
    cur = curated(spark, source_dir)
    paid = cur.payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    shoppers = cur.orders.join(cur.customers.select("customer_id", "customer_unique_id"), "customer_id").join(
        paid, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("purchase_timestamp").alias("last_purchase"), F.count(F.lit(1)).alias("orders"),
        C.sum_or_zero("_paid").alias("total_paid"))
    store = TableStore(spark, new_run_dir(spark, "shoppers"))
    shoppers = store.replace("shoppers", shoppers)
    n = shoppers.count()
    measures = [F.unix_micros("last_purchase"), F.col("orders"), (F.col("total_paid") * 100).cast("long")]
    # Most shoppers have one order; the hash spreads such ties over the sorted parts.
    values = shoppers.select(F.xxhash64("customer_unique_id").alias("tie"), F.posexplode(F.array(*measures)).alias("measure", "value"))
    places = [[m * n + (fifth * n + 4) // 5 - 1 for fifth in range(1, 5)] for m in range(len(measures))]
    sorted_values = placed_in_order(values, ["measure", "value", "tie"], store, "sorted_values")
    # At most four rows for each measure.
    found = {r["position"]: r["value"] for r in sorted_values.filter(
        F.col("position").isin([p for of_measure in places for p in of_measure])).collect()}

    def score(m: int):
        passed = [F.when(measures[m] > found[p], 1).otherwise(0) for p in places[m] if p in found]
        return sum(passed, F.lit(1)).cast("int")

    return shoppers.select("customer_unique_id", "last_purchase", "orders", "total_paid",
                           score(0).alias("recency_score"), score(1).alias("frequency_score"),
                           score(2).alias("spend_score"))


def best_sellers_by_month(spark: SparkSession, source_dir: str, needle: str = "SKU-A",
                          min_cm3: int = 1000) -> DataFrame:
    """Rank of every best-seller candidate in each month with sales, unsold months included."""
    cur = curated(spark, source_dir)
    store = TableStore(spark, new_run_dir(spark, "monthly"))
    sold = store.replace("monthly_sales", cur.order_items.groupBy(
        C.month_label("purchase_timestamp").alias("month"), "product_id").agg(F.count(F.lit(1)).alias("_sold")))
    candidates = store.replace("candidates", best_seller_candidates(cur, needle, min_cm3))
    # Stored orders lie within the fixed purchase periods, which bounds the months.
    months = sorted(r["month"] for r in sold.select("month").distinct().collect())
    rows = candidates.withColumn("month", F.explode(F.array(*map(F.lit, months)).cast("array<string>"))).join(
        sold, ["month", "product_id"], "left").select(
        "month", "product_id", "sku", F.coalesce("_sold", F.lit(0)).cast("long").alias("items_vendidos"))
    order = [F.asc("month"), F.desc("items_vendidos"), F.asc("product_id")]
    # Every month has all candidates, so ranks start again after that many rows.
    rank = F.pmod(F.col("position"), F.lit(max(1, candidates.count()))) + 1
    return placed_in_order(rows, order, store, "ranked").select(
        "month", rank.cast("int").alias("month_rank"), "product_id", "sku", "items_vendidos")


@F.pandas_udf(StringType())
def city_key(names: pd.Series) -> pd.Series:
    """A city name without accents, capitals and surplus white space."""
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).lower().split())

    return names.map(plain)


def city_spellings_from(cities: DataFrame) -> DataFrame:
    """Each spelling in the one column of ``cities``, the most used spelling of that city, and its uses.

    Null is a spelling of its own, named null.
    """
    uses = cities.toDF("city_text").groupBy("city_text").agg(F.count(F.lit(1)).alias("uses")).withColumn(
        "_city", city_key("city_text"))
    names = uses.groupBy("_city").agg(F.min(F.struct(-F.col("uses"), "city_text"))["city_text"].alias("city_name"))
    return uses.join(names, "_city", "left").select("city_text", "city_name", "uses")


def city_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One name for all spellings of a city among customers, sellers and zip points."""
    cur = curated(spark, source_dir)
    return city_spellings_from(union_all([
        cur.customers.select(F.col("customer_city").alias("city")), cur.sellers.select(F.col("seller_city").alias("city")),
        cur.geolocation.select(F.col("geolocation_city").alias("city"))]))


def cross_store_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each id that documents share with the warehouse: how many are null or lead to no row."""
    raw = RawTables(spark, source_dir)
    cur = curated(spark, source_dir)
    products, reviews = product_documents_from(raw.shop_products), review_documents(spark, source_dir)
    links = [("product_docs", products, "product_id_pg", cur.products, "product_id"),
             ("review_docs", reviews, "product_id_pg", cur.products, "product_id"),
             ("review_docs", reviews, "order_id_pg", cur.orders, "order_id"),
             ("review_docs", reviews, "customer.customer_id_pg", cur.customers, "customer_id")]
    reports = []
    for collection, docs, field, parent, key in links:
        # Counting each value first leaves one row of a hot id for the join.
        values = docs.groupBy(F.col(field).alias("_value")).agg(F.count(F.lit(1)).alias("_docs"))
        known = parent.select(F.col(key).alias("_value"), F.lit(True).alias("_known")).distinct()
        broken = F.col("_value").isNotNull() & F.col("_known").isNull()
        reports.append(values.join(known, "_value", "left").agg(
            F.coalesce(F.sum("_docs"), F.lit(0)).alias("documents"),
            F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_docs"))), F.lit(0)).alias("null_links"),
            F.coalesce(F.sum(F.when(broken, F.col("_docs"))), F.lit(0)).alias("broken_links"),
            F.count_if(broken).alias("broken_values"),
        ).select(F.lit(collection).alias("collection"), F.lit(field).alias("field"), "*"))
    return union_all(reports)


PRODUCTS_BOUGHT_TOGETHER_SQL = CURATED_TABLES_SQL + """
, baskets AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
, counts AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(ca.n) AS orders_a, any_value(cb.n) AS orders_b
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts ca ON ca.product_id = a.product_id JOIN counts cb ON cb.product_id = b.product_id
GROUP BY 1, 2
"""

SHOPPER_RFM_SCORES_SQL = CURATED_TABLES_SQL + """
, paid AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY 1)
, shoppers AS (
  SELECT c.customer_unique_id, max(o.purchase_timestamp) AS last_purchase, count(*) AS orders,
         coalesce(sum(p.paid), 0)::DECIMAL(20,2) AS total_paid
  FROM orders o JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN paid p ON p.order_id = o.order_id
  GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_paid) - 1) // count(*) OVER ())::INT AS spend_score
FROM shoppers
"""

BEST_SELLERS_BY_MONTH_SQL = CURATED_TABLES_SQL + """
, sold AS (SELECT strftime(purchase_timestamp, '%Y-%m') AS month, product_id FROM order_items)
, candidates AS (
  SELECT product_id, sku FROM products
  WHERE is_active AND contains(sku, 'SKU-A')
    AND dimensions_cm[1]::BIGINT * dimensions_cm[2]::BIGINT * dimensions_cm[3]::BIGINT > 1000)
, counted AS (
  SELECT m.month, c.product_id, c.sku, count(s.product_id) AS items_vendidos
  FROM (SELECT DISTINCT month FROM sold) m CROSS JOIN candidates c
  LEFT JOIN sold s ON s.month = m.month AND s.product_id = c.product_id
  GROUP BY 1, 2, 3)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY items_vendidos DESC, product_id)::INT AS month_rank,
       product_id, sku, items_vendidos
FROM counted
"""

CROSS_STORE_LINKS_SQL = CURATED_TABLES_SQL + """
, links AS (
  SELECT 'product_docs' AS collection, 'product_id_pg' AS field, product_id_pg AS value,
         product_id_pg IN (SELECT product_id FROM products) AS known FROM product_documents
  UNION ALL SELECT 'review_docs', 'product_id_pg', product_id_pg,
         product_id_pg IN (SELECT product_id FROM products) FROM review_documents
  UNION ALL SELECT 'review_docs', 'order_id_pg', order_id_pg,
         order_id_pg IN (SELECT order_id FROM orders) FROM review_documents
  UNION ALL SELECT 'review_docs', 'customer.customer_id_pg', customer_id_pg,
         customer_id_pg IN (SELECT customer_id FROM customers) FROM review_documents)
SELECT collection, field, count(*) AS documents, count(*) FILTER (WHERE value IS NULL) AS null_links,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT known) AS broken_links,
       count(DISTINCT value) FILTER (WHERE NOT known) AS broken_values
FROM links GROUP BY 1, 2
"""
