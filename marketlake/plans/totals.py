"""Totals kept as small partial results that merge, so that new orders are added without reading the old ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.plans.curated import Curated
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.plans.reports import curated
from marketlake.session import new_run_dir
from marketlake.sources.store import TableStore

# ---- sales per product and month ---------------------------------------------------

TOTALS = "sales_totals"
COUNTED = "counted_orders"


def add_items(store: TableStore, items: DataFrame, load: str) -> None:
    """Add a batch of order items to the stored sales totals, under the name ``load``.

    Only the batch is summed up; its totals are appended beside those of earlier
    loads. A load that is already there changes nothing, and one that stopped
    midway left nothing that a reader sees, so either can be run again.

    An order counts once per product, even when its lines come in several
    loads: counted orders are kept by month, and only the months of the batch
    are looked up. An order's lines all carry the order's purchase time.
    """
    known = store.has_table(TOTALS)
    if known and not store.read(TOTALS).filter(F.col("load") == load).isEmpty():
        return
    keys = ["product_id", "month", "order_id"]
    batch = TableStore(store.spark, new_run_dir(store.spark, "items")).replace("orders", items.groupBy(
        "product_id", C.month_label("purchase_timestamp").alias("month"), "order_id").agg(
        F.count(F.lit(1)).alias("items"), C.sum_or_zero("price").alias("revenue"), F.max("price").alias("highest_price")))
    if known:
        # One row per calendar month.
        months = [r["month"] for r in batch.select("month").distinct().collect()]
        counted = store.read(COUNTED).filter(F.col("month").isin(months)).select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = (F.col("order_id") == F.col("_order_id")) & F.col("product_id").eqNullSafe(F.col("_product_id")) & (
            F.col("month") == F.col("_month"))
        batch = batch.join(counted, same, "left").withColumn("is_new", F.col("_order_id").isNull()).drop(*counted.columns)
    else:
        batch = batch.withColumn("is_new", F.lit(True))
    totals = batch.groupBy("product_id", "month").agg(
        F.count_if("is_new").alias("orders"), F.sum("items").alias("items"), C.sum_or_zero("revenue").alias("revenue"),
        F.max("highest_price").alias("highest_price")).withColumn("load", F.lit(load))
    store.commit({TOTALS: store.write_batch(TOTALS, totals, ["load"]),
                  COUNTED: store.write_batch(COUNTED, batch.filter("is_new").select(*keys), ["month"])}, "append")


def sales_totals(store: TableStore, newest: str) -> DataFrame:
    """Orders, items, revenue and highest price per product and month, and how many items the load ``newest`` brought."""
    return store.read(TOTALS).groupBy("product_id", "month").agg(
        F.sum("orders").alias("orders"), F.sum("items").alias("items"), C.sum_or_zero("revenue").alias("revenue"),
        F.max("highest_price").alias("highest_price"),
        F.sum(F.when(F.col("load") == newest, F.col("items")).otherwise(0)).alias("items_added"))


# ---- shoppers of any months -----------------------------------------------------------

SHOPPERS = "monthly_shoppers"
# Two to this power counters per sketch: estimates are off by about 1 %.
SKETCH_SIZE = 14


def store_monthly_shoppers(store: TableStore, cur: Curated) -> DataFrame:
    """Store each month's orders and a sketch of its shoppers."""
    orders = cur.orders.join(cur.customers.select("customer_id", "customer_unique_id"), "customer_id")
    return store.replace(SHOPPERS, orders.groupBy(C.month_label("purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("shoppers")))


def shoppers_by_range(monthly: DataFrame) -> DataFrame:
    """Orders and about how many different shoppers of every range of months, from the monthly sketches alone."""
    # One row per calendar month.
    months = F.array(*[F.lit(r["month"]) for r in monthly.select("month").collect()]).cast("array<string>")
    ranges = monthly.select("*", F.explode(F.filter(months, lambda m: m <= F.col("month"))).alias("first_month")).select(
        "*", F.explode(F.filter(months, lambda m: m >= F.col("month"))).alias("last_month"))
    return ranges.groupBy("first_month", "last_month").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("shoppers")).cast("double").alias("approx_shoppers"))


def shoppers_by_month_range(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Different shoppers of every range of months; a stored table of monthly sketches is used if there is one."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "shoppers"))
    stored = store.read(SHOPPERS) if store.has_table(SHOPPERS) else store_monthly_shoppers(store, curated(spark, source_dir))
    return shoppers_by_range(stored)


SALES_TOTALS_SQL = CURATED_TABLES_SQL + """
SELECT product_id, strftime(purchase_timestamp, '%Y-%m') AS month, count(DISTINCT order_id) AS orders, count(*) AS items,
       coalesce(sum(price), 0)::DECIMAL(20,2) AS revenue, max(price) AS highest_price
FROM order_items GROUP BY 1, 2
"""

SHOPPERS_BY_MONTH_RANGE_SQL = CURATED_TABLES_SQL + """
, dated AS (
  SELECT strftime(o.purchase_timestamp, '%Y-%m') AS month, c.customer_unique_id AS shopper
  FROM orders o JOIN customers c ON c.customer_id = o.customer_id)
, months AS (SELECT DISTINCT month FROM dated)
SELECT a.month AS first_month, b.month AS last_month, count(*) AS orders, count(DISTINCT d.shopper) AS shoppers
FROM months a JOIN months b ON a.month <= b.month JOIN dated d ON d.month BETWEEN a.month AND b.month
GROUP BY 1, 2
"""
