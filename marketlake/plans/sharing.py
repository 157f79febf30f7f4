"""A copy of the orders for outside analysts, in which no shopper can be recognised."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import sum_or_zero
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.plans.reports import curated
from marketlake.session import new_run_dir
from marketlake.sources.store import TableStore

# Distinct shoppers that every area shown must have.
SHOPPERS_PER_AREA = 5
# Leading digits of a zip prefix, from the narrowest area to the widest.
AREA_DIGITS = (5, 3, 1)
BLOCK_BYTES = 64


def keyed_code(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text: equal texts get equal codes, which only the holder of ``secret`` can compute."""
    if len(secret) > BLOCK_BYTES:
        raise ValueError(f"a secret has at most {BLOCK_BYTES} bytes")
    padded = secret.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def widen_areas(orders: DataFrame, store: TableStore) -> DataFrame:
    """``orders`` with ``area``: the longest start of ``zip`` that enough distinct values of ``shopper`` share.

    Each width only counts the shoppers of rows that no narrower area took, so
    that the rows of an area shown always have enough shoppers by themselves.
    Shoppers are counted per distinct zip and shopper, which spreads a busy area.
    """
    left = store.replace("zip_shoppers", orders.select("zip", "shopper").distinct())
    areas = []
    for digits in AREA_DIGITS:
        area = F.substring("zip", 1, digits)
        enough = left.select(area.alias("area"), "shopper").distinct().groupBy("area").count().filter(
            F.col("count") >= SHOPPERS_PER_AREA).select("area")
        areas.append(left.join(enough, area == F.col("area")).select("zip", "area").distinct())
        left = left.join(enough, area == F.col("area"), "left_anti")
    found = areas[0].unionByName(areas[1]).unionByName(areas[2])
    return orders.join(found, "zip", "left")


def share_anonymous_orders(spark: SparkSession, source_dir: str, share_dir: str | None = None,
                           secret: bytes | None = None) -> DataFrame:
    """Store and return one row per order of a known customer, with codes for ids and areas for zip prefixes.

    The copy lies in a folder of its own, ``share_dir``. Without a ``secret``
    a new one is drawn and forgotten, so that codes of two copies can't be
    matched; give the same one to let them match. It is never stored with the copy.
    """
    secret = secret or secrets.token_bytes(32)
    cur, store = curated(spark, source_dir), TableStore(spark, share_dir or new_run_dir(spark, "shared-orders"))
    totals = cur.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), sum_or_zero("price").alias("order_value"))
    customers = cur.customers.select("customer_id", F.col("customer_unique_id").alias("shopper"), F.lpad(
        F.col("customer_zip_code_prefix").cast("string"), AREA_DIGITS[0], "0").alias("zip"))
    orders = cur.orders.join(customers, "customer_id").join(totals, "order_id", "left")
    work = TableStore(spark, new_run_dir(spark, "areas"))
    orders = work.replace("orders", orders.select(
        keyed_code(F.col("order_id"), secret).alias("order_code"), keyed_code(F.col("shopper"), secret).alias("shopper"),
        F.date_format("purchase_timestamp", "yyyy-MM").alias("month"), "order_status",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("order_value", F.lit(0)).cast("decimal(20,2)").alias("order_value"), "zip"))
    copy = widen_areas(orders, work).select("order_code", F.col("shopper").alias("shopper_code"), "month", "order_status",
                                            "items", "order_value", "area")
    # In order of their codes, so that the place of a row tells nothing about its order.
    return store.replace("orders", copy, range_by=["order_code"], sort_within=["order_code"])


# The copy's rows but for the two codes, which depend on the secret.
ANONYMOUS_ORDERS_SQL = CURATED_TABLES_SQL + """
, bought AS (
  SELECT o.order_id, c.customer_unique_id AS shopper, strftime(o.purchase_timestamp, '%Y-%m') AS month, o.order_status,
         lpad(c.customer_zip_code_prefix::VARCHAR, 5, '0') AS zip
  FROM orders o JOIN customers c USING (customer_id))
, five AS (SELECT zip FROM bought GROUP BY 1 HAVING count(DISTINCT shopper) >= 5)
, rest AS (SELECT * FROM bought WHERE zip NOT IN (FROM five))
, three AS (SELECT zip[:3] AS area FROM rest GROUP BY 1 HAVING count(DISTINCT shopper) >= 5)
, last AS (SELECT * FROM rest WHERE zip[:3] NOT IN (FROM three))
, one AS (SELECT zip[:1] AS area FROM last GROUP BY 1 HAVING count(DISTINCT shopper) >= 5)
, sums AS (SELECT order_id, count(*) AS items, sum(price) AS price FROM order_items GROUP BY 1)
SELECT month, order_status, coalesce(items, 0) AS items, coalesce(price, 0)::DECIMAL(20,2) AS order_value,
       CASE WHEN zip IN (FROM five) THEN zip WHEN zip[:3] IN (FROM three) THEN zip[:3]
            WHEN zip[:1] IN (FROM one) THEN zip[:1] END AS area
FROM bought LEFT JOIN sums USING (order_id)
"""
