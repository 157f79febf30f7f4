"""Order documents with everything an order page shows, and the receipts printed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators.rows import stamp_rows, unwind
from marketlake.plans.curated import Curated
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.plans.reports import curated
from marketlake.session import new_run_dir
from marketlake.sources.store import TableStore

ITEM_FIELDS = ["order_item_id", "product_id", "seller_id", "price", "freight_value"]
PAYMENT_FIELDS = ["payment_sequential", "payment_type", "payment_installments", "payment_value"]
DOCUMENT = ["order_id", "order_status", "purchase_timestamp", "customer", "items", "payments", "items_total", "paid_total"]


def order_documents_from(cur: Curated) -> DataFrame:
    """One document per order with its customer, items and payments embedded, and both totals.

    Items and payments are gathered per order before they meet it, so no amount
    is repeated. An order has few of either, which bounds its arrays.
    """
    def gathered(rows: DataFrame, fields: list[str], name: str, amount: F.Column, total: str) -> DataFrame:
        return rows.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name),
                                            F.sum(amount).alias(total))

    nothing = F.lit(0)
    items = gathered(cur.order_items, ITEM_FIELDS, "items",
                     F.coalesce("price", nothing) + F.coalesce("freight_value", nothing), "items_total")
    payments = gathered(cur.payments, PAYMENT_FIELDS, "payments", F.coalesce("payment_value", nothing), "paid_total")
    customers = cur.customers.select("customer_id", F.struct(
        "customer_unique_id", F.col("customer_city").alias("city"), F.col("customer_state").alias("state")).alias("customer"))
    money = lambda total: F.coalesce(total, nothing).cast("decimal(20,2)").alias(total)
    return cur.orders.join(customers, "customer_id", "left").join(items, "order_id", "left").join(
        payments, "order_id", "left").select(
        *DOCUMENT[:4], F.coalesce("items", F.array()).alias("items"), F.coalesce("payments", F.array()).alias("payments"),
        money("items_total"), money("paid_total"))


def order_documents(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the order documents and replace the ``order_docs`` collection with them, each with its load time."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "documents"))
    return store.replace("order_docs", stamp_rows(order_documents_from(curated(spark, source_dir)), ts_col="loaded_at")).select(
        *DOCUMENT)


def order_receipts(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """The printed lines of every order's receipt, from the order documents alone.

    ``line`` reads '02 of 03' and ``product`` is short enough for a slip. An
    order without items has one row without them. ``monthly_rate`` is the paid
    total over its longest instalment plan, rounded half to even, so that
    rounding neither gains nor loses over many orders.
    """
    lines = unwind(order_documents(spark, source_dir, store_dir).withColumn("lines", C.array_length("items")), "items")
    amount = F.coalesce(F.col("items.price"), F.lit(0)) + F.coalesce(F.col("items.freight_value"), F.lit(0))
    months = F.greatest(F.array_max("payments.payment_installments"), F.lit(1))
    numbered = F.concat(C.padded_id("", "items.order_item_id", 2), F.lit(" of "), C.padded_id("", "lines", 2))
    return lines.select(
        "order_id", F.when(F.col("lines").isNotNull(), numbered).alias("line"),
        C.cut_text("items.product_id", 12).alias("product"),
        F.when(F.col("lines").isNotNull(), C.format_amount(amount)).alias("amount"),
        C.round_half_even(F.col("paid_total") / months, 2).cast("decimal(20,2)").alias("monthly_rate"))


ORDER_DOCUMENTS_SQL = CURATED_TABLES_SQL + """
, item_lists AS (
  SELECT order_id, list({order_item_id: order_item_id, product_id: product_id, seller_id: seller_id, price: price,
                         freight_value: freight_value} ORDER BY order_item_id) AS items,
         sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS total
  FROM order_items GROUP BY 1)
, payment_lists AS (
  SELECT order_id, list({payment_sequential: payment_sequential, payment_type: payment_type,
                         payment_installments: payment_installments, payment_value: payment_value}
                        ORDER BY payment_sequential) AS payments, sum(coalesce(payment_value, 0)) AS total
  FROM payments GROUP BY 1)
SELECT o.order_id, o.order_status, o.purchase_timestamp,
       CASE WHEN c.customer_id IS NOT NULL THEN {customer_unique_id: c.customer_unique_id, city: c.customer_city,
                                                 state: c.customer_state} END AS customer,
       coalesce(i.items, []) AS items, coalesce(p.payments, []) AS payments,
       coalesce(i.total, 0)::DECIMAL(20,2) AS items_total, coalesce(p.total, 0)::DECIMAL(20,2) AS paid_total
FROM orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN item_lists i ON i.order_id = o.order_id LEFT JOIN payment_lists p ON p.order_id = o.order_id
"""

ORDER_RECEIPTS_SQL = CURATED_TABLES_SQL + """
, counted AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS lines FROM order_items)
, paid AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS total, max(payment_installments) AS months FROM payments GROUP BY 1)
, rates AS (
  SELECT order_id, cents // n AS whole, 2 * (cents % n) - n AS over
  FROM (SELECT order_id, (100 * total)::BIGINT AS cents, greatest(months, 1) AS n FROM paid))
SELECT o.order_id, printf('%02d of %02d', i.order_item_id, i.lines) AS line, substr(i.product_id, 1, 12) AS product,
       CASE WHEN i.order_id IS NOT NULL
            THEN format('{:,.2f}', (coalesce(i.price, 0) + coalesce(i.freight_value, 0))::DOUBLE) END AS amount,
       ((coalesce(r.whole, 0) + CASE WHEN r.over > 0 OR (r.over = 0 AND r.whole % 2 = 1) THEN 1 ELSE 0 END) / 100)::DECIMAL(20,2)
         AS monthly_rate
FROM orders o LEFT JOIN counted i ON i.order_id = o.order_id LEFT JOIN rates r ON r.order_id = o.order_id
"""
