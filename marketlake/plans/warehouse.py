"""Warehouse loads: write the curated tables, quarantine bad rows, append later batches.

A load builds every curated table lazily, counts rows read, written and
quarantined in one Spark job (the validation pass, with the rule passes cached
so the writes reuse them), writes every table and the quarantine as new
batches of a ``TableStore``, and commits them together. A reader therefore
sees either the whole load or none of it, a stopped load leaves nothing
visible, and a rerun commits an identical new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators.rows import rules_array, union_all, with_reference_flag
from marketlake.plans.curated import ORDER_COLUMNS, RULES, Curated
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.plans.documents import product_documents_from, review_documents_from
from marketlake.session import new_run_dir, storage_root
from marketlake.sources.raw import CsvTables, FrameTables, RawTables
from marketlake.sources.store import TableStore

# Warehouse table -> the raw export it is loaded from.
RAW_INPUT = {
    "product_category_name": "category_names",
    "products": "shop_products",
    "customers": "shop_customers",
    "sellers": "shop_sellers",
    "geolocation": "zip_geo",
    "orders": "order_headers",
    "order_items": "order_lines",
    "payments": "order_payments",
}

# Row key of each table's quarantined rows.
QUARANTINE_KEYS = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "geolocation": ("src_line",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "promotions": ("promotion_id",),
}

# Descriptions stored with the tables.
TABLE_COMMENTS = {
    "product_category_name": "Tabla maestra de traducción de categorías de productos.",
    "products": "Tabla maestra transaccional de productos.",
    "customers": "Clientes asociados a órdenes de compra.",
    "sellers": "Vendedores asociados a productos de la plataforma.",
    "geolocation": "Catálogo de coordenadas geográficas para análisis espacial.",
    "promotions": "Gestión de descuentos temporales aplicables a productos.",
    "orders": "Tabla transaccional central de pedidos, particionada por purchase_timestamp.",
    "order_items": "Detalle de productos contenidos en cada pedido.",
    "payments": "Transacciones financieras y metadatos de pasarela en JSONB.",
}

PARTITION_BY = {"orders": ["order_period"]}
QUARANTINE = "quarantine"


def open_store(spark: SparkSession, warehouse_dir: str | None, name: str = "warehouse") -> TableStore:
    return TableStore(spark, warehouse_dir or new_run_dir(spark, name))


# The properties of ``Curated`` that hold each warehouse table; those with load rules also have a "_quarantine" one.
TABLE_SOURCES = {
    "product_category_name": "categories", "products": "products", "customers": "customers", "sellers": "sellers",
    "geolocation": "geolocation", "orders": "orders", "order_items": "order_items", "payments": "payments",
    "promotions": "promotions",
}


def curated_table(cur: Curated, table: str) -> tuple[DataFrame, DataFrame | None]:
    """One warehouse table with its quarantined rows (None where no rule quarantines); no other table is built."""
    source = TABLE_SOURCES[table]
    return getattr(cur, source), getattr(cur, f"{source}_quarantine", None)


def curated_tables(cur: Curated) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """Every table of the relational load with its quarantined rows."""
    return {name: curated_table(cur, name) for name in TABLE_SOURCES if name in RAW_INPUT}


def quarantine_rows(table: str, bad: DataFrame) -> DataFrame:
    """Quarantined rows in one shape: table, first rule, all rules, row key and the row as JSON."""
    data_cols = [c for c in bad.columns if c != RULES]
    return bad.select(
        F.lit(table).alias("table_name"),
        F.col(RULES)[0].alias("rule"),
        F.col(RULES).alias("rules"),
        C.key_text(*QUARANTINE_KEYS[table]).alias("row_key"),
        F.to_json(F.struct(*data_cols), {"ignoreNullFields": "false"}).alias("row_json"),
    )



def _metric(df: DataFrame, table: str, metric: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(table).alias("table_name"), F.lit(metric).alias("metric"), "value")


def _pivot_metrics(parts: list[DataFrame], metrics: list[str]) -> DataFrame:
    """Turn (table_name, metric, value) rows into one row per table with a column per metric."""
    return union_all(parts).groupBy("table_name").agg(*[
        F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("long").alias(m)
        for m in metrics])


def write_load(store: TableStore, tables: dict[str, tuple[DataFrame, DataFrame | None]],
               mode: str = "replace") -> None:
    """Write every table and the quarantine as new batches, then commit them together."""
    writes = {}
    for name, (ok, _) in tables.items():
        writes[name] = store.write_batch(name, ok, PARTITION_BY.get(name, ()), comment=TABLE_COMMENTS.get(name))
    bad = [quarantine_rows(name, b) for name, (_, b) in tables.items() if b is not None]
    writes[QUARANTINE] = store.write_batch(QUARANTINE, union_all(bad), ["table_name"])
    store.commit(writes, mode)


def stored_summary(store: TableStore, raw: RawTables, names) -> DataFrame:
    """Counts of a committed load, read back from the store."""
    parts = [store.read(QUARANTINE).groupBy("table_name").agg(F.count(F.lit(1)).alias("value")).select(
        "table_name", F.lit("rows_quarantined").alias("metric"), "value")]
    for name in names:
        parts.append(_metric(raw.table(RAW_INPUT[name]), name, "rows_read"))
        parts.append(_metric(store.read(name), name, "rows_written"))
    return _pivot_metrics(parts, ["rows_read", "rows_written", "rows_quarantined"])


def build_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Full relational load of eight raw exports into a new warehouse version.

    Returns rows read, written and quarantined per table, read back from what
    was stored.
    """
    raw = RawTables(spark, source_dir)
    store = open_store(spark, warehouse_dir)
    return load_into(store, raw, load_time)


def build_warehouse_from_csv(spark: SparkSession, csv_paths: dict[str, str], warehouse_dir: str | None = None,
                             load_time: dt.datetime | None = None) -> DataFrame:
    """The full relational load from headed CSV exports (one path per raw table name)."""
    return load_into(open_store(spark, warehouse_dir), CsvTables(spark, csv_paths), load_time)


def load_into(store: TableStore, raw: RawTables, load_time: dt.datetime | None = None) -> DataFrame:
    cur = Curated(raw, load_time or dt.datetime.now(dt.timezone.utc), materialize=True)
    # Nothing written is seen before all tables are committed together.
    write_load(store, curated_tables(cur))
    return stored_summary(store, raw, RAW_INPUT)


def load_everything(store: TableStore, raw: RawTables, load_time: dt.datetime | None = None) -> None:
    """The full load with promotions and the reviews as exported, so that every report can run on stored tables."""
    cur = Curated(raw, load_time or dt.datetime.now(dt.timezone.utc), materialize=True)
    tables = {name: curated_table(cur, name) for name in TABLE_SOURCES}
    write_load(store, tables | {"order_reviews": (raw.order_reviews, None)})


def write_curated_table(spark: SparkSession, source_dir: str, table: str,
                        warehouse_dir: str | None = None) -> DataFrame:
    """Write one curated table (and its quarantined rows) and return the stored rows."""
    raw = RawTables(spark, source_dir)
    store = open_store(spark, warehouse_dir)
    cur = Curated(raw, dt.datetime.now(dt.timezone.utc), materialize=True)
    ok, bad = curated_table(cur, table)
    writes = {table: store.write_batch(table, ok, PARTITION_BY.get(table, ()))}
    if bad is not None:
        writes[QUARANTINE] = store.write_batch(QUARANTINE, quarantine_rows(table, bad), ["table_name"])
    store.commit(writes, "replace")
    return store.read(table)


def curated_categories(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Category translations: the first export line per category code."""
    return write_curated_table(spark, source_dir, "product_category_name", warehouse_dir)


def curated_products(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Products with SKU, integer weight and dimensions array."""
    return write_curated_table(spark, source_dir, "products", warehouse_dir)


def curated_customers(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Customers, with rows breaking not-null or length rules quarantined."""
    return write_curated_table(spark, source_dir, "customers", warehouse_dir)


def curated_sellers(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sellers, with rows breaking not-null or length rules quarantined."""
    return write_curated_table(spark, source_dir, "sellers", warehouse_dir)


def curated_geolocation(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """One point per zip prefix (first export line), with a point geometry."""
    return write_curated_table(spark, source_dir, "geolocation", warehouse_dir)


def curated_orders(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Orders with renamed timestamps and period label, stored partitioned by period."""
    return write_curated_table(spark, source_dir, "orders", warehouse_dir)


def curated_order_items(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Order items with their order's purchase time; bad lines quarantined."""
    return write_curated_table(spark, source_dir, "order_items", warehouse_dir)


def curated_payments(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Payments with purchase time and gateway JSON; bad rows quarantined."""
    return write_curated_table(spark, source_dir, "payments", warehouse_dir)


def curated_promotions(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Promotions with a half-open duration range; bad rates, periods and products quarantined."""
    return write_curated_table(spark, source_dir, "promotions", warehouse_dir)


# ---- incremental loads ---------------------------------------------------------

APPEND_TABLES = ("orders", "order_items", "payments")


def split_by_purchase_time(raw: RawTables, cutoff: dt.datetime) -> tuple[FrameTables, FrameTables]:
    """Two batches of an export: orders purchased before ``cutoff`` with their lines and
    payments (plus every dimension table), then all remaining orders, lines and payments."""
    headers = raw.order_headers
    is_early = F.coalesce(F.col("order_purchase_timestamp") < C.ts_lit(cutoff), F.lit(False))
    early = headers.filter(is_early)
    early_ids = early.select("order_id").distinct()
    frames_one = {name: raw.table(name) for name in set(RAW_INPUT.values())}
    frames_one["order_headers"] = early
    frames_one["order_lines"] = raw.order_lines.join(early_ids, "order_id", "left_semi")
    frames_one["order_payments"] = raw.order_payments.join(early_ids, "order_id", "left_semi")
    frames_two = {
        "order_headers": headers.filter(~is_early),
        "order_lines": raw.order_lines.join(early_ids, "order_id", "left_anti"),
        "order_payments": raw.order_payments.join(early_ids, "order_id", "left_anti"),
    }
    return FrameTables(raw.spark, frames_one), FrameTables(raw.spark, frames_two)


def _with_stored_key_rule(flagged: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Add rule 'key_exists' to rows whose key is already stored; stored keys are unique."""
    marked = with_reference_flag(flagged, keys, stored.select(*keys), name="_stored")
    return marked.withColumn(RULES, F.concat(RULES, rules_array(("key_exists", F.col("_stored"))))).drop("_stored")


def _with_stored_key_rule_pair(pair, stored: DataFrame, keys: list[str]):
    """The same rule on both halves of a flagged (rows, shared-rows builder) pair; the second may be missing."""
    rows, build_shared = pair
    return (_with_stored_key_rule(rows, stored, keys),
            build_shared and (lambda: _with_stored_key_rule(build_shared(), stored, keys)))


def append_batch(store: TableStore, batch: FrameTables) -> None:
    """Append orders, lines and payments of a later batch to a stored warehouse.

    Keys and references are judged against the stored rows plus the batch; a
    row whose key is already stored is quarantined, never overwritten.
    """
    cur = Curated(batch, materialize=True)
    stored_orders = store.read("orders")
    stored_customers = store.read("customers")
    stored_products = store.read("products")
    stored_sellers = store.read("sellers")
    orders_pair = _with_stored_key_rule_pair(cur._orders_flagged_from(batch.order_headers, stored_customers),
                                             stored_orders, ["order_id"])
    new_orders, bad_orders = cur._split_pair(orders_pair, list(ORDER_COLUMNS))
    bad_orders = bad_orders()
    known = stored_orders.select("order_id", "purchase_timestamp").unionByName(
        new_orders.select("order_id", "purchase_timestamp"))
    items_pair = _with_stored_key_rule_pair(
        cur._items_flagged_from(batch.order_lines, known, stored_products, stored_sellers),
        store.read("order_items"), ["order_id", "order_item_id"])
    new_items, bad_items = cur._split_pair(items_pair, Curated.ITEM_COLUMNS)
    bad_items = bad_items()
    pays_pair = _with_stored_key_rule_pair(cur._payments_flagged_from(batch.order_payments, known),
                                           store.read("payments"), ["order_id", "payment_sequential"])
    new_pays, bad_pays = cur._split_pair(pays_pair, Curated.PAYMENT_COLUMNS)
    bad_pays = bad_pays()
    tables = {"orders": (new_orders, bad_orders), "order_items": (new_items, bad_items),
              "payments": (new_pays, bad_pays)}
    write_load(store, tables, mode="append")


def append_warehouse_batch(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                           cutoff: dt.datetime = dt.datetime(2018, 1, 1, tzinfo=C.UTC)) -> DataFrame:
    """Load orders purchased before ``cutoff`` as a full load, then append the rest.

    Returns the stored row count of every warehouse table after the append.
    """
    raw = RawTables(spark, source_dir)
    store = open_store(spark, warehouse_dir)
    first, second = split_by_purchase_time(raw, cutoff)
    load_into(store, first)
    append_batch(store, second)
    return union_all([store.read(name).agg(F.count(F.lit(1)).alias("rows_stored")).select(
        F.lit(name).alias("table_name"), "rows_stored") for name in RAW_INPUT])


# ---- period partitions ---------------------------------------------------------

def write_orders_by_period(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Route distinct order header rows into the four purchase-period partitions.

    Rows in no period are kept out of the table and reported as the row with
    a null period; every period is reported, with 0 when empty.
    """
    store = open_store(spark, warehouse_dir)
    headers = RawTables(spark, source_dir).order_headers.distinct().withColumn(
        "order_period", C.order_period("order_purchase_timestamp"))
    storage_root(spark)
    headers = headers.checkpoint(eager=True)
    stored = store.replace("orders_by_period", headers.filter(F.col("order_period").isNotNull()), ["order_period"])
    rejected_count = headers.filter(F.col("order_period").isNull()).agg(
        F.count(F.lit(1)).alias("orders")).collect()[0]["orders"]
    periods = spark.createDataFrame([(label,) for label, _, _ in C.ORDER_PERIODS], "order_period string")
    counts = stored.groupBy("order_period").agg(F.count(F.lit(1)).alias("orders"))
    per_period = periods.join(counts, "order_period", "left").select(
        "order_period", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
    return per_period.unionByName(spark.range(1).select(F.lit(None).cast("string").alias("order_period"),
                                                         F.lit(rejected_count).cast("long").alias("orders")))


def read_orders_in_range(orders: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Stored orders with ``start <= purchase_timestamp < end``, reading only overlapping periods."""
    periods = C.periods_overlapping(start, end)
    return orders.filter(F.col("order_period").isin(periods)).filter(
        (F.col("purchase_timestamp") >= C.ts_lit(start)) & (F.col("purchase_timestamp") < C.ts_lit(end)))


def read_orders_by_period(spark: SparkSession, source_dir: str,
                          start: dt.datetime = dt.datetime(2017, 3, 1, tzinfo=C.UTC),
                          end: dt.datetime = dt.datetime(2017, 9, 1, tzinfo=C.UTC),
                          warehouse_dir: str | None = None) -> DataFrame:
    """Curated orders of a purchase-time range, read back from the period-partitioned table.

    Without a stored warehouse, the curated orders are stored first.
    """
    store = open_store(spark, warehouse_dir)
    if not store.has_table("orders"):
        curated_orders(spark, source_dir, store.root)
    return read_orders_in_range(store.read("orders"), start, end).select(*ORDER_COLUMNS)


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each warehouse table and document collection, in one job."""
    raw = RawTables(spark, source_dir)
    cur = Curated(raw)
    frames = {name: ok for name, (ok, _) in curated_tables(cur).items()}
    frames["product_docs"] = product_documents_from(raw.shop_products)
    frames["review_docs"] = review_documents_from(raw)
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in frames.items()])


WAREHOUSE_ROW_COUNTS_SQL = CURATED_TABLES_SQL + """
SELECT 'product_category_name' AS table_name, count(*) AS row_count FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'geolocation', count(*) FROM geolocation
UNION ALL SELECT 'orders', count(*) FROM orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'product_docs', count(*) FROM product_documents
UNION ALL SELECT 'review_docs', count(*) FROM review_documents
"""

READ_ORDERS_BY_PERIOD_SQL = CURATED_TABLES_SQL + """
SELECT * FROM orders
WHERE purchase_timestamp >= TIMESTAMPTZ '2017-03-01 00:00:00+00' AND purchase_timestamp < TIMESTAMPTZ '2017-09-01 00:00:00+00'
"""

WRITE_ORDERS_BY_PERIOD_SQL = """
WITH h AS (
  SELECT CASE WHEN order_purchase_timestamp >= TIMESTAMPTZ '2016-01-01 00:00:00+00'
               AND order_purchase_timestamp < TIMESTAMPTZ '2017-01-01 00:00:00+00' THEN '2016'
              WHEN order_purchase_timestamp >= TIMESTAMPTZ '2017-01-01 00:00:00+00'
               AND order_purchase_timestamp < TIMESTAMPTZ '2017-07-01 00:00:00+00' THEN '2017_p1'
              WHEN order_purchase_timestamp >= TIMESTAMPTZ '2017-07-01 00:00:00+00'
               AND order_purchase_timestamp < TIMESTAMPTZ '2018-01-01 00:00:00+00' THEN '2017_p2'
              WHEN order_purchase_timestamp >= TIMESTAMPTZ '2018-01-01 00:00:00+00'
               AND order_purchase_timestamp < TIMESTAMPTZ '2019-01-01 00:00:00+00' THEN '2018' END AS order_period
  FROM (SELECT DISTINCT * FROM order_headers)
)
SELECT p.order_period, count(h.order_period) AS orders
FROM (VALUES ('2016'), ('2017_p1'), ('2017_p2'), ('2018')) p(order_period)
LEFT JOIN h ON h.order_period = p.order_period GROUP BY 1
UNION ALL SELECT NULL, count(*) FROM h WHERE order_period IS NULL
"""
