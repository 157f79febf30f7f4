"""Jobs on a stored warehouse: publish reports, apply order updates, erase a shopper, describe the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.rows import union_all
from marketlake.plans import analytics, reports
from marketlake.plans.curated import ORDER_COLUMNS, Curated, StoredCurated
from marketlake.plans.documents import critical_reviews_from, name_top_list
from marketlake.plans.extras import build_document_store
from marketlake.plans.warehouse import (
    PARTITION_BY, QUARANTINE, TABLE_COMMENTS, load_everything, load_into, open_store, quarantine_rows,
)
from marketlake.session import storage_root, stored
from marketlake.sources.raw import FrameTables, RawTables
from marketlake.sources.store import BATCH, TableStore


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


# ---- reports ------------------------------------------------------------------

def stored_reports(store: TableStore, shopper: str | None) -> dict[str, DataFrame]:
    """The standing reports over stored tables alone; ``shopper`` is the one whose orders are tracked."""
    spark, stored = store.spark, StoredCurated(store)
    tracked = reports.order_tracking(spark, stored, shopper, materialize=shopper is not None)
    return {
        "catalog_by_category": reports.catalog_by_category(spark, stored),
        "order_tracking": tracked if shopper is not None else tracked.limit(0),
        "orders_by_city": reports.orders_by_city(spark, stored),
        "product_quality": reports.product_quality(spark, stored),
        "top_payments": reports.top_payments(spark, stored),
        "critical_reviews_named": name_top_list(critical_reviews_from(store.read("review_docs")),
                                                store.read("product_docs")),
        "active_promotions_at": analytics.active_promotions_at(spark, stored),
        "promoted_item_sales": analytics.promoted_item_sales(spark, stored),
        "seller_review_scores": analytics.seller_review_scores(spark, stored),
    }


def publish_warehouse_reports(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the whole warehouse, then compute and store every standing report from it.

    Each report is a table ``report_<name>``; all are replaced together, so a
    reader never sees reports of two loads. Returns the rows stored per report.
    """
    store, raw = open_store(spark, warehouse_dir), RawTables(spark, source_dir)
    chosen = reports.most_frequent_shopper(raw.shop_customers).first()
    load_everything(store, raw)
    build_document_store(spark, source_dir, store.root)
    made = stored_reports(store, chosen["customer_unique_id"] if chosen else None)
    store.commit({f"report_{name}": store.write_batch(f"report_{name}", df) for name, df in made.items()})
    return union_all([row_count(store.read(f"report_{name}"), "row_count").select(
        F.lit(name).alias("report"), "row_count") for name in made])


def warehouse_data_dictionary(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every described warehouse table with its columns, read back from a store that is loaded first if empty."""
    store = open_store(spark, warehouse_dir)
    if not store.has_table("promotions"):
        load_everything(store, RawTables(spark, source_dir))
    return store.describe().filter(F.col("table_comment").isNotNull())


# ---- changes to stored rows -----------------------------------------------------

def merge_orders(store: TableStore, export: DataFrame) -> DataFrame:
    """Apply a later export of curated orders to the stored ones.

    An order of the export replaces the stored order of its id or is added; no
    order is deleted. Returns orders inserted, updated and unchanged per
    period. The new table is committed in one step, so after a stop a rerun
    starts from the old one, and applying an export twice changes nothing.
    """
    storage_root(store.spark)
    old = store.read("orders").select(F.struct(*ORDER_COLUMNS).alias("old"))
    new = export.select(F.struct(*ORDER_COLUMNS).alias("new"))
    change = (F.when(F.col("old").isNull(), "inserted")
              .when(F.col("new").isNull() | F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("updated"))
    merged = old.join(new, F.col("old.order_id").eqNullSafe(F.col("new.order_id")), "full").select(
        F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change").checkpoint()
    store.replace("orders", merged.drop("change"), PARTITION_BY["orders"], comment=TABLE_COMMENTS["orders"])
    return merged.groupBy("order_period").agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "updated", "unchanged")])


def add_late_customers(store: TableStore, late: DataFrame, raw: RawTables) -> DataFrame:
    """Load customers that arrive after their orders, and release what was set aside for want of them.

    ``late`` holds rows of the customer export, ``raw`` the order exports that
    the warehouse was loaded from. Orders set aside because their customer was
    unknown are judged again, with all rows that share their id, and so are
    their lines and payments. Afterwards tables and quarantine are as if the
    customers had been there from the start.

    Each order export is read once: the rows of these orders are stored for the
    rules. Only new rows are written, but for the quarantine, which is written
    anew. All is committed in one step, and a second run adds nothing. Returns
    per table the rows stored before, added, and now in quarantine.
    """
    storage_root(store.spark)
    stored_customers, aside = store.read("customers"), store.read(QUARANTINE)
    known = stored_customers.select("customer_id")
    cur = Curated(FrameTables(store.spark, {"shop_customers": late.join(known, "customer_id", "left_anti")}), materialize=True)

    in_orders, field = F.col("table_name") == "orders", lambda name: F.get_json_object("row_json", f"$.{name}")
    waiting = aside.filter(in_orders & F.array_contains("rules", "fk:customer_id")).select(
        field("order_id").alias("_id"), field("customer_id").alias("customer_id"))
    again = stored(waiting.join(cur.customers, "customer_id", "left_semi").select("_id").distinct(), "released-orders")

    def of_these(rows: DataFrame) -> DataFrame:
        return rows.join(again, F.col("order_id").eqNullSafe(F.col("_id")), "left_semi")

    # Several rules look at headers and lines.
    headers = stored(of_these(raw.order_headers), "released-headers")
    lines = stored(of_these(raw.order_lines), "released-lines")
    customers = stored_customers.unionByName(cur.customers)
    orders, bad_orders = cur._split_pair(cur._orders_flagged_from(headers, customers), list(ORDER_COLUMNS))
    items, bad_items = cur._split_pair(cur._items_flagged_from(
        lines, orders, store.read("products"), store.read("sellers")), cur.ITEM_COLUMNS)
    payments, bad_payments = cur._split_pair(cur._payments_flagged_from(of_these(raw.order_payments), orders),
                                             cur.PAYMENT_COLUMNS)
    new = {"customers": (cur.customers, cur.customers_quarantine), "orders": (orders, bad_orders()),
           "order_items": (items, bad_items()), "payments": (payments, bad_payments())}

    bad = {name: quarantine_rows(name, rows) for name, (_, rows) in new.items()}
    old = aside.join(again, in_orders & field("order_id").eqNullSafe(F.col("_id")), "left_anti")
    # Faulty customers are never stored, so a second run meets them again.
    old = old.join(bad["customers"].select("table_name", "row_json").distinct(), ["table_name", "row_json"],
                   "left_anti").select(*aside.columns)
    writes = {name: store.write_batch(name, ok, PARTITION_BY.get(name, ()), comment=TABLE_COMMENTS[name])
              for name, (ok, _) in new.items()}
    writes[QUARANTINE] = store.write_batch(QUARANTINE, union_all([old, *bad.values()]), ["table_name"])
    store.commit(writes, append=list(new))

    is_new = lambda name: F.col(BATCH) == writes[name]
    counts = union_all([store.read(name, keep_batch=True).agg(
        F.count_if(~is_new(name)).alias("rows_before"), F.count_if(is_new(name)).alias("rows_added")).select(
        F.lit(name).alias("table_name"), "rows_before", "rows_added") for name in new])
    now_aside = store.read(QUARANTINE).groupBy("table_name").agg(F.count(F.lit(1)).alias("_aside"))
    return counts.join(now_aside, "table_name", "left").select(
        "table_name", "rows_before", "rows_added", F.coalesce("_aside", F.lit(0)).alias("rows_quarantined"))


def erase_shopper(store: TableStore, shopper: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Erase a shopper's rows from the stored tables, the review documents and the rows set aside by rules.

    ``shopper`` holds the ``customer_unique_id`` in one row, ``customer_ids``
    every ``customer_id`` of that shopper. All tables change in one commit, and
    a second run erases nothing. Returns rows erased and left per table.

    The store never deletes files: earlier batches still hold the rows until
    whoever keeps the storage removes those folders.
    """
    storage_root(store.spark)
    # Stored, so that their real size is known and the large tables are not shuffled to meet a few ids.
    ids = stored(customer_ids.select(F.col("customer_id").alias("_id")).distinct(), "erased-customers")
    before = {name: store.read(name) for name in ("customers", "orders", "order_items", "payments", "review_docs")}
    order_ids = stored(before["orders"].join(ids, F.col("customer_id") == F.col("_id"), "left_semi").select(
        F.col("order_id").alias("_id")), "erased-orders")

    def without(df: DataFrame, key: F.Column, gone: DataFrame) -> DataFrame:
        return df.join(gone, key == F.col("_id"), "left_anti")

    row, document = (lambda key: F.get_json_object("row_json", f"$.{key}")), F.col("document")
    aside = without(store.read(QUARANTINE), F.when(F.col("table_name").isin("customers", "orders"), row("customer_id")), ids)
    aside = without(aside, F.when(F.col("table_name").isin("order_items", "payments"), row("order_id")), order_ids)
    rejected = F.when(F.col("collection") == "review_docs", F.get_json_object(document, "$.customer.customer_id_pg"))
    after = {
        "customers": without(before["customers"], F.col("customer_unique_id"), F.broadcast(shopper.toDF("_id"))),
        "orders": without(before["orders"], F.col("customer_id"), ids),
        "order_items": without(before["order_items"], F.col("order_id"), order_ids),
        "payments": without(before["payments"], F.col("order_id"), order_ids),
        "review_docs": without(before["review_docs"], F.col("customer.customer_id_pg"), ids),
        QUARANTINE: aside,
        "rejected_documents": without(store.read("rejected_documents"), rejected, ids),
    }
    partitions = PARTITION_BY | {QUARANTINE: ["table_name"], "rejected_documents": ["collection"]}
    store.commit({name: store.write_batch(name, df, partitions.get(name, ()), comment=TABLE_COMMENTS.get(name))
                  for name, df in after.items()})
    counts = union_all([
        row_count(df, "n").select(F.lit(name).alias("table_name"), F.lit(kept).alias("kept"), "n")
        for name in before for df, kept in ((before[name], False), (store.read(name), True))])
    left = F.sum(F.when(F.col("kept"), F.col("n")))
    return counts.groupBy("table_name").agg(
        (F.sum(F.when(~F.col("kept"), F.col("n"))) - left).alias("rows_erased"), left.alias("rows_left"))


def erase_shopper_data(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Erase the shopper with the most customer rows from a freshly loaded warehouse and its documents."""
    store, raw = open_store(spark, warehouse_dir), RawTables(spark, source_dir)
    load_into(store, raw)
    build_document_store(spark, source_dir, store.root)
    shopper = reports.most_frequent_shopper(raw.shop_customers)
    ids = raw.shop_customers.join(F.broadcast(shopper), "customer_unique_id").select("customer_id")
    return erase_shopper(store, shopper, ids)
