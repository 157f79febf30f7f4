"""Jobs on stored tables, and CSV loads with values that don't fit."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import spark_rows
from marketlake import session
from marketlake.plans import analytics, curated, exports, reports, upkeep
from marketlake.plans import warehouse as W
from marketlake.plans.curated import ORDER_COLUMNS, StoredCurated
from marketlake.plans.documents import critical_reviews_named
from marketlake.sources.raw import RAW_SCHEMAS, CsvTables, FrameTables, RawTables


def rows_of(df):
    return sorted(map(str, spark_rows(df)))


def test_published_reports_equal_those_from_exports(spark, sf0001, scratch):
    counts = {r.report: r.row_count for r in upkeep.publish_warehouse_reports(spark, sf0001, scratch).collect()}
    store = W.TableStore(spark, scratch)
    jobs = [reports.catalog_by_category, reports.order_tracking, reports.orders_by_city, reports.product_quality,
            reports.top_payments, critical_reviews_named, analytics.active_promotions_at, analytics.promoted_item_sales,
            analytics.seller_review_scores]
    assert set(counts) == {job.__name__ for job in jobs}
    for job in jobs:
        expected = rows_of(job(spark, sf0001))
        assert rows_of(store.read(f"report_{job.__name__}")) == expected, job.__name__
        assert counts[job.__name__] == len(expected)
    described = upkeep.warehouse_data_dictionary(spark, sf0001, scratch).collect()
    assert {r.table_name for r in described} == set(W.TABLE_COMMENTS)
    assert ("orders", "purchase_timestamp", "timestamp") in {(r.table_name, r.column_name, r.column_type) for r in described}


def test_tracked_orders_are_found_without_shuffling_the_stored_tables(spark, scratch):
    # Made-up rows: an order without items, lines and payments without an order id, a repeated line.
    store, day = W.TableStore(spark, scratch), dt.datetime(2017, 1, 5, tzinfo=dt.timezone.utc)
    times = ", ".join(f"{c} timestamp" for c in ORDER_COLUMNS[3:8])
    for name, schema, rows in [
            ("customers", "customer_id string, customer_unique_id string", [("a", "A"), ("b", "B"), ("c", "A"), ("d", None)]),
            ("orders", f"order_id string, customer_id string, order_status string, {times}, order_period string",
             [(i, c, "shipped", *[day] * 5, "2017_p1") for i, c in ("1a", "2b", "3c", "4d", (None, "a"), ("5", None))]),
            ("order_items", "order_id string, purchase_timestamp timestamp, price int",
             [("1", day, 5), ("1", day, 5), ("2", day, 6), (None, day, 7), ("4", day, 8)]),
            ("payments", "order_id string, purchase_timestamp timestamp, payment_type string, payment_value int",
             [("1", day, "boleto", 10), ("2", day, None, 6), (None, day, "boleto", 7), ("4", day, "boleto", 8)])]:
        store.replace(name, spark.createDataFrame(rows, schema))
    tables, small = StoredCurated(store), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")  # a few rows fit, an overrated join does not
    try:
        tracked = reports.order_tracking(spark, tables, "A", materialize=True)
        assert "SortMergeJoin" not in tracked._jdf.queryExecution().executedPlan().toString()
        assert rows_of(tracked) == rows_of(reports.order_tracking(spark, tables, "A"))
        assert [(r.order_id, r.price, r.payment_value) for r in tracked.collect()] == [("1", 5, 10)] * 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)


def test_erased_shopper_is_gone_and_others_stay(spark, sf0001, scratch):
    first = {r.table_name: r for r in upkeep.erase_shopper_data(spark, sf0001, scratch).collect()}
    store, raw = W.TableStore(spark, scratch), RawTables(spark, sf0001)
    shopper = reports.most_frequent_shopper(raw.shop_customers)
    name = shopper.first()[0]
    ids = raw.shop_customers.filter(raw.shop_customers.customer_unique_id == name).select("customer_id")
    assert first["customers"].rows_erased == ids.count() > 0
    assert rows_of(store.read("customers")) == rows_of(
        W.curated_customers(spark, sf0001).filter(f"customer_unique_id <> '{name}'"))
    assert store.read("orders").join(ids, "customer_id").count() == 0
    again = upkeep.erase_shopper(store, shopper, ids).collect()
    assert {r.table_name: (r.rows_erased, r.rows_left) for r in again} == {t: (0, r.rows_left) for t, r in first.items()}


def test_erasing_does_not_shuffle_the_stored_tables(spark, scratch, monkeypatch):
    store, plans = W.TableStore(spark, scratch), {}
    for name, schema, rows in [
            ("customers", "customer_id string, customer_unique_id string", [("a", "A"), ("b", "B")]),
            ("orders", "order_id string, customer_id string, order_period string", [("1", "a", "2016"), ("2", "b", "2016")]),
            ("order_items", "order_id string", [("1",), ("2",), ("2",)]),
            ("payments", "order_id string", [("1",), ("1",), ("2",)]),
            ("review_docs", "customer struct<customer_id_pg: string>", [(("a",),)]),
            (W.QUARANTINE, "table_name string, row_json string", [("orders", '{"customer_id": "a"}')]),
            ("rejected_documents", "collection string, document string", [("review_docs", "{}")])]:
        store.replace(name, spark.createDataFrame(rows, schema))
    write = store.write_batch

    def noted(name, df, *args, **more):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(name, df, *args, **more)

    monkeypatch.setattr(store, "write_batch", noted)
    # The shopper's ids come out of a join, whose size Spark overrates.
    customers = store.read("customers")
    shopper = customers.groupBy("customer_unique_id").count().orderBy("customer_unique_id").limit(1).select("customer_unique_id")
    ids = customers.join(shopper, "customer_unique_id").select("customer_id")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")  # a few ids fit, an overrated join does not
    try:
        found = {tuple(r) for r in upkeep.erase_shopper(store, shopper, ids).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert found == {("customers", 1, 1), ("orders", 1, 1), ("order_items", 1, 2), ("payments", 2, 1), ("review_docs", 1, 0)}
    assert len(plans) == 7 and not [name for name, plan in plans.items() if "SortMergeJoin" in plan]


def test_later_export_updates_and_adds_orders(spark, scratch):
    def orders(*rows):
        t = dt.datetime(2017, 1, 5, tzinfo=dt.timezone.utc)
        return spark.createDataFrame(
            [(i, "c", status, t, None, None, None, t, "2017_p1") for i, status in rows],
            "order_id string, customer_id string, order_status string, purchase_timestamp timestamp, approved_at timestamp, "
            "delivered_carrier_date timestamp, delivered_customer_date timestamp, estimated_delivery_date timestamp, "
            "order_period string")

    store = W.TableStore(spark, scratch)
    store.replace("orders", orders(("gone from export", "shipped"), ("same", "shipped"), ("moved", "shipped")),
                  ["order_period"])
    export = orders(("same", "shipped"), ("moved", "delivered"), ("new", "created"))
    assert [tuple(r) for r in upkeep.merge_orders(store, export).collect()] == [("2017_p1", 1, 1, 2)]
    assert {r.order_id: r.order_status for r in store.read("orders").collect()} == {
        "gone from export": "shipped", "same": "shipped", "moved": "delivered", "new": "created"}
    assert [tuple(r) for r in upkeep.merge_orders(store, export).collect()] == [("2017_p1", 0, 0, 4)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_late_customers_release_their_orders(spark, sf0001, scratch, monkeypatch, folder):
    raw = RawTables(spark, sf0001.replace("sf0.001", folder))
    is_late = F.pmod(F.xxhash64("customer_id"), F.lit(3)) == 0
    frames = {name: raw.table(name) for name in W.RAW_INPUT.values()}
    late = raw.shop_customers.filter(is_late)
    frames["shop_customers"] = raw.shop_customers.filter(~F.coalesce(is_late, F.lit(False)))
    whole, store = W.TableStore(spark, f"{scratch}/whole"), W.TableStore(spark, f"{scratch}/late")
    W.load_into(whole, raw)
    W.load_into(store, FrameTables(spark, frames))
    names = ["customers", "orders", "order_items", "payments"]
    early = {name: store.read(name).count() for name in names}
    with monkeypatch.context() as stop:
        stop.setattr(store, "commit", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.add_late_customers(store, late, raw)
    assert {name: store.read(name).count() for name in names} == early
    first = {r.table_name: r for r in upkeep.add_late_customers(store, late, raw).collect()}
    again = {r.table_name: r for r in upkeep.add_late_customers(store, late, raw).collect()}
    for name in names:
        expected = rows_of(whole.read(name))
        assert rows_of(store.read(name)) == expected, name
        assert first[name].rows_before == early[name] < len(expected)
        assert first[name].rows_before + first[name].rows_added == again[name].rows_before == len(expected)
        assert again[name].rows_added == 0
        assert again[name].rows_quarantined == whole.read(W.QUARANTINE).filter(F.col("table_name") == name).count()
    assert rows_of(store.read(W.QUARANTINE)) == rows_of(whole.read(W.QUARANTINE))


def test_late_customers_read_each_order_export_once(spark, scratch, monkeypatch):
    # Made-up exports: repeated rows, an order id held by two orders, and orders, lines and payments without ids.
    day = dt.datetime(2017, 1, 5, tzinfo=dt.timezone.utc)
    times, price = [day] * 5, Decimal("5.00")
    rows = {
        "category_names": [], "zip_geo": [], "shop_products": [("p", None, None, None, None, 1.0, 1.0, 1.0, 1.0)],
        "shop_sellers": [("s", 1, "x", "SP")],
        "shop_customers": [("a", "A", 1, "x", "SP"), ("late", "B", 1, "x", "SP"), ("late", "B", 1, "x", "SP"),
                           ("faulty", None, 1, "x", "SP"), (None, "C", 1, "x", "SP")],
        "order_headers": [(order, customer, "shipped", *times) for order, customer in [
            ("1", "a"), ("2", "late"), ("2", "late"), ("3", "late"), ("3", "a"), (None, "late"), ("4", "faulty"), ("5", None)]],
        "order_lines": [(order, 1, product, "s", day, price, price) for order, product in [
            ("1", "p"), ("2", "p"), ("2", "p"), ("3", "p"), (None, "p"), ("4", "p"), ("5", None)]] + [
            ("2", 2, "unknown", None, day, price, None)],
        "order_payments": [(order, 1, kind, 1, price) for order, kind in [
            ("1", "boleto"), ("2", "boleto"), ("2", "boleto"), ("2", None), (None, "boleto"), ("5", "boleto")]],
    }
    for name, export in rows.items():
        spark.createDataFrame(export, RAW_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    raw = RawTables(spark, scratch)
    is_late = ~F.col("customer_id").eqNullSafe(F.lit("a"))
    early = {name: raw.table(name) for name in rows} | {"shop_customers": raw.shop_customers.filter(~is_late)}
    whole, store = W.TableStore(spark, f"{scratch}/whole"), W.TableStore(spark, f"{scratch}/late")
    W.load_into(whole, raw)
    W.load_into(store, FrameTables(spark, early))
    reads = Counter()

    def noted(df, *args):
        reads.update({name for name in rows for file in df.inputFiles() if f"/{name}.parquet/" in file})
        return session.stored(df, *args)

    monkeypatch.setattr(curated, "stored", noted)
    monkeypatch.setattr(upkeep, "stored", noted)
    found = {r.table_name: tuple(r)[1:] for r in upkeep.add_late_customers(store, raw.shop_customers.filter(is_late), raw).collect()}
    assert {name: reads[name] for name in rows if name.startswith("order_")} == {
        "order_headers": 1, "order_lines": 1, "order_payments": 1}
    for name in ["customers", "orders", "order_items", "payments", W.QUARANTINE]:
        assert rows_of(store.read(name)) == rows_of(whole.read(name)), name
    for name, (before, added, aside) in found.items():
        assert before + added == whole.read(name).count()
        assert aside == whole.read(W.QUARANTINE).filter(F.col("table_name") == name).count()


# Made-up export: a repeated line, a day that doesn't exist, a price beyond ten digits, the largest one that
# fits and one with too many decimals.
LINES = """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
a,1,p,s,2018-01-02 03:04:05,99999999.99,NA
a,1,p,s,2018-01-02 03:04:05,99999999.99,NA
b,1.0,p,,2018-02-30 00:00:00,5.00,1.00
c,2,p,s,2018-01-02 03:04:05,100000000.00,1.00
d,1,p,s,2018-01-02 03:04:05,1.239,1.2300
"""


def test_csv_values_that_do_not_fit(spark, scratch):
    path = f"{scratch}/lines.csv"
    with open(path, "w") as f:
        f.write(LINES)
    store = W.TableStore(spark, f"{scratch}/store")
    assert sorted(map(tuple, exports.load_order_lines(store, path).collect())) == [
        ("b|1.0", "shipping_limit_date", "2018-02-30 00:00:00"), ("c|2", "price", "100000000.00"),
        ("d|1", "price", "1.239")]
    kept = store.read("order_lines").collect()
    assert [(r.order_id, str(r.price), r.freight_value) for r in kept] == [("a", "99999999.99", None)]
    with pytest.raises(Exception, match="cannot hold the CSV value"):
        CsvTables(spark, {"order_lines": path}).order_lines.collect()


def test_column_profile(spark):
    rows = [(1, "é a", "x"), (2, "é a", None), (3, None, "")]
    found = exports.column_profile(spark.createDataFrame(rows, RAW_SCHEMAS["category_names"]), "t").collect()
    assert [tuple(r) for r in found] == [("t", "product_category_name", 3, 1, 1, 6),
                                         ("t", "product_category_name_english", 3, 1, 2, 1)]
