"""Warehouse loads: stored tables equal the reference SQL, reruns and appends agree."""

from __future__ import annotations

import datetime as dt

import pytest
from comparing import assert_same_rows, duckdb_rows, spark_rows

from marketlake.plans import warehouse as W
from marketlake.plans.curated_sql import CURATED_TABLES_SQL

STORED = [
    ("product_category_name", W.curated_categories, "SELECT * FROM categories"),
    ("customers", W.curated_customers, "SELECT * FROM customers"),
    ("sellers", W.curated_sellers, "SELECT * FROM sellers"),
    ("orders", W.curated_orders, "SELECT * FROM orders"),
    ("order_items", W.curated_order_items, "SELECT * FROM order_items"),
    ("payments", W.curated_payments,
     "SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, "
     "json_extract(gateway_response, '$')::VARCHAR AS gateway_response, purchase_timestamp FROM payments"),
    ("geolocation", W.curated_geolocation,
     "SELECT *, {'x': geolocation_lng, 'y': geolocation_lat, 'srid': 4326} AS geom FROM geolocation"),
]


@pytest.mark.parametrize("name,job,select", STORED, ids=[s[0] for s in STORED])
def test_curated_tables_are_stored(spark, odd_dir, scratch, name, job, select):
    stored = job(spark, odd_dir, f"{scratch}/wh")
    assert_same_rows(stored, odd_dir, CURATED_TABLES_SQL + select)


def test_curated_products_and_promotions(spark, odd_dir, scratch):
    products = W.curated_products(spark, odd_dir, f"{scratch}/wh").drop("created_at")
    assert_same_rows(products, odd_dir, CURATED_TABLES_SQL + "SELECT * FROM products")
    promos = W.curated_promotions(spark, odd_dir, f"{scratch}/wh").selectExpr(
        "promotion_id", "product_id", "discount_rate", "duration_range.lower", "duration_range.upper",
        "duration_range.lower_inc", "duration_range.upper_inc")
    assert_same_rows(promos, odd_dir, CURATED_TABLES_SQL +
                     "SELECT promotion_id, product_id, discount_rate, starts_at, ends_at, TRUE, FALSE "
                     "FROM promotions_curated".replace("starts_at, ends_at", "starts_at AS lower, ends_at AS upper")
                     .replace("TRUE, FALSE", "TRUE AS lower_inc, FALSE AS upper_inc"))


def _quarantine_counts(folder):
    sql = CURATED_TABLES_SQL + """
    SELECT 'customers', (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM customers)
    UNION ALL SELECT 'sellers', (SELECT count(*) FROM shop_sellers) - (SELECT count(*) FROM sellers)
    UNION ALL SELECT 'geolocation', (SELECT count(*) FROM zip_geo
                                     WHERE length(geolocation_city) > 100 OR length(geolocation_state) > 10)
    UNION ALL SELECT 'orders', (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) - (SELECT count(*) FROM orders)
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM line_rows WHERE order_id IN (SELECT order_id FROM orders))
              - (SELECT count(*) FROM order_items)
    UNION ALL SELECT 'payments', (SELECT count(*) FROM payment_rows WHERE order_id IN (SELECT order_id FROM orders))
              - (SELECT count(*) FROM payments)
    """
    return dict(duckdb_rows(folder, sql)[1])


def test_build_warehouse_counts_and_rerun(spark, odd_dir, scratch):
    root = f"{scratch}/wh"
    fixed = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    summary = {r["table_name"]: r for r in W.build_warehouse(spark, odd_dir, root, fixed).collect()}
    counts = {r["table_name"]: r["row_count"] for r in W.warehouse_row_counts(spark, odd_dir).collect()}
    quarantined = _quarantine_counts(odd_dir)
    for name, raw_table in W.RAW_INPUT.items():
        _, n = duckdb_rows(odd_dir, f"SELECT count(*) FROM {raw_table}")
        assert summary[name]["rows_read"] == n[0][0]
        assert summary[name]["rows_written"] == counts[name]
        assert summary[name]["rows_quarantined"] == quarantined.get(name, 0), name
    store = W.TableStore(spark, root)
    described = store.describe().filter("table_name <> 'quarantine'").collect()
    assert {r["table_name"]: r["table_comment"] for r in described} == {t: W.TABLE_COMMENTS[t] for t in W.RAW_INPUT}
    before = {t: sorted(map(str, spark_rows(store.read(t)))) for t in W.RAW_INPUT}
    W.build_warehouse(spark, odd_dir, root, fixed)
    after = {t: sorted(map(str, spark_rows(store.read(t)))) for t in W.RAW_INPUT}
    assert before == after


def test_stopped_load_is_invisible(spark, odd_dir, scratch):
    root = f"{scratch}/wh"
    W.build_warehouse(spark, odd_dir, root)
    store = W.TableStore(spark, root)
    n = store.read("orders").count()
    # A write that is never committed, as after a stop midway.
    store.write_batch("orders", store.read("orders"), ["order_period"])
    assert store.read("orders").count() == n


def test_append_batch_equals_full_load(spark, sf001, scratch):
    full = {r["table_name"]: r["rows_written"] for r in W.build_warehouse(spark, sf001, f"{scratch}/a").collect()}
    appended = {r["table_name"]: r["rows_stored"]
                for r in W.append_warehouse_batch(spark, sf001, f"{scratch}/b").collect()}
    assert appended == full


def test_append_quarantines_keys_already_stored(spark, odd_dir, scratch):
    root = f"{scratch}/wh"
    W.append_warehouse_batch(spark, odd_dir, root)
    q = W.TableStore(spark, root).read("quarantine")
    exists = q.filter("table_name = 'orders' AND array_contains(rules, 'key_exists')").select("row_key")
    # Order ids whose header rows fall on both sides of the split: the later row must not overwrite.
    _, crossing = duckdb_rows(odd_dir, """
        SELECT order_id FROM (SELECT DISTINCT * FROM order_headers) GROUP BY order_id
        HAVING min(order_purchase_timestamp) < TIMESTAMPTZ '2018-01-01 00:00:00+00'
           AND max(order_purchase_timestamp) >= TIMESTAMPTZ '2018-01-01 00:00:00+00'""")
    stored_ids = {r[0] for r in exists.collect()}
    assert crossing and {r[0] for r in crossing} <= stored_ids


def test_write_orders_by_period(spark, odd_dir, scratch):
    assert_same_rows(W.write_orders_by_period(spark, odd_dir, f"{scratch}/wh"), odd_dir, W.WRITE_ORDERS_BY_PERIOD_SQL)


def test_read_orders_by_period_prunes_partitions(spark, odd_dir, scratch):
    df = W.read_orders_by_period(spark, odd_dir, warehouse_dir=f"{scratch}/wh")
    assert_same_rows(df, odd_dir, W.READ_ORDERS_BY_PERIOD_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_period" in plan
    a = W.read_orders_in_range(W.TableStore(spark, f"{scratch}/wh").read("orders"),
                               dt.datetime(2017, 3, 1), dt.datetime(2017, 6, 1))
    b = W.read_orders_in_range(W.TableStore(spark, f"{scratch}/wh").read("orders"),
                               dt.datetime(2017, 6, 1), dt.datetime(2017, 9, 1))
    assert sorted(map(str, spark_rows(a.unionByName(b)))) == sorted(map(str, spark_rows(df)))


def test_warehouse_row_counts(spark, sf001):
    assert_same_rows(W.warehouse_row_counts(spark, sf001), sf001, W.WAREHOUSE_ROW_COUNTS_SQL)


def test_csv_load_equals_parquet_load(spark, sf0001, scratch):
    import os

    import pyarrow.parquet as pq

    paths = {}
    for name in W.RAW_INPUT.values():
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet")).to_pandas()
        if "src_line" in table.columns:
            table = table.sort_values("src_line").drop(columns=["src_line"])
        path = f"{scratch}/csv/{name}.csv"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        table.to_csv(path, index=False)
        paths[name] = path
    fixed = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    from_csv = {r["table_name"]: tuple(r) for r in W.build_warehouse_from_csv(spark, paths, f"{scratch}/a", fixed).collect()}
    from_parquet = {r["table_name"]: tuple(r) for r in W.build_warehouse(spark, sf0001, f"{scratch}/b", fixed).collect()}
    assert from_csv == from_parquet
    a, b = W.TableStore(spark, f"{scratch}/a"), W.TableStore(spark, f"{scratch}/b")
    for name in W.RAW_INPUT:
        assert sorted(map(str, spark_rows(a.read(name)))) == sorted(map(str, spark_rows(b.read(name)))), name


def test_reports_on_stored_warehouse_equal_raw(spark, odd_dir, scratch):
    from marketlake.plans import reports as R
    from marketlake.plans.curated import Curated, StoredCurated
    from marketlake.sources.raw import RawTables

    root = f"{scratch}/wh"
    W.build_warehouse(spark, odd_dir, root)
    stored = StoredCurated(W.TableStore(spark, root))
    raw = Curated(RawTables(spark, odd_dir))
    for job in (R.product_quality_from, R.catalog_best_sellers_from, lambda c: R.top_payments_from(c.payments)):
        assert spark_rows(job(stored)) == spark_rows(job(raw))


def test_analytics_accept_stored_warehouse(spark, odd_dir, scratch):
    from marketlake.plans import analytics as A
    from marketlake.plans.curated import StoredCurated

    root = f"{scratch}/wh"
    W.build_warehouse(spark, odd_dir, root)
    stored = StoredCurated(W.TableStore(spark, root))
    for job in (A.monthly_sales, A.shopper_cohorts, A.top_sellers_per_state, A.order_payment_reconciliation):
        assert sorted(map(str, spark_rows(job(spark, stored)))) == sorted(map(str, spark_rows(job(spark, odd_dir))))


def test_reports_accept_stored_warehouse(spark, odd_dir, scratch):
    from marketlake.plans import reports as R
    from marketlake.plans.curated import StoredCurated

    root = f"{scratch}/wh"
    W.build_warehouse(spark, odd_dir, root)
    stored = StoredCurated(W.TableStore(spark, root))
    for job in (R.catalog_by_category, R.orders_by_city, R.top_payments, R.unsold_products):
        assert sorted(map(str, spark_rows(job(spark, stored)))) == sorted(map(str, spark_rows(job(spark, odd_dir))))
    shopper = R.most_frequent_shopper(W.RawTables(spark, odd_dir).shop_customers).collect()[0][0]
    a = R.order_tracking(spark, stored, shopper)
    b = R.order_tracking(spark, odd_dir, shopper)
    assert sorted(map(str, spark_rows(a))) == sorted(map(str, spark_rows(b)))


def test_register_views_for_sql(spark, sf0001, scratch):
    root = f"{scratch}/wh"
    summary = {r["table_name"]: r["rows_written"] for r in W.build_warehouse(spark, sf0001, root).collect()}
    names = W.TableStore(spark, root).register_views("wh_")
    assert set(names) == {f"wh_{t}" for t in list(W.RAW_INPUT) + ["quarantine"]}
    n = spark.sql("SELECT count(*) FROM wh_orders WHERE order_period IN ('2017_p1', '2017_p2')").collect()[0][0]
    total = spark.sql("SELECT count(*) FROM wh_orders").collect()[0][0]
    assert total == summary["orders"] and 0 < n <= total


def test_range_reads_equal_plain_filter(spark, odd_dir, scratch):
    from pyspark.sql import functions as F

    from marketlake.plans.curated import Curated
    from marketlake.sources.raw import RawTables

    root = f"{scratch}/wh"
    W.curated_orders(spark, odd_dir, root)
    stored = W.TableStore(spark, root).read("orders")
    plain = Curated(RawTables(spark, odd_dir)).orders
    utc = dt.timezone.utc
    ranges = [(dt.datetime(2016, 1, 1, tzinfo=utc), dt.datetime(2019, 1, 1, tzinfo=utc)),
              (dt.datetime(2017, 7, 1, tzinfo=utc), dt.datetime(2017, 7, 1, tzinfo=utc)),
              (dt.datetime(2015, 1, 1, tzinfo=utc), dt.datetime(2016, 6, 1, tzinfo=utc)),
              (dt.datetime(2018, 12, 31, tzinfo=utc), dt.datetime(2030, 1, 1, tzinfo=utc)),
              (dt.datetime(2017, 6, 30, 23, 59, 59, tzinfo=utc), dt.datetime(2017, 7, 1, 0, 0, 1, tzinfo=utc))]
    for start, end in ranges:
        got = W.read_orders_in_range(stored, start, end)
        want = plain.filter((F.col("purchase_timestamp") >= F.lit(start)) & (F.col("purchase_timestamp") < F.lit(end)))
        assert sorted(map(str, spark_rows(got))) == sorted(map(str, spark_rows(want)))
