"""Small hand-built inputs that pin boundary semantics of the operators and reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators.rows import first_by, split_key_conflicts, top_k_per_group
from marketlake.plans import documents, reports
from marketlake.plans.curated import ORDER_COLUMNS, Curated
from marketlake.sources.raw import RAW_SCHEMAS, FrameTables, read_csv_export

UTC = dt.timezone.utc


def frames(spark, **tables):
    """Raw tables for a test: given rows for some tables, empty frames for the rest."""
    out = {}
    for name, schema in RAW_SCHEMAS.items():
        out[name] = spark.createDataFrame(tables.get(name, []), schema)
    return FrameTables(spark, out)


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def test_csv_export_reader(spark, scratch):
    from pyspark.sql import types as T

    # Made-up export text: BOM, quoted line break, doubled quote, leading-zero zip, NA cell, reordered columns.
    path = f"{scratch}/customers.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('﻿customer_city,customer_id,customer_zip_code_prefix\n')
        fh.write('"sao\npaulo",c1,01037\n')
        fh.write('"rio ""de"" janeiro",c2,NA\n')
    schema = T.StructType([T.StructField("customer_id", T.StringType()),
                           T.StructField("customer_zip_code_prefix", T.IntegerType()),
                           T.StructField("customer_city", T.StringType())])
    rows = sorted(tuple(r) for r in read_csv_export(spark, path, schema).collect())
    assert rows == [("c1", 1037, "sao\npaulo"), ("c2", None, 'rio "de" janeiro')]


def test_period_labels_are_half_open(spark):
    df = spark.createDataFrame([(ts(2017, 7, 1),), (ts(2017, 6, 30, 23, 59, 59),), (ts(2019, 1, 1),),
                                (ts(2016, 1, 1),), (ts(2015, 12, 31, 23, 59, 59),)], "t timestamp")
    got = [r[0] for r in df.select(C.order_period("t")).collect()]
    assert got == ["2017_p2", "2017_p1", None, "2016", None]
    assert C.periods_overlapping(ts(2017, 3, 1), ts(2017, 9, 1)) == ["2017_p1", "2017_p2"]
    assert C.periods_overlapping(ts(2017, 7, 1), ts(2017, 7, 1, 0, 0, 1)) == ["2017_p2"]


def test_first_by_keeps_whole_first_row(spark):
    df = spark.createDataFrame([(3, "k", "c"), (1, "k", None), (2, "k", "b"), (5, None, "x"), (4, None, "y")],
                               "line bigint, key string, value string")
    got = sorted((tuple(r) for r in first_by(df, ["key"], "line").collect()), key=str)
    assert got == sorted([(1, "k", None), (4, None, "y")], key=str)


def test_sku_collision_and_truncation(spark):
    df = spark.createDataFrame([("abcdef12aa", None, 19.9, 3.0, None), ("abcdef12bb", -1.0, 2000.0, 2000.0, 2000.0)],
                               "id string, w double, l double, h double, wd double")
    rows = df.select(C.make_sku("id").alias("sku"), C.trunc_int_or_zero("w").alias("w"),
                     C.pack_dimensions("wd", "l", "h").alias("d")).collect()
    assert [r["sku"] for r in rows] == ["SKU-ABCDEF12", "SKU-ABCDEF12"]
    assert rows[0]["w"] == 0 and rows[1]["w"] == -1
    assert rows[0]["d"] == [0, 19, 3]
    vol = df.select(C.packed_volume(C.pack_dimensions("wd", "l", "h")).alias("v")).collect()
    assert vol[1]["v"] == 8_000_000_000


def test_array_item_is_one_based_and_null_outside(spark):
    df = spark.createDataFrame([([10, 20, 30],)], "a array<int>")
    got = df.select(*[C.array_item("a", i).alias(f"p{i}") for i in (0, -1, 1, 3, 4)]).collect()[0]
    assert tuple(got) == (None, None, 10, 30, None)
    empty = spark.createDataFrame([([],)], "a array<int>").select(C.array_length("a")).collect()[0][0]
    assert empty is None


def test_box_excludes_edges_and_nulls(spark):
    df = spark.createDataFrame([(-47.5, -23.5), (-46.5, -23.5), (None, -23.5), (-46.5, -23.0)], "x double, y double")
    got = [r[0] for r in df.select(C.strictly_inside_box("x", "y", -47.5, -24.0, -46.0, -23.0)).collect()]
    assert got == [False, True, None, False]


def _order(oid, cust, status="delivered", bought=ts(2017, 5, 1), delivered=None, estimate=None):
    return (oid, cust, status, bought, bought, bought, delivered, estimate)


def test_reports_on_hand_built_orders(spark):
    # Made-up marketplace rows for the test.
    customers = [("c1", "u1", 1000, "sp", "SP"), ("c2", "u1", 1000, "sp", "SP"), ("c3", "u2", 1001, "rj", "RJ")]
    sellers = [("s1", 1000, "sp", "SP")]
    products = [(pid, "cama", 1, 1, 1, 500.0, 20.0, 20.0, 20.0) for pid in ("p5", "p6", "pA")]
    headers = [
        _order("o1", "c1", delivered=ts(2017, 5, 10), estimate=ts(2017, 5, 10)),   # equal: not late
        _order("o2", "c2", delivered=ts(2017, 5, 20), estimate=ts(2017, 5, 10)),   # late
        _order("o3", "c3", delivered=None, estimate=ts(2017, 5, 10)),             # no delivery: not late
        _order("o4", "c2", status="shipped"),                                      # no items or payments
    ]
    lines = []
    lines += [("o1", i, "p5", "s1", ts(2017, 5, 2), Decimal("10.00"), Decimal("1.00")) for i in range(1, 6)]
    lines += [("o2", i, "p6", "s1", ts(2017, 5, 2), Decimal("0.00"), Decimal("1.00")) for i in range(1, 4)]
    lines += [("o3", i, "p6", "s1", ts(2017, 5, 2), Decimal("5.00"), Decimal("0.05")) for i in range(1, 4)]
    lines += [("o2", 9, "p6", "s1", ts(2017, 5, 2), Decimal("5.00"), Decimal("0.05"))] * 2   # exact repeat
    payments = [("o2", 1, "credit_card", 3, Decimal("300.01")), ("o2", 2, "voucher", 1, Decimal("300.00")),
                ("o1", 1, "credit_card", 2, Decimal("300.00")), ("o2", 3, "boleto", 1, Decimal("1.00"))]
    raw = frames(spark, shop_customers=customers, shop_sellers=sellers, shop_products=products,
                 order_headers=headers, order_lines=lines, order_payments=payments)
    cur = Curated(raw)

    quality = {r["product_id"]: r for r in reports.product_quality_from(cur).collect()}
    assert set(quality) == {"p6"}                       # p5 has exactly five items: out
    assert quality["p6"]["items_vendidos"] == 7          # repeat counted once
    assert quality["p6"]["entregas_con_retraso"] == 4    # o2's four lines only
    ratios = [100.0] * 3 + [0.05 / 5.01] * 4
    assert abs(quality["p6"]["ratio_costo_envio"] - sum(ratios) / 7) < 1e-12

    top = reports.top_payments_from(cur.payments).collect()
    assert [(r["order_id"], r["cuotas_solicitadas"], r["pasarela_utilizada"]) for r in top] == [
        ("o2", "3", "default_gateway")]

    items = cur.order_items.filter("order_id = 'o2'").count()
    pays = cur.payments.filter("order_id = 'o2'").count()
    assert (items, pays) == (4, 3)


def test_order_tracking_fans_out_items_and_payments(spark, scratch):
    customers = [("c1", "u1", 1000, "sp", "SP"), ("c2", "u1", 1000, "sp", "SP"), ("c3", "u2", 1001, "rj", "RJ")]
    headers = [_order("o1", "c1", bought=ts(2017, 5, 1)), _order("o2", "c2", bought=ts(2017, 6, 1)),
               _order("o3", "c3")]
    lines = [("o1", 1, None, None, ts(2017, 5, 2), Decimal("1.00"), None),
             ("o1", 2, None, None, ts(2017, 5, 2), Decimal("2.00"), None),
             ("o2", 1, None, None, ts(2017, 6, 2), Decimal("3.00"), None)]
    payments = [("o1", s, "voucher", 1, Decimal("1.00")) for s in (1, 2, 3)]
    raw = frames(spark, shop_customers=customers, order_headers=headers, order_lines=lines, order_payments=payments)
    for name, df in raw.frames.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    rows = reports.order_tracking(spark, scratch).collect()
    assert len(rows) == 6 and {r["order_id"] for r in rows} == {"o1"}


def test_best_sellers_keep_unsold_candidates(spark):
    products = [("a0000001", None, 1, 1, 1, 1.0, 20.0, 20.0, 20.0), ("a0000002", None, 1, 1, 1, 1.0, 10.0, 10.0, 10.0),
                ("b0000003", None, 1, 1, 1, 1.0, 20.0, 20.0, 20.0)]
    raw = frames(spark, shop_products=products)
    rows = [tuple(r) for r in reports.catalog_best_sellers_from(Curated(raw)).collect()]
    assert rows == [("a0000001", "SKU-A0000001", 0)]   # 10x10x10 is not above 1000; b does not match


def test_review_documents_count_once_per_item(spark):
    headers = [_order("o1", "c1")]
    lines = [("o1", 1, "p1", None, ts(2017, 5, 2), None, None), ("o1", 2, "p1", None, ts(2017, 5, 2), None, None)]
    reviews = [("r1", "o1", 1, None, None, "2017-05-20 00:00:00", None)] * 2
    raw = frames(spark, order_headers=headers, order_lines=lines, order_reviews=reviews)
    top = documents.critical_reviews_from(documents.review_documents_from(raw)).collect()
    assert [(r["_id"], r["total_reviews"]) for r in top] == [("p1", 2)]


def test_key_conflicts_split(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    unique, shared = split_key_conflicts(df, ["k"])
    assert sorted(map(tuple, unique.collect()), key=str) == sorted([("b", 3), (None, 4)], key=str)
    assert sorted(map(tuple, shared().collect())) == [("a", 1), ("a", 2)]


def test_top_k_per_group_matches_plain_ranking(spark):
    rows = [("hot", f"s{i:03d}", i % 17) for i in range(300)] + [("cold", "s999", 5)]
    df = spark.createDataFrame(rows, "g string, id string, v int")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, salt_col="id").select("g", "rank", "id").collect()
    expected = {}
    for g in ("hot", "cold"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        for i, r in enumerate(ordered, start=1):
            expected[(g, i)] = r[1]
    assert {(r["g"], r["rank"]): r["id"] for r in got} == expected


def test_promotion_rules(spark):
    products = [("p1", None, 1, 1, 1, 1.0, 1.0, 1.0, 1.0)]
    promos = [("x1", "p1", Decimal("1.00"), ts(2018, 1, 1), None), ("x2", "p1", Decimal("0.00"), ts(2018, 1, 1), None),
              ("x3", "p1", Decimal("1.50"), ts(2018, 1, 1), None), ("x4", None, None, ts(2018, 1, 1), ts(2018, 2, 1)),
              ("x5", "p9", Decimal("0.10"), ts(2018, 1, 1), None), ("x6", "p1", Decimal("0.10"), ts(2018, 2, 1),
                                                                      ts(2018, 1, 1))]
    cur = Curated(frames(spark, shop_products=products, promotions=promos))
    assert sorted(r[0] for r in cur.promotions.select("promotion_id").collect()) == ["x1", "x4"]
    bad = {r["promotion_id"]: r["_rules"] for r in cur.promotions_quarantine.collect()}
    assert bad == {"x2": ["discount_range"], "x3": ["discount_range"], "x5": ["fk:product_id"],
                   "x6": ["period_order"]}


def test_defaults_stamps_and_formatting(spark):
    from marketlake.operators.rows import stamp_rows, unwind, with_defaults

    df = spark.createDataFrame([("p1", None), ("p2", False)], "product_id string, is_active boolean")
    out = with_defaults(df, {"is_active": F.lit(True), "weight_g": F.lit(0)}).collect()
    assert [(r["is_active"], r["weight_g"]) for r in out] == [(None, 0), (False, 0)]   # explicit nulls stay
    stamped = stamp_rows(df, "promotion_id", "created_at").collect()
    assert len({r["promotion_id"] for r in stamped}) == 2 and all(r["created_at"] for r in stamped)
    arrays = spark.createDataFrame([("a", [1, 2]), ("b", []), ("c", None)], "k string, v array<int>")
    assert sorted(map(tuple, unwind(arrays, "v").collect()), key=str) == sorted(
        [("a", 1), ("a", 2), ("b", None), ("c", None)], key=str)
    nums = spark.createDataFrame([(1234.5, 42, "x" * 30, 2.675)], "m double, n int, t string, r double")
    got = nums.select(C.format_amount("m"), C.padded_id("PROD_", "n", 9), C.cut_text("t", 25),
                      C.round_half_even("r", 2)).collect()[0]
    assert tuple(got) == ("1,234.50", "PROD_000000042", "x" * 25, 2.68)


def test_missing_reference_flag(spark):
    from marketlake.operators.rows import missing_reference_flag

    # A hot known id, a few unknown ids and nulls.
    rows = spark.createDataFrame([("p1",)] * 50 + [("p9",), ("p8",), (None,), ("p2",)], "product_id string")
    parent = spark.createDataFrame([("p1",), ("p2",)], "product_id string")
    flagged = missing_reference_flag(rows, "product_id", parent, "product_id", "m").collect()
    assert len(flagged) == 54 and sorted(r["product_id"] for r in flagged if r["m"]) == ["p8", "p9"]


def test_loads_judge_orders_in_one_shuffle(spark):
    t = dt.datetime(2017, 1, 5, tzinfo=dt.timezone.utc)
    rows = [("once", "a", "x"), ("once", "a", "x"), ("shared", "a", "x"), ("shared", "a", "y"), ("unknown", "z", "x"),
            ("two customers", "b", "x"), ("none", None, "x")]
    headers = spark.createDataFrame([(*r, t, None, None, None, t) for r in rows], RAW_SCHEMAS["order_headers"])
    customers = spark.createDataFrame([("a",), ("b",), ("b",)], "customer_id string")
    cur = Curated(FrameTables(spark, {}), materialize=True)
    pair = cur._orders_flagged_from(headers, customers)
    assert pair[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    good, bad = cur._split_pair(pair, list(ORDER_COLUMNS))
    assert sorted(r.order_id for r in good.collect()) == ["none", "once", "two customers", "two customers"]
    assert sorted((r.order_id, *r._rules) for r in bad().collect()) == [
        ("shared", "duplicate_key"), ("shared", "duplicate_key"), ("unknown", "fk:customer_id")]


def test_csv_folder_lines_follow_the_file_names(spark, scratch):
    # Made-up export in two files; Spark starts with the larger, second one.
    from marketlake.sources.raw import CsvTables

    head = "product_category_name,product_category_name_english\n"
    with open(f"{scratch}/part-0.csv", "w") as f:
        f.write(head + "a,first\n")
    with open(f"{scratch}/part-1.csv", "w") as f:
        f.write(head + "a,second\n" + "".join(f"c{i},x\n" for i in range(500)))
    lines = CsvTables(spark, {"category_names": scratch}).category_names.filter("product_category_name = 'a'")
    assert [r["product_category_name_english"] for r in lines.orderBy("src_line").collect()] == ["first", "second"]


def test_store_shows_writes_of_another_store(spark, scratch):
    from marketlake.sources.store import TableStore

    ours, other = TableStore(spark, scratch), TableStore(spark, scratch)
    assert ours.replace("t", spark.range(3)).count() == 3
    other.append("t", spark.range(3))
    assert ours.read("t").count() == 6


def test_quarantine_records_each_broken_rule(spark):
    # Made-up rows, each breaking one load rule (plus clean ones).
    customers = [("c1", "u1", 1000, "sp", "SP"), ("c2", "u2", 1000, None, "SP"), ("c3", "u3", 1000, "x" * 101, "SP")]
    sellers = [("s1", 1000, "sp", "SP")]
    products = [("p1", None, 1, 1, 1, 1.0, 1.0, 1.0, 1.0)]
    headers = [
        _order("o1", "c1"),
        _order("o2", "c1"), ("o2", "c1", "shipped", ts(2017, 5, 1), None, None, None, None),   # two rows, one id
        _order("o3", "c1", bought=ts(2019, 1, 1)),                                            # outside the periods
        _order("o4", "c9"),                                                                   # unknown customer
        _order("o5", None),                                                                   # null customer passes
    ]
    lines = [("o1", 1, "p1", "s1", ts(2017, 5, 2), Decimal("1.00"), Decimal("1.00")),
             ("o1", 2, "p9", "s1", ts(2017, 5, 2), Decimal("1.00"), Decimal("1.00")),       # unknown product
             ("o1", 3, "p1", "s9", ts(2017, 5, 2), Decimal("1.00"), Decimal("1.00")),       # unknown seller
             ("o1", 4, "p1", "s1", ts(2017, 5, 2), Decimal("-1.00"), Decimal("1.00")),      # negative price
             ("o1", 5, "p1", "s1", ts(2017, 5, 2), Decimal("1.00"), Decimal("1.00")),
             ("o1", 5, "p1", "s1", ts(2017, 5, 2), Decimal("2.00"), Decimal("1.00")),       # conflicting key
             ("o8", 1, "p1", "s1", ts(2017, 5, 2), Decimal("1.00"), Decimal("1.00"))]       # unknown order: dropped
    payments = [("o1", 1, None, 1, Decimal("1.00")), ("o1", 2, "voucher", -1, Decimal("1.00")),
                ("o1", 3, "voucher", 1, Decimal("-1.00")), ("o5", 1, "boleto", 1, Decimal("2.00"))]
    cur = Curated(frames(spark, shop_customers=customers, shop_sellers=sellers, shop_products=products,
                         order_headers=headers, order_lines=lines, order_payments=payments))

    def rules(df, key):
        return sorted((tuple(r[k] for k in key), tuple(r["_rules"])) for r in df.collect())

    assert rules(cur.customers_quarantine, ["customer_id"]) == [
        (("c2",), ("not_null:customer_city",)), (("c3",), ("max_length:customer_city",))]
    assert rules(cur.orders_quarantine, ["order_id", "order_status"]) == [
        (("o2", "delivered"), ("duplicate_key",)), (("o2", "shipped"), ("duplicate_key",)),
        (("o3", "delivered"), ("period_range",)), (("o4", "delivered"), ("fk:customer_id",))]
    assert sorted(r["order_id"] for r in cur.orders.collect()) == ["o1", "o5"]
    assert rules(cur.order_items_quarantine, ["order_item_id", "price"]) == [
        ((2, Decimal("1.00")), ("fk:product_id",)), ((3, Decimal("1.00")), ("fk:seller_id",)),
        ((4, Decimal("-1.00")), ("price_non_negative",)), ((5, Decimal("1.00")), ("duplicate_key",)),
        ((5, Decimal("2.00")), ("duplicate_key",))]
    assert [r["order_item_id"] for r in cur.order_items.collect()] == [1]
    assert rules(cur.payments_quarantine, ["payment_sequential"]) == [
        ((1,), ("not_null:payment_type",)), ((2,), ("installments_non_negative",)), ((3,), ("value_non_negative",))]
    assert [(r["order_id"], r["payment_sequential"]) for r in cur.payments.collect()] == [("o5", 1)]
