"""Totals kept up to date and stored shopper sketches, against full counts in reference SQL."""

from __future__ import annotations

from comparing import assert_same_rows, duckdb_rows, spark_rows
from pyspark.sql import functions as F

from marketlake.plans import totals, warehouse
from marketlake.sources.store import TableStore


def test_totals_after_every_load_equal_a_full_count(spark, odd_dir, sf0001, scratch):
    for folder in (odd_dir, sf0001):
        store = TableStore(spark, f"{scratch}/{folder[-3:]}")
        items = warehouse.curated_order_items(spark, folder)
        # Lines of one order come in different loads.
        part = F.pmod(F.xxhash64("order_id", "order_item_id"), F.lit(3))
        for i in range(3):
            totals.add_items(store, items.filter(part == i), f"load-{i}")
        found = totals.sales_totals(store, "load-2")
        assert_same_rows(found.drop("items_added"), folder, totals.SALES_TOTALS_SQL)
        assert found.agg(F.sum("items_added")).first()[0] == items.filter(part == 2).count()


def test_a_repeated_or_stopped_load_changes_nothing(spark, odd_dir, scratch, monkeypatch):
    items = warehouse.curated_order_items(spark, odd_dir)
    early = F.col("purchase_timestamp") < "2018-01-01"
    store = TableStore(spark, scratch)
    totals.add_items(store, items.filter(early), "a")
    before = sorted(spark_rows(totals.sales_totals(store, "b")), key=str)
    with monkeypatch.context() as stop:
        stop.setattr(store, "commit", lambda *a: 1 / 0)
        try:
            totals.add_items(store, items.filter(~early), "b")
        except ZeroDivisionError:
            pass
    store = TableStore(spark, scratch)
    assert sorted(spark_rows(totals.sales_totals(store, "b")), key=str) == before
    for _ in range(2):
        totals.add_items(store, items.filter(~early), "b")
        assert_same_rows(totals.sales_totals(store, "b").drop("items_added"), odd_dir, totals.SALES_TOTALS_SQL)


def test_shoppers_of_every_range_are_near_the_exact_count(spark, sf001, odd_dir, scratch):
    for folder in (sf001, odd_dir):
        exact = {row[:2]: row[2:] for row in duckdb_rows(folder, totals.SHOPPERS_BY_MONTH_RANGE_SQL)[1]}
        found = totals.shoppers_by_month_range(spark, folder, f"{scratch}/{folder[-3:]}").collect()
        assert {tuple(r[:2]) for r in found} == exact.keys() and len(found) == len(exact)
        for first, last, orders, shoppers in found:
            assert orders == exact[first, last][0] and abs(shoppers - exact[first, last][1]) <= 0.05 * exact[first, last][1]


def test_ranges_are_answered_from_the_stored_months_alone(spark, odd_dir, scratch):
    first = totals.shoppers_by_month_range(spark, odd_dir, scratch).collect()
    assert sorted(totals.shoppers_by_month_range(spark, f"{scratch}/no-such-export", scratch).collect()) == sorted(first)
