"""Order documents and receipts against reference SQL, and documents that replace each other."""

from __future__ import annotations

from comparing import assert_same_rows

from marketlake.plans import orders
from marketlake.sources.store import TableStore


def test_documents_match_sql_and_are_replaced(spark, sf0001, odd_dir, scratch):
    for folder in (sf0001, odd_dir, odd_dir):
        assert_same_rows(orders.order_documents(spark, folder, scratch), folder, orders.ORDER_DOCUMENTS_SQL)
    stored = TableStore(spark, scratch).read("order_docs")
    assert stored.columns == [*orders.DOCUMENT, "loaded_at"] and not stored.filter("loaded_at is null").count()


def test_receipts_match_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(orders.order_receipts(spark, folder), folder, orders.ORDER_RECEIPTS_SQL)
