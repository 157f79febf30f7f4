"""Lines joined to orders as streams: the same rows for any arrival, across restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from comparing import assert_same_rows

from marketlake.sources.store import TableStore
from marketlake.streaming import lines_with_orders as job


def test_whole_exports_match_sql(spark, odd_dir, sf0001):
    for folder in (odd_dir, sf0001):
        assert_same_rows(job.stream_lines_with_orders(spark, folder), folder, job.LINES_WITH_ORDERS_SQL)


def test_rows_do_not_depend_on_files_arrival_or_restarts(spark, odd_dir, scratch):
    tables = {name: pq.read_table(f"{odd_dir}/{name}.parquet") for name in ("order_lines", "order_headers")}
    root, arrivals = f"{scratch}/store", f"{scratch}/in"
    for name in tables:
        os.makedirs(f"{arrivals}/{name}")

    def arrive(name: str, file: int, start: float, end: float) -> None:
        """Part of a table lands as one file; parts overlap, so rows also arrive twice."""
        n = tables[name].num_rows
        pq.write_table(tables[name].slice(int(start * n), int((end - start) * n) + 1), f"{arrivals}/{name}/{file}.parquet")

    def run():
        return job.join_arrived(spark, f"{arrivals}/order_lines/*.parquet", f"{arrivals}/order_headers/*.parquet", root,
                                max_files_per_trigger=1)

    arrive("order_lines", 0, 0.4, 1.0)  # lines ahead of their orders
    arrive("order_headers", 0, 0.9, 1.0)
    early = run()
    aside = TableStore(spark, root).read("lines_set_aside").count()
    assert 0 < aside == early.filter("purchase_timestamp is null").count()
    arrive("order_headers", 1, 0.0, 0.5)  # orders ahead of their lines
    arrive("order_headers", 2, 0.45, 0.95)
    arrive("order_lines", 1, 0.0, 0.45)
    for _ in range(2):
        assert_same_rows(run(), odd_dir, job.LINES_WITH_ORDERS_SQL)
    assert TableStore(spark, root).read("lines_set_aside").count() < aside
