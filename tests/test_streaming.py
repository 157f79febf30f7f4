"""Streaming ingest: equal to a brute-force distinct over any file split, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from marketlake.streaming.order_lines import LINE_KEY, run_ingest, stream_order_lines_ingest


def _instant(row):
    """Row values with timestamps as epoch seconds (Spark returns naive local times)."""
    return {k: v.timestamp() if isinstance(v, dt.datetime) else v for k, v in row.items()}


def _expected(path):
    table = pq.read_table(path).to_pylist()
    seen = {}
    for row in table:
        seen.setdefault((row["order_id"], row["order_item_id"]), row)
    return seen


def test_stream_equals_distinct_lines(spark, sf0001, scratch):
    got = stream_order_lines_ingest(spark, sf0001, f"{scratch}/s").collect()
    expected = _expected(os.path.join(sf0001, "order_lines.parquet"))
    keys = [(r["order_id"], r["order_item_id"]) for r in got]
    assert len(keys) == len(set(keys)) == len(expected)
    assert set(keys) == set(expected)


def test_stream_survives_restart_and_resplit(spark, odd_dir, scratch):
    rows = pq.read_table(os.path.join(odd_dir, "order_lines.parquet"))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Overlapping slices so repeated lines arrive in different files and micro-batches.
    n = rows.num_rows
    slices = [(0, n // 3), (n // 4, n // 2), (n // 2 - 10, 3 * n // 4), (3 * n // 4 - 5, n)]
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    for i, (a, b) in enumerate(slices[:2]):
        pq.write_table(rows.slice(a, b - a), f"{landing}/part-{i}.parquet")
    run_ingest(spark, landing, sink, ckpt, max_files_per_trigger=1)
    for i, (a, b) in enumerate(slices[2:], start=2):
        pq.write_table(rows.slice(a, b - a), f"{landing}/part-{i}.parquet")
    out = run_ingest(spark, landing, sink, ckpt, max_files_per_trigger=1)
    again = run_ingest(spark, landing, sink, ckpt)
    expected = _expected(os.path.join(odd_dir, "order_lines.parquet"))
    for df in (out, again):
        got = df.collect()
        keys = [tuple(r[k] for k in LINE_KEY) for r in got]
        assert len(keys) == len(set(keys)) == len(expected)
        for r in got:
            assert _instant(r.asDict()) == _instant(expected[(r["order_id"], r["order_item_id"])])
