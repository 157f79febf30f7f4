"""TableStore: replace, append, uncommitted batches and no deletion."""

from __future__ import annotations

import os

from marketlake.sources.store import TableStore


def _values(df):
    return sorted(r["v"] for r in df.collect())


def test_replace_append_and_invisible_batches(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    one = spark.createDataFrame([(1, "a"), (2, "b")], "v int, part string")
    two = spark.createDataFrame([(3, "a")], "v int, part string")
    assert _values(store.replace("t", one, ["part"])) == [1, 2]
    assert _values(store.append("t", two, ["part"])) == [1, 2, 3]
    assert _values(store.replace("t", two, ["part"])) == [3]
    store.write_batch("t", one, ["part"])                  # written, never committed
    assert _values(TableStore(spark, f"{scratch}/store").read("t")) == [3]
    batches = [d for d in os.listdir(f"{scratch}/store/t") if d.startswith("batch=")]
    assert len(batches) == 4                              # earlier versions are kept, not deleted
    assert store.tables() == ["t"]
    assert not store.has_table("missing")


def test_empty_batch_reads_as_empty(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    empty = spark.createDataFrame([], "v int, part string")
    assert store.replace("t", empty, ["part"]).count() == 0
    assert store.read("t").columns == ["v", "part"]
