"""Stored tables and document collections under one root folder.

Every write lands in a new ``<root>/<table>/batch=<id>/`` folder, and only a
committed batch is visible. A commit is one small JSON row appended to
``<root>/_commits``; a reader sees the batches from the newest committed
``replace`` write onward. So:

* replacing a collection never deletes the old files, and a reader never sees
  a half-written replacement;
* a job stopped midway leaves an uncommitted batch that no reader sees, and a
  rerun simply writes and commits a new one;
* an append adds a batch without rewriting stored rows.

Nothing here removes files: the store only ever adds folders it creates.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
BATCH = "batch"

COMMIT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("partition_by", T.ArrayType(T.StringType())),
    T.StructField("schema_json", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("comment", T.StringType()),
])


def new_batch_id() -> str:
    """Sortable, unique batch id (time first), always starting with a letter."""
    return f"b{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


class TableStore:
    """A folder of stored tables with batch commits; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: dict[tuple[str, str], tuple[list[str], str, str | None]] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ---- writing --------------------------------------------------------

    def write_batch(self, table: str, df: DataFrame, partition_by: Sequence[str] = (),
                    sort_within: Sequence = (), repartition_by: Sequence | None = None,
                    range_by: Sequence | None = None, num_partitions: int | None = None,
                    options: dict[str, str] | None = None, comment: str | None = None) -> str:
        """Write ``df`` as a new, not yet committed batch of ``table``; return its id.

        ``options`` are Parquet writer options, for example bloom filters on lookup keys.
        ``comment`` describes the table and is stored with it.
        """
        batch = new_batch_id()
        out = df
        if range_by:
            out = out.repartitionByRange(num_partitions, *range_by) if num_partitions else \
                out.repartitionByRange(*range_by)
        elif repartition_by:
            out = out.repartition(num_partitions, *repartition_by) if num_partitions else \
                out.repartition(*repartition_by)
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists")
        if options:
            writer = writer.options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/{BATCH}={batch}")
        self._pending[(table, batch)] = (list(partition_by), df.schema.json(), comment)
        return batch

    def commit(self, writes: dict[str, str], mode: str = "replace", append: Sequence[str] = ()) -> None:
        """Make written batches visible together: ``writes`` maps table name to batch id.

        Tables named in ``append`` keep their earlier batches, whatever ``mode`` is.
        """
        now = dt.datetime.now(dt.timezone.utc)
        rows = []
        for table, batch in writes.items():
            partition_by, schema_json, comment = self._pending.pop((table, batch))
            rows.append((table, batch, "append" if table in append else mode, partition_by, schema_json, now, comment))
        if rows:
            self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
                f"{self.root}/{COMMITS}")

    def replace(self, table: str, df: DataFrame, partition_by: Sequence[str] = (), **layout) -> DataFrame:
        """Write and commit ``df`` as the whole new content of ``table``; return the stored rows."""
        batch = self.write_batch(table, df, partition_by, **layout)
        self.commit({table: batch}, "replace")
        return self.read(table)

    def append(self, table: str, df: DataFrame, partition_by: Sequence[str] = (), **layout) -> DataFrame:
        batch = self.write_batch(table, df, partition_by, **layout)
        self.commit({table: batch}, "append")
        return self.read(table)

    # ---- reading --------------------------------------------------------

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/{COMMITS}")

    def live_batches(self, table: str) -> tuple[list[str], list[str], str]:
        """Committed batch ids a reader of ``table`` sees, its partition columns and schema.

        The commit log holds one small row per committed write. It is read anew
        each time, so that writes of other sessions are seen.
        """
        rows = sorted(self.commits().filter(F.col("table") == table).collect(), key=lambda r: r["batch"])
        if not rows:
            raise FileNotFoundError(f"no committed batch of table {table!r} under {self.root}")
        start = max(i for i, r in enumerate(rows) if r["mode"] == "replace") if any(
            r["mode"] == "replace" for r in rows) else 0
        live = rows[start:]
        return [r["batch"] for r in live], list(live[-1]["partition_by"]), live[-1]["schema_json"]

    def read(self, table: str, keep_batch: bool = False) -> DataFrame:
        """The committed rows of ``table`` (partition columns as stored, batch dropped)."""
        batches, partition_by, schema_json = self.live_batches(table)
        schema = T.StructType.fromJson(json.loads(schema_json))
        data_fields = [f for f in schema.fields if f.name not in partition_by]
        part_fields = [schema[p] for p in partition_by]
        full = T.StructType(data_fields + [T.StructField(BATCH, T.StringType())] + part_fields)
        df = (self.spark.read.schema(full).option("basePath", self.path(table))
              .parquet(*[f"{self.path(table)}/{BATCH}={b}" for b in batches]))
        df = df.select(*schema.fieldNames(), BATCH)
        return df if keep_batch else df.drop(BATCH)

    def tables(self) -> list[str]:
        """Names of the tables with at least one committed batch."""
        return sorted(r["table"] for r in self.commits().select("table").distinct().collect())

    def describe(self) -> DataFrame:
        """One row per column of every committed table, with the table's description and the column's type."""
        newest = self.commits().groupBy("table").agg(F.max_by(F.struct("schema_json", "comment"), "batch").alias("last"))
        rows = [(r["table"], r["last"]["comment"], field.name, field.dataType.simpleString())
                for r in newest.collect() for field in T.StructType.fromJson(json.loads(r["last"]["schema_json"])).fields]
        return self.spark.createDataFrame(
            rows, "table_name string, table_comment string, column_name string, column_type string")

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every committed table as a session view (``prefix`` + name) for SQL queries.

        A view reads exactly the committed batches at the time of the call;
        call again after a later load to see it.
        """
        names = []
        for table in self.tables():
            self.read(table).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    def has_table(self, table: str) -> bool:
        try:
            self.live_batches(table)
        except (FileNotFoundError, AnalysisException):
            return False
        return True
