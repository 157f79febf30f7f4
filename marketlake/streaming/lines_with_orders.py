"""Order lines joined to their orders while both arrive as files, in any order.

A line belongs to an order with its id if it has to be shipped within 30 days
of the purchase. That bounds how long either side has to wait for the other, so
with a watermark the state of the join stays small. Joined lines are appended
to a stored table as they are found. Lines whose order has not come are set
aside in a table of their own, which each run brings up to date: an order that
comes late takes its lines out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.rows import union_all
from marketlake.session import apply_runtime_settings, new_run_dir
from marketlake.sources.raw import RAW_SCHEMAS
from marketlake.sources.store import TableStore
from marketlake.streaming.order_lines import LINE_KEY, ORDER_LINE_SCHEMA, STATE_STORE

# One state store per part of the join, not four, and only changes written at each step.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SHIPPED_WITHIN = "720 hours"
JOINED_SCHEMA = T.StructType([*ORDER_LINE_SCHEMA.fields, T.StructField("purchase_timestamp", T.TimestampType())])


def start_join(spark: SparkSession, lines: str, orders: str, root: str, lateness: str = "3650 days",
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the join of the line and order files that two path patterns name; it stops when it has read them all.

    ``lateness`` says how much later than newer rows a row may arrive. Longer
    waits keep more state; rows that come later still are not joined, and their
    lines are set aside. The default fits exports of years in no order of time.
    """
    apply_runtime_settings(spark)
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)

    def stream(schema: T.StructType | str, pattern: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(pattern)

    placed = stream(RAW_SCHEMAS["order_headers"], orders).select(
        F.col("order_id").alias("_order_id"), F.col("order_purchase_timestamp").alias("purchase_timestamp"))
    placed = placed.withWatermark("purchase_timestamp", lateness).dropDuplicates()
    bought = stream(ORDER_LINE_SCHEMA, lines).withWatermark("shipping_limit_date", lateness).dropDuplicates(
        [*LINE_KEY, "shipping_limit_date"])
    joined = bought.join(placed, F.expr(
        f"order_id = _order_id and shipping_limit_date >= purchase_timestamp "
        f"and shipping_limit_date <= purchase_timestamp + interval {SHIPPED_WITHIN}")).drop("_order_id")
    return (joined.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/_checkpoint")
            .option("path", f"{root}/lines_with_orders").trigger(availableNow=True).start())


def join_arrived(spark: SparkSession, lines: str, orders: str, root: str, lateness: str = "3650 days",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Join all files that have arrived, from where the last run stopped, and set aside lines without an order.

    Returns every line that arrived: with the purchase time of each order that
    fits it, or once with none. Repeated lines count once.
    """
    query = start_join(spark, lines, orders, root, lateness, max_files_per_trigger)
    query.awaitTermination()
    joined = spark.read.schema(JOINED_SCHEMA).parquet(f"{root}/lines_with_orders")
    arrived = spark.read.schema(ORDER_LINE_SCHEMA).parquet(lines).dropDuplicates(LINE_KEY)
    alone = arrived.join(joined.select(*LINE_KEY), LINE_KEY, "left_anti").withColumn(
        "purchase_timestamp", F.lit(None).cast("timestamp"))
    aside = TableStore(spark, root).replace("lines_set_aside", alone, comment="Order lines whose order has not come")
    return union_all([joined, aside])


def stream_lines_with_orders(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """The order lines of an export folder with their purchase time, both tables being read as streams of files."""
    return join_arrived(spark, f"{source_dir}/order_lines*.parquet", f"{source_dir}/order_headers*.parquet",
                        store_dir or new_run_dir(spark, "lines-with-orders"))


LINES_WITH_ORDERS_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines),
purchases AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM order_headers)
SELECT l.*, p.order_purchase_timestamp AS purchase_timestamp
FROM lines l LEFT JOIN purchases p ON p.order_id = l.order_id
 AND l.shipping_limit_date BETWEEN p.order_purchase_timestamp AND p.order_purchase_timestamp + INTERVAL 720 HOURS
"""
