"""Continuous ingest of order line files with duplicate lines dropped.

A file-stream source picks up new Parquet files as they land; lines are
deduplicated on ``(order_id, order_item_id)`` with the seen keys kept in the
streaming state store; the file sink appends to a stored table and records
each committed micro-batch in its own log. Progress (source offsets, state
and sink commits) lives in the checkpoint folder, so a stopped job restarted
on the same checkpoint neither loses nor repeats a line, however the input is
split into files or micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.session import apply_runtime_settings, new_run_dir

ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.TimestampType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("freight_value", T.DecimalType(10, 2)),
])

LINE_KEY = ["order_id", "order_item_id"]

# State kept per seen key grows with the data; RocksDB keeps it off the JVM heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_ingest(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from ``landing_dir`` into the Parquet table at ``sink_dir``."""
    apply_runtime_settings(spark)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir).dropDuplicates(LINE_KEY)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
               file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``landing_dir`` (resuming from the checkpoint) and return the table."""
    query = start_ingest(spark, landing_dir, sink_dir, checkpoint_dir, file_glob, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(ORDER_LINE_SCHEMA).parquet(sink_dir)


def stream_order_lines_ingest(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the order line export of ``source_dir`` as a file stream; return the deduplicated table."""
    root = store_dir or new_run_dir(spark, "order-lines-stream")
    return run_ingest(spark, source_dir, f"{root}/order_lines", f"{root}/_checkpoint",
                      file_glob="order_lines*.parquet")
