"""Loads of CSV exports: typed tables with a profile of every column, and lines set aside for values that don't fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import columns as C
from marketlake.operators.rows import union_all
from marketlake.sources.raw import RAW_SCHEMAS, RawTables, read_csv_text, split_csv_values
from marketlake.sources.store import TableStore

# The exports that a marketplace delivers as CSV.
CSV_EXPORTS = ("category_names", "shop_products", "shop_customers", "shop_sellers", "zip_geo", "order_headers",
               "order_lines", "order_payments", "order_reviews")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column of ``df``: rows, nulls, different values and, for text, characters.

    Each column is counted on its own, so its values are first reduced to the
    different ones where they are read, and no other column is carried along.
    """
    def profile(field: T.StructField) -> DataFrame:
        value, times = F.col(field.name), F.coalesce(F.sum("n"), F.lit(0))
        characters = F.coalesce(F.sum(F.char_length(value) * F.col("n")), F.lit(0)) if isinstance(
            field.dataType, T.StringType) else F.first(F.lit(None).cast("long"))
        return df.groupBy(value).agg(F.count(F.lit(1)).alias("n")).agg(
            times.alias("row_count"), F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("missing"),
            F.count(value).alias("distinct_values"), characters.alias("characters")).select(
            F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "*")

    return union_all([profile(field) for field in df.schema.fields if field.name != "src_line"])


def load_exports(store: TableStore, raw: RawTables) -> DataFrame:
    """Store all exports as typed tables in one commit, and profile what was stored."""
    store.commit({name: store.write_batch(name, raw.table(name)) for name in CSV_EXPORTS})
    return union_all([column_profile(store.read(name), name) for name in CSV_EXPORTS])


def load_order_lines(store: TableStore, path: str) -> DataFrame:
    """Store the order lines of a CSV export; lines with a value that doesn't fit its column are set aside.

    Returns one row per such line and value, from the stored ``rejected_order_lines``.
    """
    schema = store.spark.createDataFrame([], RAW_SCHEMAS["order_lines"]).schema
    good, rejected = split_csv_values(read_csv_text(store.spark, path), schema)
    store.commit({"order_lines": store.write_batch("order_lines", good),
                  "rejected_order_lines": store.write_batch("rejected_order_lines", rejected)})
    return store.read("rejected_order_lines").select(
        C.key_text("order_id", "order_item_id").alias("row_key"), F.inline("failing"))
