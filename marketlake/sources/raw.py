"""Readers for the marketplace's raw exports.

The exports arrive either as one Parquet file per table or as headed CSV
files. Both readers bind columns by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import parse_text_timestamp
from marketlake.session import apply_runtime_settings

# Raw tables a full load reads.
RAW_TABLES = (
    "category_names",
    "shop_products",
    "shop_customers",
    "shop_sellers",
    "zip_geo",
    "order_headers",
    "order_lines",
    "order_payments",
    "order_reviews",
    "promotions",
    "catalog_products",
)

# Column types of the raw exports, as the loaders receive them. Declaring them
# spares a schema-inference pass over the files of every scan.
RAW_SCHEMAS = {
    "order_headers": "order_id string, customer_id string, order_status string, "
                     "order_purchase_timestamp timestamp, order_approved_at timestamp, "
                     "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, "
                     "order_estimated_delivery_date timestamp",
    "order_lines": "order_id string, order_item_id int, product_id string, seller_id string, "
                   "shipping_limit_date timestamp, price decimal(10,2), freight_value decimal(10,2)",
    "order_payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, "
                      "payment_value decimal(10,2)",
    "order_reviews": "review_id string, order_id string, review_score int, review_comment_title string, "
                     "review_comment_message string, review_creation_date string, review_answer_timestamp string",
    "shop_customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
                      "customer_city string, customer_state string",
    "shop_sellers": "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    "shop_products": "product_id string, product_category_name string, product_name_length int, "
                     "product_description_length int, product_photos_qty int, product_weight_g double, "
                     "product_length_cm double, product_height_cm double, product_width_cm double",
    "zip_geo": "src_line bigint, geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
               "geolocation_city string, geolocation_state string",
    "category_names": "src_line bigint, product_category_name string, product_category_name_english string",
    "promotions": "promotion_id string, product_id string, discount_rate decimal(4,2), starts_at timestamp, "
                  "ends_at timestamp",
    "catalog_products": "catalog_id string, name string, category string, price double, seller_id string, "
                        "specifications string, total_units_sold int, average_rating double",
}

# Cell texts a CSV export uses for a missing value.
CSV_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                   "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


class RawTables:
    """Raw exports stored as ``<source_dir>/<name>.parquet``.

    Each attribute access is a lazy scan, so Catalyst prunes columns and pushes
    filters into the Parquet reader for every query built on it.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = apply_runtime_settings(spark)
        self.source_dir = source_dir.rstrip("/")
        self._scans: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The raw export ``name``, scanned with its declared schema (one scan object per table)."""
        if name not in self._scans:
            reader = self.spark.read
            if name in RAW_SCHEMAS:
                reader = reader.schema(RAW_SCHEMAS[name])
            self._scans[name] = reader.parquet(self.path(name))
        return self._scans[name]

    @staticmethod
    def names() -> tuple[str, ...]:
        return RAW_TABLES

    def path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The cells of a headed CSV file or folder as text, exactly as written; missing values are null.

    Quoted cells may hold line breaks and doubled quotes; a leading byte-order
    mark is dropped from the header.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .csv(path)
    )
    return raw.select(*[F.when(~F.col(f"`{c}`").isin(*CSV_NULL_TOKENS), F.col(f"`{c}`")).alias(c.lstrip("\ufeff").strip())
                        for c in raw.columns])


def csv_value(text: Column, dtype: T.DataType) -> Column:
    """A CSV cell as a value of ``dtype``, or null if it does not fit.

    '19.0' fits an integer column, '19.5' does not; nor does '1.239' fit a column of two decimals.
    """
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        number = text.try_cast("double")
        return F.coalesce(text.try_cast(dtype), F.when(number == F.floor(number), number.try_cast(dtype)))
    value = text.try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.when(value == text.try_cast(T.DecimalType(38, dtype.scale + 12)), value)
    return value


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True,
                    optional: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed CSV export and convert its columns, which are matched by header name.

    A cell that does not fit its column stops the job with an error that names
    both; ``split_csv_values`` sets such lines aside instead. Columns in
    ``optional`` that the file lacks load as null; any other missing column is
    an error.
    """
    text = read_csv_text(spark, path, multiline)
    missing = [f.name for f in schema.fields if f.name not in text.columns and f.name not in optional]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    out = []
    for field in schema.fields:
        if field.name not in text.columns:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        cell = F.col(field.name)
        value = csv_value(cell, field.dataType)
        if not isinstance(field.dataType, T.StringType):
            problem = F.concat(F.lit(f"{field.name} cannot hold the CSV value "), cell)
            value = F.when(cell.isNotNull() & value.isNull(), F.raise_error(problem).cast(field.dataType)).otherwise(value)
        out.append(value.alias(field.name))
    return text.select(*out)


def split_csv_values(text: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split distinct lines of CSV text into those whose values all fit ``schema``, and the others.

    The first are converted. The others stay text, with an array ``failing`` of
    ``(column_name, value_text)``. Times must read 'YYYY-MM-DD HH:MM:SS'.
    """
    values = {f.name: parse_text_timestamp(f.name) if isinstance(f.dataType, T.TimestampType)
              else csv_value(F.col(f.name), f.dataType) for f in schema.fields}
    failing = F.array_compact(F.array(*[
        F.when(F.col(name).isNotNull() & value.isNull(),
               F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value_text")))
        for name, value in values.items()]))
    judged = text.distinct().withColumn("failing", failing)
    return (judged.filter(F.size("failing") == 0).select(*[v.alias(n) for n, v in values.items()]),
            judged.filter(F.size("failing") > 0))


# Columns a CSV export may lack: descriptive product measures the jobs never read, and the line
# number, which is then taken from the file order.
CSV_OPTIONAL = {
    "shop_products": ("product_name_length", "product_description_length", "product_photos_qty"),
    "zip_geo": ("src_line",),
    "category_names": ("src_line",),
}


class CsvTables(RawTables):
    """Raw exports given as headed CSV files, one path (file or folder) per table.

    Where an export has no ``src_line`` column, the line number is taken from
    the file order at the scan, before any shuffle (each multi-line CSV file
    is read whole by one task, so ids rise along the file).
    """

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        self.spark = apply_runtime_settings(spark)
        self.source_dir = None
        self.paths = paths
        self._scans: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._scans:
            schema = self.spark.createDataFrame([], RAW_SCHEMAS[name]).schema
            df = read_csv_export(self.spark, self.paths[name], schema, optional=CSV_OPTIONAL.get(name, ()))
            if "src_line" in df.columns:
                df = df.withColumn("src_line", F.coalesce(F.col("src_line"), line_in_folder(df)))
            self._scans[name] = df
        return self._scans[name]


def line_in_folder(df: DataFrame) -> F.Column:
    """A number that rises along the files of a scan in the order of their paths, and along each file.

    Spark packs files into tasks by size, so row ids alone don't follow the
    files' names. Each multi-line file is read by one task, from its start.
    """
    files = F.array(*map(F.lit, sorted(df.inputFiles())))
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return F.shiftleft(F.array_position(files, F.input_file_name()).cast("long"), 33) + row


class FrameTables(RawTables):
    """Raw tables given as DataFrames, for loads of one slice of an export."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = apply_runtime_settings(spark)
        self.source_dir = None
        self.frames = frames

    def table(self, name: str) -> DataFrame:
        return self.frames[name]
