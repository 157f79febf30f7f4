"""Load checks over the raw exports: the warehouse's not-null, key, reference,
value and length rules, the document collections' schema rules, and two data
hygiene reports (SKU collisions, zip prefixes with conflicting names).

Every check returns its violations as rows, so a load can report and
quarantine instead of failing, and the combined report runs all relational
checks in one Spark job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators.validation import (
    as_document, check_lengths, check_reference, check_rows, check_unique, document_rule_failures,
)
from marketlake.operators.rows import union_all
from marketlake.plans.curated import ID_MAX, NAME_MAX, STATE_MAX, STATUS_MAX
from marketlake.plans.documents import product_documents_from, review_documents_from
from marketlake.sources.raw import RawTables

# Text form of each raw table's row key.
ROW_KEYS = {
    "shop_customers": ("customer_id",),
    "shop_sellers": ("seller_id",),
    "zip_geo": ("src_line",),
    "order_headers": ("order_id",),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "shop_products": ("product_id",),
    "category_names": ("src_line",),
    "order_reviews": ("review_id", "order_id"),
    "promotions": ("promotion_id",),
}

# Columns that must not be null, per raw table (None: every column).
REQUIRED = {
    "shop_customers": None,
    "shop_sellers": None,
    "zip_geo": None,
    "category_names": None,
    "order_headers": ("order_id", "order_status", "order_purchase_timestamp"),
    "order_lines": ("order_id", "order_item_id", "shipping_limit_date"),
    "order_payments": ("order_id", "payment_sequential", "payment_type"),
    "shop_products": ("product_id",),
}

# Primary keys per raw table.
PRIMARY_KEYS = {
    "order_headers": ("order_id", "order_purchase_timestamp"),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "shop_customers": ("customer_id",),
    "shop_sellers": ("seller_id",),
    "shop_products": ("product_id",),
    "category_names": ("product_category_name",),
    "promotions": ("promotion_id",),
}

# References: (child table, column, parent table, parent column).
REFERENCES = (
    ("order_headers", "customer_id", "shop_customers", "customer_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "shop_products", "product_id"),
    ("order_lines", "seller_id", "shop_sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("promotions", "product_id", "shop_products", "product_id"),
)

# Text length limits per raw table and column.
LENGTH_LIMITS = {
    "order_headers": {"order_id": ID_MAX, "customer_id": ID_MAX, "order_status": STATUS_MAX},
    "order_lines": {"order_id": ID_MAX, "product_id": ID_MAX, "seller_id": ID_MAX},
    "order_payments": {"order_id": ID_MAX, "payment_type": STATUS_MAX},
    "shop_customers": {"customer_id": ID_MAX, "customer_unique_id": ID_MAX, "customer_city": NAME_MAX,
                       "customer_state": STATE_MAX},
    "shop_sellers": {"seller_id": ID_MAX, "seller_city": NAME_MAX, "seller_state": STATE_MAX},
    "shop_products": {"product_id": ID_MAX, "product_category_name": NAME_MAX},
    "zip_geo": {"geolocation_city": NAME_MAX, "geolocation_state": STATE_MAX},
    "category_names": {"product_category_name": NAME_MAX, "product_category_name_english": NAME_MAX},
}

# Document collection rules: required field paths and field types.
PRODUCT_DOC_REQUIRED = ("product_id_pg", "name", "display_price", "seller",
                        "seller.seller_id_pg", "seller.name", "seller.reputation_score")
PRODUCT_DOC_TYPES = {"product_id_pg": "string", "name": "string", "display_price": "number", "seller": "object",
                     "seller.seller_id_pg": "string", "seller.name": "string",
                     "seller.reputation_score": "number"}
REVIEW_DOC_REQUIRED = ("order_id_pg", "product_id_pg", "customer", "score", "creation_date")
REVIEW_DOC_TYPES = {"score": "int"}


def row_key(table: str) -> Column:
    return C.key_text(*ROW_KEYS[table])


def null_rules(df: DataFrame, table: str) -> list[tuple[str, Column]]:
    required = REQUIRED.get(table, ())
    return [(f"not_null:{c}", F.col(c).isNull()) for c in (df.columns if required is None else required)]


def value_rules() -> dict[str, list[tuple[str, Column]]]:
    """Checks on prices, payments, weights and promotions, per raw table."""
    rate = F.col("discount_rate")
    return {
        "order_lines": [("price_non_negative", F.col("price") < 0), ("freight_non_negative", F.col("freight_value") < 0)],
        "order_payments": [("installments_non_negative", F.col("payment_installments") < 0),
                           ("value_non_negative", F.col("payment_value") < 0)],
        "shop_products": [("weight_non_negative", F.col("product_weight_g") < 0)],
        "promotions": [("discount_range", (rate <= F.lit(Decimal("0"))) | (rate > F.lit(Decimal("1")))),
                       ("period_order", F.col("ends_at") < F.col("starts_at"))],
    }


def null_violations_from(raw: RawTables) -> DataFrame:
    return union_all([check_rows(raw.table(t), t, row_key(t), null_rules(raw.table(t), t)) for t in REQUIRED])


def null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose required columns are null: one row per distinct row and column."""
    return null_violations_from(RawTables(spark, source_dir))


def key_violations_from(raw: RawTables) -> DataFrame:
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        df = raw.table(table)
        parts.append(check_unique(df, table, [F.col(k) for k in keys]))
    parts.append(check_unique(raw.shop_products, "shop_products", [C.make_sku("product_id")], "unique_sku"))
    return union_all(parts)


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key values shared by different raw rows, and SKUs shared by different products."""
    return key_violations_from(RawTables(spark, source_dir))


def orphan_references_from(raw: RawTables) -> DataFrame:
    return union_all([
        check_reference(raw.table(child), child, row_key(child), col, raw.table(parent), pcol)
        for child, col, parent, pcol in REFERENCES
    ])


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows whose reference to another table matches no row there."""
    return orphan_references_from(RawTables(spark, source_dir))


def check_violations_from(raw: RawTables) -> DataFrame:
    return union_all([check_rows(raw.table(t), t, row_key(t), rules) for t, rules in value_rules().items()])


def check_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows failing the value checks on prices, payments, weights and promotions."""
    return check_violations_from(RawTables(spark, source_dir))


def length_violations_from(raw: RawTables) -> DataFrame:
    return union_all([check_lengths(raw.table(t), t, row_key(t), limits) for t, limits in LENGTH_LIMITS.items()])


def length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw text values longer than their warehouse column allows, with their length."""
    return length_violations_from(RawTables(spark, source_dir))


def load_validation_report_from(raw: RawTables) -> DataFrame:
    """Violations per table and rule; null, value and length rules share one pass over each table."""
    values = value_rules()
    parts = [key_violations_from(raw), orphan_references_from(raw)]
    for table in ROW_KEYS:
        df = raw.table(table)
        too_long = [(f"max_length:{c}", F.length(c) > most) for c, most in LENGTH_LIMITS.get(table, {}).items()]
        rules = null_rules(df, table) + values.get(table, []) + too_long
        if rules:
            parts.append(check_rows(df, table, row_key(table), rules))
    return union_all([p.select("table_name", "rule") for p in parts]).groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"))


def load_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts per table and rule over all relational load checks, in one job."""
    return load_validation_report_from(RawTables(spark, source_dir))


def validate_documents(docs: DataFrame, required, types) -> DataFrame:
    """Documents with an added ``_failed`` array of broken rule names.

    The parsed document is a column of its own, so that it is parsed once and not anew for every rule.
    """
    parsed = docs.withColumn("_document", as_document(docs))
    return parsed.select(*docs.columns, document_rule_failures(F.col("_document"), required, types).alias("_failed"))


def document_violations_from(product_docs: DataFrame, review_docs: DataFrame) -> DataFrame:
    p = validate_documents(product_docs, PRODUCT_DOC_REQUIRED, PRODUCT_DOC_TYPES).select(
        F.lit("product_docs").alias("collection"), F.lit(None).cast("string").alias("order_id_pg"),
        "product_id_pg", F.explode("_failed").alias("rule"))
    r = validate_documents(review_docs, REVIEW_DOC_REQUIRED, REVIEW_DOC_TYPES).select(
        F.lit("review_docs").alias("collection"), "order_id_pg", "product_id_pg",
        F.explode("_failed").alias("rule"))
    return p.unionByName(r)


def document_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product and review documents breaking the collections' required-field and type rules."""
    raw = RawTables(spark, source_dir)
    return document_violations_from(product_documents_from(raw.shop_products), review_documents_from(raw))


def sku_collisions(spark: SparkSession, source_dir: str, width: int = 8) -> DataFrame:
    """SKUs that the eight-character derivation gives to more than one product."""
    p = RawTables(spark, source_dir).shop_products.select("product_id", C.make_sku("product_id", width).alias("sku"))
    shared = p.groupBy("sku").agg(F.min("product_id").alias("_first"), F.max("product_id").alias("_last")).filter(
        "_first < _last")
    # Ids are gathered only for the SKUs that collide.
    ids = F.array_sort(F.collect_set("product_id"))
    return p.join(shared, "sku", "left_semi").groupBy("sku").agg(ids.alias("product_ids")).select(
        "sku", F.size("product_ids").cast("long").alias("product_count"), "product_ids")


def zip_prefix_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip prefixes whose geodata lines disagree on city or state text."""
    g = RawTables(spark, source_dir).zip_geo
    per_prefix = g.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("geolocation_city").alias("city_spellings"),
        F.count_distinct("geolocation_state").alias("state_values"),
        F.min_by("geolocation_city", "src_line").alias("first_city"),
    )
    return per_prefix.filter((F.col("city_spellings") > 1) | (F.col("state_values") > 1))



def _key_sql(table: str) -> str:
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in ROW_KEYS[table])


def _null_sql() -> str:
    cols = {
        "shop_customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                           "customer_state"],
        "shop_sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
        "zip_geo": ["src_line", "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                    "geolocation_city", "geolocation_state"],
        "category_names": ["src_line", "product_category_name", "product_category_name_english"],
    }
    parts = []
    for table, required in REQUIRED.items():
        for c in (cols[table] if required is None else required):
            parts.append(f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, {_key_sql(table)} AS row_key "
                         f"FROM (SELECT DISTINCT * FROM {table}) WHERE {c} IS NULL")
    return "\nUNION ALL\n".join(parts)


NULL_VIOLATIONS_SQL = _null_sql()

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, 'fk:{col}' AS rule, {_key_sql(child)} AS row_key, "
    f"CAST({col} AS VARCHAR) AS missing_value FROM (SELECT DISTINCT * FROM {child}) "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
    for child, col, parent, pcol in REFERENCES
)

CHECK_VIOLATIONS_SQL = """
SELECT 'order_lines' AS table_name, 'price_non_negative' AS rule, order_id || '|' || order_item_id AS row_key
FROM (SELECT DISTINCT * FROM order_lines) WHERE price < 0
UNION ALL SELECT 'order_lines', 'freight_non_negative', order_id || '|' || order_item_id
FROM (SELECT DISTINCT * FROM order_lines) WHERE freight_value < 0
UNION ALL SELECT 'order_payments', 'installments_non_negative', order_id || '|' || payment_sequential
FROM (SELECT DISTINCT * FROM order_payments) WHERE payment_installments < 0
UNION ALL SELECT 'order_payments', 'value_non_negative', order_id || '|' || payment_sequential
FROM (SELECT DISTINCT * FROM order_payments) WHERE payment_value < 0
UNION ALL SELECT 'shop_products', 'weight_non_negative', product_id
FROM (SELECT DISTINCT * FROM shop_products) WHERE product_weight_g < 0
UNION ALL SELECT 'promotions', 'discount_range', promotion_id
FROM (SELECT DISTINCT * FROM promotions) WHERE discount_rate <= 0 OR discount_rate > 1
UNION ALL SELECT 'promotions', 'period_order', promotion_id
FROM (SELECT DISTINCT * FROM promotions) WHERE ends_at < starts_at
"""

LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, 'max_length:{col}' AS rule, {_key_sql(table)} AS row_key, "
    f"length({col})::INTEGER AS length FROM (SELECT DISTINCT * FROM {table}) WHERE length({col}) > {limit}"
    for table, limits in LENGTH_LIMITS.items() for col, limit in limits.items()
)

KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{table}' AS table_name, 'primary_key' AS rule, "
     + " || '|' || ".join(
         "strftime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')" if k == "order_purchase_timestamp"
         else f"CAST({k} AS VARCHAR)" for k in keys)
     + f" AS row_key, count(*) AS copies FROM (SELECT DISTINCT * FROM {table}) WHERE "
     + " AND ".join(f"{k} IS NOT NULL" for k in keys)
     + " GROUP BY " + ", ".join(keys) + " HAVING count(*) >= 2"
     for table, keys in PRIMARY_KEYS.items()]
    + ["SELECT 'shop_products', 'unique_sku', 'SKU-' || upper(substr(product_id, 1, 8)), count(*) "
       "FROM (SELECT DISTINCT * FROM shop_products) WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) >= 2"]
)

SKU_COLLISIONS_SQL = """
SELECT 'SKU-' || upper(substr(product_id, 1, 8)) AS sku, count(DISTINCT product_id) AS product_count,
       list_sort(list(DISTINCT product_id)) AS product_ids
FROM shop_products GROUP BY 1 HAVING count(DISTINCT product_id) >= 2
"""

ZIP_PREFIX_CONFLICTS_SQL = """
SELECT geolocation_zip_code_prefix, count(*) AS lines, count(DISTINCT geolocation_city) AS city_spellings,
       count(DISTINCT geolocation_state) AS state_values, arg_min(geolocation_city, src_line) AS first_city
FROM zip_geo GROUP BY 1
HAVING count(DISTINCT geolocation_city) > 1 OR count(DISTINCT geolocation_state) > 1
"""

LOAD_VALIDATION_REPORT_SQL = f"""
SELECT table_name, rule, count(*) AS violations FROM (
  SELECT table_name, rule FROM ({NULL_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, rule FROM ({KEY_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, rule FROM ({ORPHAN_REFERENCES_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_VIOLATIONS_SQL})
  UNION ALL SELECT table_name, rule FROM ({LENGTH_VIOLATIONS_SQL})
) GROUP BY 1, 2
"""
