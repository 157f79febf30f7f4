"""Rule checks that return violations as rows instead of failing a write.

Each check reads a table once: the failed rules of a row are gathered into an
array and exploded, so adding a rule adds no scan. Exact repeated input rows
are collapsed first, so they report once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import columns as C

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def check_rows(df: DataFrame, table: str, key: Column, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One ``(table_name, rule, row_key)`` row per distinct input row and failed check.

    A check is ``(rule, failed)``; a null ``failed`` passes.
    """
    failures = [F.when(F.coalesce(failed, F.lit(False)), F.lit(rule)) for rule, failed in checks]
    out = df.distinct().select(key.alias("row_key"),
                               F.explode(F.filter(F.array(*failures), lambda r: r.isNotNull())).alias("rule"))
    return out.select(F.lit(table).alias("table_name"), "rule", "row_key")


def check_lengths(df: DataFrame, table: str, key: Column, limits: dict[str, int]) -> DataFrame:
    """Over-long text values: ``(table_name, rule, row_key, length)``."""
    distinct = df.distinct()
    failures = [
        F.when(F.length(col) > limit, F.struct(F.lit(f"max_length:{col}").alias("rule"),
                                                F.length(col).cast("int").alias("length")))
        for col, limit in limits.items()
    ]
    out = distinct.select(key.alias("row_key"), F.explode(F.filter(F.array(*failures), lambda x: x.isNotNull())).alias("_f"))
    return out.select(F.lit(table).alias("table_name"), F.col("_f.rule").alias("rule"), "row_key",
                      F.col("_f.length").alias("length"))


def check_unique(df: DataFrame, table: str, keys: Sequence[Column], rule: str = "primary_key") -> DataFrame:
    """Key values held by two or more distinct rows: ``(table_name, rule, row_key, copies)``.

    Rows with a null key part are ignored. Keys are compared by value; only
    the reported text formats timestamps as 'YYYY-MM-DD HH:MM:SS'. Partial
    aggregation reduces a key with many rows before the shuffle.
    """
    distinct = df.distinct()
    keyed = distinct.select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    names = [f"_k{i}" for i in range(len(keys))]
    not_null = F.lit(True)
    for name in names:
        not_null = not_null & F.col(name).isNotNull()
    counts = keyed.filter(not_null).groupBy(*names).agg(
        F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    text = [C.ts_text(n) if isinstance(counts.schema[n].dataType, T.TimestampType) else F.col(n) for n in names]
    return counts.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                         C.key_text(*text).alias("row_key"), "copies")


def check_reference(child: DataFrame, table: str, key: Column, fk: str, parent: DataFrame,
                    parent_key: str) -> DataFrame:
    """Distinct child rows whose non-null ``fk`` matches no ``parent_key``:
    ``(table_name, rule, row_key, missing_value)``."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    rows = child.distinct().filter(F.col(fk).isNotNull())
    missing = rows.join(parents, rows[fk] == parents["_pk"], "left_anti")
    return missing.select(F.lit(table).alias("table_name"), F.lit(f"fk:{fk}").alias("rule"),
                          key.alias("row_key"), F.col(fk).cast("string").alias("missing_value"))


# ---- document rules ---------------------------------------------------------

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")
INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _type_ok(value: Column, kind: str) -> Column:
    schema = F.schema_of_variant(value)
    if kind == "string":
        return schema == F.lit("STRING")
    if kind == "object":
        return F.startswith(schema, F.lit("OBJECT"))
    if kind == "number":
        return F.exists(F.array(*[F.lit(t) for t in NUMBER_TYPES]), lambda t: F.startswith(schema, t))
    if kind == "int":
        return schema.isin(*INT_TYPES) & F.try_variant_get(value, "$", "int").isNotNull()
    raise ValueError(kind)


def document_rule_failures(doc: Column, required: Sequence[str], types: dict[str, str]) -> Column:
    """Array of failed rule names for one variant document.

    ``required`` paths must be present (a JSON null counts as present); a path
    in ``types`` must have that type when present (a null has no type). A
    nested path is only checked when its parent is an object.
    """
    def parent_is_object(path: str) -> Column:
        parts = path.split(".")
        if len(parts) == 1:
            return F.lit(True)
        parent = F.try_variant_get(doc, "$." + ".".join(parts[:-1]), "variant")
        return F.coalesce(F.startswith(F.schema_of_variant(parent), F.lit("OBJECT")), F.lit(False))

    checks = []
    for path in required:
        value = F.try_variant_get(doc, f"$.{path}", "variant")
        checks.append(F.when(parent_is_object(path) & value.isNull(), F.lit(f"required:{path}")))
    for path, kind in types.items():
        value = F.try_variant_get(doc, f"$.{path}", "variant")
        bad = parent_is_object(path) & value.isNotNull() & ~F.coalesce(_type_ok(value, kind), F.lit(False))
        checks.append(F.when(bad, F.lit(f"type:{path}")))
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def as_document(df: DataFrame) -> Column:
    """A row as a variant document; null fields stay present as JSON null."""
    return F.parse_json(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}))
