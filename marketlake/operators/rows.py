"""Row-level operators: first row per key, key conflicts, reference flags, top-k per group.

All of them are skew-safe: a key holding a large share of the rows is reduced by
partial (map-side) aggregation or split by a salt before it reaches one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import new_uuid
from marketlake.sources.store import TableStore


def first_by(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (first in file order).

    Written as a ``min`` over a struct led by the order column, so it runs as a
    hash aggregate with partial aggregation: a hot key is reduced map-side
    instead of being sorted in one task. ``order_col`` must be unique per key.
    Null keys form one group, like any other value.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.min(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_first")
    grouped = df.groupBy(*keys).agg(packed)
    return grouped.select(*keys, F.col(f"_first.{order_col}").alias(order_col),
                          *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def split_key_conflicts(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Split distinct rows into rows whose key no other row shares, and (lazily) rows whose key is shared.

    The first part comes from one aggregation and no join: for a key held by
    a single row, the ``min`` of the row struct is that row. A hot key is
    reduced by partial aggregation. Only the second part, built when called,
    joins the (rare) shared keys back to the rows. Exact repeats must be
    collapsed first.
    """
    cols = rows.columns
    per_key = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_key_rows"),
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"),
    )
    unique = per_key.filter(F.col("_key_rows") == 1).select(*[F.col(f"_row.{c}").alias(c) for c in cols])

    def shared() -> DataFrame:
        shared_keys = per_key.filter(F.col("_key_rows") > 1).select(*[F.col(k).alias(f"_sk_{k}") for k in keys])
        cond = [rows[k].eqNullSafe(shared_keys[f"_sk_{k}"]) for k in keys]
        return rows.join(shared_keys, cond, "left_semi")

    return unique, shared


def with_shared_key_flag(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: whether another row has the same key. Exact repeats must be collapsed first.

    For passes that need both kinds of rows: all come out of one shuffle by
    key, or of none where the rows are already placed by part of it.
    """
    return rows.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1)


def with_reference_flag(df: DataFrame, fk: str | Sequence[str], parent: DataFrame,
                        parent_key: str | Sequence[str] | None = None,
                        name: str = "_ref_found") -> DataFrame:
    """Add ``name``: whether the row's reference exists in ``parent``.

    ``parent`` keys must be unique. A null reference gets a null flag, which
    callers treat as passing.
    """
    fks = [fk] if isinstance(fk, str) else list(fk)
    pks = fks if parent_key is None else ([parent_key] if isinstance(parent_key, str) else list(parent_key))
    keys = parent.select(*[F.col(p).alias(f"_pk{i}") for i, p in enumerate(pks)], F.lit(True).alias(name))
    cond = [df[f] == keys[f"_pk{i}"] for i, f in enumerate(fks)]
    return df.join(keys, cond, "left").select(*df.columns, name)


def missing_reference_flag(df: DataFrame, fk: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """Add boolean ``name``: the row's non-null ``fk`` matches no ``parent_key``.

    Always a join, so that nothing runs while the plan is built; adaptive
    execution broadcasts a parent it measures small and splits a hot key.
    """
    keys = parent.select(F.col(parent_key).alias("_pk"), F.lit(True).alias("_found"))
    joined = df.join(keys, df[fk] == keys["_pk"], "left")
    return joined.select(*df.columns, (F.col(fk).isNotNull() & F.col("_found").isNull()).alias(name))


def unusual_references(df: DataFrame, fk: str, parent: DataFrame) -> DataFrame:
    """The non-null values of ``fk`` that do not match exactly one ``parent`` row.

    Returns ``(_pk, _found)``: one row with false for a value without a match,
    and as many with true as a value has matches. A left join with them gives
    the same rows as one with ``parent``.
    """
    values = df.select(F.col(fk).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    keys = parent.select(F.col(fk).alias("_key"))
    met = values.join(keys, F.col("_pk") == F.col("_key"), "left").withColumn(
        "_matches", F.count("_key").over(Window.partitionBy("_pk")))
    return met.filter(F.col("_matches") != 1).select("_pk", (F.col("_matches") > 0).alias("_found"))


def rules_array(*checks: tuple[str, Column]) -> Column:
    """Names of the failed checks, in the order given; empty when all pass.

    Each check is ``(rule_name, failed)``; a null ``failed`` counts as passing.
    """
    return F.filter(
        F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(rule)) for rule, failed in checks]),
        lambda r: r.isNotNull(),
    )


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 32, salt_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols``, with their rank.

    Two passes keep a hot group out of one task: rows are first ranked within
    ``(group, salt)`` sub-groups and only each sub-group's top ``k`` survive;
    the final ranking then sees at most ``k * salt_buckets`` rows per group.
    ``order_cols`` must give a total order (end with a unique tiebreak). The
    salt is a hash of ``salt_col`` (or of the whole row), so it is the same
    when a task is retried.
    """
    salt_source = [F.col(salt_col)] if salt_col else [F.col(c) for c in df.columns]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_source), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    pre = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return pre.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each defaulted column the input lacks; columns already present (nulls included) stay as they are."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def stamp_rows(df: DataFrame, id_col: str | None = None, ts_col: str | None = None) -> DataFrame:
    """Add a generated UUID key and/or a load timestamp where the input has none."""
    defaults = {}
    if id_col:
        defaults[id_col] = new_uuid()
    if ts_col:
        defaults[ts_col] = F.current_timestamp()
    return with_defaults(df, defaults)


def unwind(df: DataFrame, col: str) -> DataFrame:
    """One row per array element; a row whose array is null or empty is kept once with a null element."""
    return df.withColumn(col, F.explode_outer(col))


def placed_in_order(df: DataFrame, order_cols: Sequence[str | Column], store: TableStore, table: str,
                    name: str = "position") -> DataFrame:
    """``df`` stored as ``table`` in one order, with each row's place in it from 0.

    The sort is spread over range partitions. Each one starts where those before
    it end, which a table with one row per partition tells. The sorted rows are
    stored first, so a repeated task cannot move a row.
    """
    rows = store.replace(table, df.orderBy(*order_cols).withColumn("_row", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), "_part").select(*df.columns, place.alias(name))


def medians(df: DataFrame, keys: Sequence[str], values: Sequence[str], store: TableStore) -> DataFrame:
    """The exact median of each value column per key; an even number of rows takes the mean of the two middle ones.

    All values are sorted together, spread over range partitions, and the
    middle ones looked up by their place. So no key is gathered in one task.
    """
    long = df.select(*keys, F.posexplode(F.array(*values)).alias("_which", "_value")).filter(F.col("_value").isNotNull())
    placed = placed_in_order(long, [*keys, "_which", "_value"], store, "sorted_values")
    spans = placed.groupBy(*keys, "_which").agg(F.min("position").alias("_start"), F.count(F.lit(1)).alias("_n"))
    middle = F.array_distinct(F.transform(F.array(F.col("_n") - 1, F.col("_n")), lambda n: F.col("_start") + F.floor(n / 2)))
    middle = spans.select(*keys, "_which", F.explode(middle).alias("position"))
    found = middle.join(placed.select("position", "_value"), "position")
    return found.groupBy(*keys).agg(*[F.avg(F.when(F.col("_which") == i, F.col("_value"))).alias(value)
                                      for i, value in enumerate(values)])


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Rows of all frames, matched by column name."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
