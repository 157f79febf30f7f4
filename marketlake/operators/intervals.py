"""How many ranges of a key cover each moment, found by one sweep over all keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.store import TableStore

# Stands for the end of a range without one; later than any timestamp.
NEVER = (1 << 63) - 1


def _carried(rows: DataFrame, name: str, value: Column, reduce: Callable[[Column], Column],
             merge: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``: ``value`` reduced over all rows so far.

    Each range partition starts with what those before it come to, which a
    table with one row per partition tells.
    """
    parts = rows.withColumn("_value", value).groupBy("_part").agg(reduce(F.col("_value")).alias("_value"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_part", reduce(F.col("_value")).over(before).alias("_before"))
    here = rows.withColumn(name, reduce(value).over(Window.partitionBy("_part").orderBy("_row")))
    return here.join(F.broadcast(carried), "_part").withColumn(name, merge(F.col("_before"), F.col(name))).drop("_before")


def coverage(ranges: DataFrame, key: str, start: str, end: str, store: TableStore) -> DataFrame:
    """``(key, starts_at, ends_at, running, campaign_starts_at, campaign_ends_at)`` for half-open time ranges.

    One row per longest stretch in which the same number of the key's ranges,
    at least one, is running; the campaign is the longest unbroken time around
    it with at least one. A null end means without end. Ranges that end when or
    before they start never run.

    Starts count up and ends count down. Each key's changes sum to zero, so one
    running sum over all keys in order starts anew with every key, and a key
    with many ranges is spread over several tasks.
    """
    first, last = F.unix_micros(start), F.coalesce(F.unix_micros(end), F.lit(NEVER))
    changes = ranges.filter(F.col(key).isNotNull() & (first < last)).select(
        F.col(key).alias("key"), F.explode(F.array(
            F.struct(first.alias("at"), F.lit(1).alias("change")), F.struct(last.alias("at"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.groupBy("key", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change")).filter("change != 0")
    rows = store.replace("changes", changes.orderBy("key", "at").withColumn("_row", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_row", 33))

    rows = _carried(rows, "running", F.col("change"), F.sum, lambda before, here: F.coalesce(before, F.lit(0)) + here)
    opens = F.when(F.col("running") == F.col("change"), F.col("_row"))
    rows = _carried(rows, "campaign", opens, F.max, lambda before, here: F.greatest(before, here))
    rows = store.replace("sweep", rows)

    # A stretch ends at the next change, which for the last row of a partition is the first of a later one.
    firsts = rows.groupBy("_part").agg(F.min_by("at", "_row").alias("_first"))
    later = F.lead("_first").over(Window.orderBy("_part"))
    following = firsts.select("_part", later.alias("_later"))
    until = F.coalesce(F.lead("at").over(Window.partitionBy("_part").orderBy("_row")), F.col("_later"))
    stretches = rows.join(F.broadcast(following), "_part").withColumn("until", until).filter("running > 0")
    campaigns = rows.groupBy(F.col("campaign").alias("_campaign")).agg(F.min("at").alias("_from"), F.max("at").alias("_to"))

    def moment(micros: str) -> Column:
        return F.timestamp_micros(F.when(F.col(micros) < NEVER, F.col(micros)))

    return stretches.join(campaigns, F.col("campaign") == F.col("_campaign")).select(
        F.col("key").alias(key), moment("at").alias("starts_at"), moment("until").alias("ends_at"), "running",
        moment("_from").alias("campaign_starts_at"), moment("_to").alias("campaign_ends_at"))
