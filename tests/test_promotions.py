"""Overlapping ranges, against reference SQL, a count by moment and small cases."""

from __future__ import annotations

import datetime as dt
import random

from comparing import assert_same_rows
from pyspark.sql import functions as F

from marketlake.operators.intervals import coverage
from marketlake.plans import promotions
from marketlake.sources.store import TableStore

START = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def days(spark, ranges, store_dir):
    """Coverage of ranges given in days; results in days too, None for no end."""
    at = lambda day: None if day is None else START + dt.timedelta(days=day)
    frame = spark.createDataFrame([(k, at(a), at(b)) for k, a, b in ranges], "k string, a timestamp, b timestamp").repartition(4)
    found = coverage(frame, "k", "a", "b", TableStore(spark, store_dir))
    day = lambda c: ((F.unix_seconds(c) - int(START.timestamp())) / 86400).cast("int")
    times = [day(c) for c in ("starts_at", "ends_at", "campaign_starts_at", "campaign_ends_at")]
    return sorted(map(tuple, found.select("k", *times[:2], "running", *times[2:]).collect()), key=lambda r: (r[0], r[1]))


def test_overlaps_match_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(promotions.promotion_overlaps(spark, folder), folder, promotions.PROMOTION_OVERLAPS_SQL)


def test_touching_nested_open_equal_and_empty_ranges(spark, scratch):
    ranges = [("touch", 0, 2), ("touch", 2, 5), ("nested", 0, 9), ("nested", 3, 4), ("open", 1, None), ("open", 4, None),
              ("equal", 0, 1), ("equal", 0, 1), ("gap", 0, 1), ("gap", 3, 4), ("never", 5, 5), ("never", 5, 3), (None, 0, 9)]
    assert days(spark, ranges, scratch) == [
        ("equal", 0, 1, 2, 0, 1),
        ("gap", 0, 1, 1, 0, 1), ("gap", 3, 4, 1, 3, 4),
        ("nested", 0, 3, 1, 0, 9), ("nested", 3, 4, 2, 0, 9), ("nested", 4, 9, 1, 0, 9),
        ("open", 1, 4, 1, 1, None), ("open", 4, None, 2, 1, None),
        ("touch", 0, 5, 1, 0, 5)]


def test_a_busy_key_equals_a_count_by_day(spark, scratch):
    rng = random.Random(8)
    ranges = [("busy", a := rng.randrange(400), a + rng.randrange(1, 5)) for _ in range(300)]
    ranges += [(f"k{i}", i, i + 3) for i in range(50)]
    running = {}
    for key, a, b in ranges:
        for day in range(a, b):
            running[key, day] = running.get((key, day), 0) + 1
    found = days(spark, ranges, scratch)
    assert {(k, day): n for k, a, b, n, _, _ in found for day in range(a, b)} == running
    for key, a, b, n, first, last in found:
        assert n not in (running.get((key, a - 1)), running.get((key, b)))
        assert all((key, day) in running for day in range(first, last))
        assert (key, first - 1) not in running and (key, last) not in running


def test_no_ranges(spark, scratch):
    assert days(spark, [], scratch) == []
