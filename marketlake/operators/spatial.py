"""Joins and areas on a map: nearest neighbours, convex areas of scattered points, and an order that keeps neighbours together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import EARTH_RADIUS_KM, haversine_km
from marketlake.operators.rows import union_all
from marketlake.sources.store import TableStore

# ---- nearest neighbours --------------------------------------------------------

CELL = ["cell_x", "cell_y", "cell_z"]


def _cells(km: float) -> list[Column]:
    """The cube of edge ``km`` that a point of the globe lies in. Cubes know no poles and no date line."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS_KM / km)).cast("int").alias(name) for axis, name in zip(axes, CELL)]


def nearest_targets(places: DataFrame, targets: DataFrame, k: int, store: TableStore, first_km: float = 10.0,
                    widen: float = 6.0) -> DataFrame:
    """``(place, rank, target, distance_km)``: the ``k`` nearest targets of every place, ties to the smaller target.

    ``places`` has ``(place, lat, lng)`` and ``targets`` has ``(target, lat,
    lng)``, in degrees. Both sides meet in cells of a grid. A place looks into
    its own cell and those around it, which hold every target within one edge
    length. With ``k`` targets that near it is settled; all others look again in
    wider cells, up to cells as wide as the globe. So places in a crowded area
    never meet far targets, and lonely ones still find theirs. Only the ``k``
    smallest targets of one spot can be among the nearest of any place; the
    rest don't take part.
    """
    spot = Window.partitionBy("lat", "lng").orderBy("target")
    targets = store.replace("targets", targets.withColumn("nth", F.row_number().over(spot)).filter(F.col("nth") <= k).drop("nth"))
    places = store.replace("places", places)
    left, found, km = places, [], first_km
    nearest = Window.partitionBy("place").orderBy("distance_km", "target")
    around = F.array(*[F.struct(*[F.lit(step).alias(c) for c, step in zip(CELL, (x, y, z))])
                       for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    while True:
        everywhere = km >= 2 * EARTH_RADIUS_KM
        looks = left.select("place", "lat", "lng", *_cells(km)).withColumn("step", F.explode(around)).select(
            "place", F.col("lat").alias("from_lat"), F.col("lng").alias("from_lng"),
            *[(F.col(c) + F.col("step")[c]).alias(c) for c in CELL])
        met = looks.join(targets.select("*", *_cells(km)), CELL).select(
            "place", "target", haversine_km("from_lat", "from_lng", "lat", "lng").alias("distance_km"))
        if not everywhere:
            met = met.filter(F.col("distance_km") < km)
        ranked = met.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        if not everywhere:
            ranked = ranked.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("place"))).filter(F.col("n") == k)
        found.append(store.replace(f"within_{len(found)}", ranked.select("place", "rank", "target", "distance_km")))
        if everywhere:
            return union_all(found)
        left = places.join(union_all(found).filter("rank = 1"), "place", "left_anti")
        if left.isEmpty():
            return union_all(found)
        km *= widen


# ---- areas -------------------------------------------------------------------------

def hull(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Corners of the smallest convex area around some points, counter-clockwise; points on its edges are no corners.

    A line gives its two ends, equal points give one.
    """
    points = sorted(set(points))
    if len(points) < 3:
        return points

    def half(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
        chain: list[tuple[float, float]] = []
        for x, y in points:
            while len(chain) > 1 and ((chain[-1][0] - chain[-2][0]) * (y - chain[-2][1])
                                      <= (chain[-1][1] - chain[-2][1]) * (x - chain[-2][0])):
                chain.pop()
            chain.append((x, y))
        return chain[:-1]

    return half(points) + half(points[::-1])


def convex_areas(points: DataFrame, key: str) -> DataFrame:
    """``(key, sides)`` for points ``(key, x, y)``: the smallest convex area around those of each key.

    ``sides`` lists the area's sides as ``(ax, ay, bx, by)``, counter-clockwise;
    a single point is one side of no length, a line is two. The area around
    areas is the area around their points, so every task first reduces the
    points that it reads to a few corners.
    """
    points = points.select(key, "x", "y")

    def corners(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict = {}
        for batch in batches:
            for name, rows in batch.groupby(key, dropna=False):
                found[name] = hull([*found.get(name, []), *zip(rows["x"], rows["y"])])
        yield pd.DataFrame([(name, *corner) for name, area in found.items() for corner in area], columns=[key, "x", "y"])

    def sides(rows: pd.DataFrame) -> pd.DataFrame:
        found = hull(list(zip(rows["x"], rows["y"])))
        joined = [dict(ax=a[0], ay=a[1], bx=b[0], by=b[1]) for a, b in zip(found, found[1:] + found[:1])]
        return pd.DataFrame({key: [rows[key].iloc[0]], "sides": [joined]})

    side = "struct<ax:double,ay:double,bx:double,by:double>"
    return points.mapInPandas(corners, points.schema).groupBy(key).applyInPandas(
        sides, f"{key} {points.schema[key].dataType.simpleString()}, sides array<{side}>")


def distance_to_area(x: Column, y: Column, sides: str) -> Column:
    """Plane distance from a point to an area of ``convex_areas``, 0 inside it."""
    def to_side(s: Column) -> Column:
        dx, dy = s["bx"] - s["ax"], s["by"] - s["ay"]
        length = dx * dx + dy * dy
        along = F.when(length > 0, ((x - s["ax"]) * dx + (y - s["ay"]) * dy) / length).otherwise(0.0)
        along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
        return F.hypot(x - (s["ax"] + along * dx), y - (s["ay"] + along * dy))

    left_of = lambda s: (s["bx"] - s["ax"]) * (y - s["ay"]) >= (s["by"] - s["ay"]) * (x - s["ax"])
    inside = (F.size(sides) > 2) & F.forall(sides, left_of)
    return F.when(inside, 0.0).otherwise(F.array_min(F.transform(sides, to_side)))


# ---- order -------------------------------------------------------------------------

def curve_place(x: Column, y: Column, low: float = -180.0, high: float = 180.0, levels: int = 20) -> Column:
    """Place of a point along a Hilbert curve that fills the square from ``low`` to ``high``.

    The curve never jumps, so a stretch of it covers a compact area, and points
    that are near each other in both directions mostly have near places. Each
    level splits every square in four. Points outside count as on the border.
    """
    last = (1 << levels) - 1

    def step(value: Column) -> Column:
        inside = F.greatest(F.lit(low), F.least(F.lit(high), value))
        return F.floor((inside - low) * (last / (high - low))).cast("long")

    def enter(at: Column, level: Column) -> Column:
        """Add the quarter that the point lies in, and turn that quarter the way the curve runs through it."""
        right, upper = F.getbit(at["x"], level).cast("long"), F.getbit(at["y"], level).cast("long")
        turn = lambda value: F.when((upper == 0) & (right == 1), last - value).otherwise(value)
        return F.struct(F.when(upper == 0, turn(at["y"])).otherwise(at["x"]).alias("x"),
                        F.when(upper == 0, turn(at["x"])).otherwise(at["y"]).alias("y"),
                        (at["place"] * 4 + (right * 3).bitwiseXOR(upper)).alias("place"))

    start = F.struct(step(x).alias("x"), step(y).alias("y"), F.lit(0).cast("long").alias("place"))
    return F.aggregate(F.array(*map(F.lit, reversed(range(levels)))), start, enter, lambda at: at["place"])
