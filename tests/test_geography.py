"""Nearest sellers, misplaced points, orders by location and misspelt cities, against SQL, brute force and small cases."""

from __future__ import annotations

import glob
import math
import random

import pyarrow.parquet as pq
import pytest
from comparing import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from marketlake.operators.rows import medians
from marketlake.operators.spatial import convex_areas, curve_place, distance_to_area, hull, nearest_targets
from marketlake.plans import geography, reports
from marketlake.sources.store import TableStore

CASES = [
    (geography.nearest_sellers, geography.NEAREST_SELLERS_SQL),
    (geography.misspelt_cities, geography.MISSPELT_CITIES_SQL),
    (geography.orders_clustered_by_location, geography.ORDERS_BY_LOCATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_sql(spark, sf0001, odd_dir, job, sql):
    for folder in (sf0001, odd_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_nearest_targets_near_poles_and_the_date_line(spark, scratch):
    rng = random.Random(4)
    spot = lambda: (rng.choice([-90.0, -89.9, 0.0, 12.3, 89.5]), rng.choice([-180.0, -179.99, 0.0, 179.99, rng.uniform(-180, 180)]))
    places, targets = [(i, *spot()) for i in range(40)], [(f"t{i:03}", *spot()) for i in range(90)]

    def km(a, b):
        (p1, l1), (p2, l2) = (tuple(map(math.radians, x[1:])) for x in (a, b))
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    found = nearest_targets(spark.createDataFrame(places, "place int, lat double, lng double"),
                            spark.createDataFrame(targets, "target string, lat double, lng double"), 3, TableStore(spark, scratch))
    got = {}
    for row in found.collect():
        got.setdefault(row["place"], {})[row["rank"]] = row["distance_km"]
    for place in places:
        wanted = sorted(km(place, target) for target in targets)[:3]
        assert [got[place[0]][rank] for rank in (1, 2, 3)] == pytest.approx(wanted, abs=1e-6)


def test_fewer_targets_than_asked_for_are_all_listed(spark, scratch):
    places = spark.createDataFrame([(1, 0.0, 0.0)], "place int, lat double, lng double")
    targets = spark.createDataFrame([("a", 10.0, 170.0)], "target string, lat double, lng double")
    assert [r["target"] for r in nearest_targets(places, targets, 3, TableStore(spark, f"{scratch}/a")).collect()] == ["a"]
    assert nearest_targets(places, targets.limit(0), 3, TableStore(spark, f"{scratch}/b")).count() == 0


def test_medians_of_odd_even_and_tied_values(spark, scratch):
    rows = [("a", 3.0, 1.0), ("a", 1.0, 1.0), ("a", 2.0, 5.0), ("b", 4.0, -1.0), ("b", 1.0, -2.0), (None, 7.0, 7.0)]
    found = medians(spark.createDataFrame(rows, "k string, u double, v double"), ["k"], ["u", "v"], TableStore(spark, scratch))
    assert {tuple(r) for r in found.collect()} == {("a", 2.0, 1.0), ("b", 2.5, -1.5), (None, 7.0, 7.0)}


def test_areas_of_squares_lines_and_points(spark):
    inner = [(x / 4, y / 4) for x in range(5) for y in range(5)]
    assert hull(inner) == [(0, 0), (1, 0), (1, 1), (0, 1)]
    assert hull([(0, 0), (2, 2), (1, 1), (1, 1)]) == [(0, 0), (2, 2)]
    rows = [("square", x, y) for x, y in inner] + [("line", 0.0, 0.0), ("line", 2.0, 0.0), ("line", 1.0, 0.0), ("point", 5.0, 5.0)]
    areas = convex_areas(spark.createDataFrame(rows, "k string, x double, y double").repartition(5), "k")
    asked = spark.createDataFrame([("square", 0.5, 0.5), ("square", 1.0, 0.3), ("square", 2.0, 2.0), ("square", 0.5, -3.0),
                                   ("line", 1.0, 2.0), ("line", 3.0, 0.0), ("point", 5.0, 9.0)], "k string, px double, py double")
    found = asked.join(areas, "k").select("k", "px", distance_to_area(F.col("px"), F.col("py"), "sides").alias("d")).collect()
    assert {(r["k"], r["px"]): round(r["d"], 9) for r in found if (r["k"], r["px"]) != ("square", 0.5)} == {
        ("square", 1.0): 0, ("square", 2.0): round(math.sqrt(2), 9), ("line", 1.0): 2, ("line", 3.0): 1, ("point", 5.0): 4}
    assert sorted(r["d"] for r in found if (r["k"], r["px"]) == ("square", 0.5)) == [0, 3]


def test_misplaced_points_name_their_cause(spark, scratch):
    # A made-up state of nine prefixes around (-46, -23), each with three right lines.
    lines = [(10 * i + j, i, -23.0 + i // 3 * 0.4, -46.0 + i % 3 * 0.4, "SP") for i in range(9) for j in range(3)]
    wrong = [(901, 4, -46.0, -23.0, "SP"), (902, 4, 23.0, -46.0, "SP"), (903, 4, -23.0, 46.0, "SP"), (904, 4, 5.0, 5.0, "SP"),
             (905, 0, -23.4, -46.0, "SP"), (906, 1, 1.0, 2.0, "XX")]
    zip_geo = spark.createDataFrame(lines + wrong, "src_line long, geolocation_zip_code_prefix int, geolocation_lat double, "
                                                   "geolocation_lng double, geolocation_state string")
    found = geography.misplaced_points(zip_geo, TableStore(spark, scratch)).collect()
    assert {r["src_line"]: r["likely_cause"] for r in found} == {901: "swapped", 902: "sign", 903: "sign", 904: None}


def test_misplaced_points_equal_a_plain_search(spark, odd_dir):
    from statistics import median

    rows = pq.read_table(f"{odd_dir}/zip_geo.parquet").to_pylist()
    by_prefix, middle = {}, {}
    for r in rows:
        by_prefix.setdefault((r["geolocation_state"], r["geolocation_zip_code_prefix"]), []).append(
            (r["geolocation_lng"], r["geolocation_lat"]))
    for (state, _), points in by_prefix.items():
        middle.setdefault(state, []).append((median(x for x, _ in points), median(y for _, y in points)))

    def distance(point, area):
        """Distance to the nearest of all lines between two points, and 0 in any triangle of them."""
        x, y = point
        best = min(math.hypot(x - a, y - b) for a, b in area)
        for i, (ax, ay) in enumerate(area):
            for bx, by in area[:i]:
                length = (bx - ax) ** 2 + (by - ay) ** 2
                if length:
                    t = max(0.0, min(1.0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length))
                    best = min(best, math.hypot(x - ax - t * (bx - ax), y - ay - t * (by - ay)))
        turns = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for (ax, ay), (bx, by) in zip(area, area[1:] + area[:1])]
        return 0.0 if len(area) > 2 and min(turns) >= 0 else best

    areas = {state: hull(points) for state, points in middle.items()}
    wanted = {r["src_line"]: distance((r["geolocation_lng"], r["geolocation_lat"]), areas[r["geolocation_state"]]) for r in rows}
    wanted = {line: d for line, d in wanted.items() if d > 0.5}
    got = {r["src_line"]: r["distance_deg"] for r in geography.misplaced_zip_points(spark, odd_dir).collect()}
    assert got == pytest.approx(wanted) and got


def read_rows(folder: str, box: tuple[float, float, float, float], x: str, y: str) -> tuple[int, int]:
    """Rows in row groups that can hold a point of the box, and all rows."""
    read = total = 0
    for path in glob.glob(f"{folder}/batch=*/*.parquet"):
        meta = pq.read_metadata(path)
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            (x0, x1), (y0, y1) = ((s.min, s.max) for s in (group.column(names.index(c)).statistics for c in (x, y)))
            total += group.num_rows
            read += group.num_rows if x0 < box[2] and x1 > box[0] and y0 < box[3] and y1 > box[1] else 0
    return read, total


def test_curve_visits_neighbours_one_after_another(spark):
    points = [(float(x), float(y)) for x in range(16) for y in range(16)]
    place = curve_place(F.col("x"), F.col("y"), 0.0, 15.0, levels=4)
    placed = {r["place"]: (r["x"], r["y"]) for r in spark.createDataFrame(points, "x double, y double").withColumn("place", place).collect()}
    assert sorted(placed) == list(range(256))
    assert all(math.dist(placed[i], placed[i + 1]) == 1 for i in range(255))


def test_small_rectangles_read_less_than_in_columns_of_cells(spark, sf001, scratch):
    store, orders = TableStore(spark, scratch), geography.located_orders(reports.curated(spark, sf001))
    stored = geography.store_by_location(store, orders, files=200)
    order = [F.floor(F.col(c) / 0.5) for c in ("geolocation_lng", "geolocation_lat")] + [F.col("order_id")]
    store.replace("by_column_of_cells", stored, range_by=order, sort_within=order, num_partitions=200)
    centres = stored.orderBy(F.xxhash64("order_id")).limit(40).select("geolocation_lng", "geolocation_lat").collect()
    shapes = [(0.2, 0.2), (0.05, 0.8), (0.8, 0.05)]
    boxes = [(x - w, y - h, x + w, y + h) for x, y in centres for w, h in shapes]
    read = {name: [read_rows(f"{scratch}/{name}", box, "geolocation_lng", "geolocation_lat") for box in boxes]
            for name in ("orders_by_location", "by_column_of_cells")}
    ours, cells = (sum(rows for rows, _ in found) for found in read.values())
    assert ours < 0.8 * cells and ours < 0.1 * sum(total for _, total in read["orders_by_location"])


def test_city_report_from_orders_stored_by_location(spark, odd_dir, scratch):
    stored = geography.orders_clustered_by_location(spark, odd_dir, scratch)
    x0, y0, x1, y1 = reports.DEFAULT_BOX
    cities = stored.filter((F.col("order_status") == "delivered") & F.col("geolocation_lng").between(x0, x1)
                           & F.col("geolocation_lat").between(y0, y1)
                           & ~F.col("geolocation_lng").isin(x0, x1) & ~F.col("geolocation_lat").isin(y0, y1)).groupBy("customer_city").count()
    report = spark_rows(reports.orders_by_city(spark, odd_dir))
    assert report and {row[:2] for row in report} <= {tuple(r) for r in cities.collect()}


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(9)
    names = {"", "a", "ab", "abc", "itu", "utu", "São", "Sao", "x" * 40, "x" * 38 + "yz"}
    names |= {"".join(rng.choice("abc ") for _ in range(rng.randrange(1, 7))) for _ in range(60)}

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    wanted = {(a, b, edits(a, b)) for a in names for b in names if a < b and edits(a, b) <= 2}
    found = geography.similar_names(spark.createDataFrame([(n,) for n in [*names, None, "itu"]], "city string"))
    assert {tuple(r) for r in found.collect()} == wanted
