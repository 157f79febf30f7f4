"""Jobs on the map and on place names: near sellers, misplaced points, orders stored by location, misspelt cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.rows import medians, union_all
from marketlake.operators.spatial import convex_areas, curve_place, distance_to_area, nearest_targets
from marketlake.plans.analytics import zip_points
from marketlake.plans.curated import Curated
from marketlake.plans.curated_sql import CURATED_TABLES_SQL
from marketlake.plans.reports import curated
from marketlake.plans.shopping import city_key
from marketlake.session import new_run_dir
from marketlake.sources.raw import RawTables
from marketlake.sources.store import TableStore


def nearest_sellers(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest sellers of every zip prefix that customers live in, by great-circle distance.

    Prefixes and sellers without a map point are left out.
    """
    cur = curated(spark, source_dir)
    places = cur.customers.select("customer_zip_code_prefix").distinct().join(
        zip_points(cur, "customer_zip_code_prefix", "lat", "lng"), "customer_zip_code_prefix")
    sellers = cur.sellers.select("seller_id", "seller_zip_code_prefix").join(
        zip_points(cur, "seller_zip_code_prefix", "lat", "lng"), "seller_zip_code_prefix")
    found = nearest_targets(places.select(F.col("customer_zip_code_prefix").alias("place"), "lat", "lng"),
                            sellers.select(F.col("seller_id").alias("target"), "lat", "lng"), k,
                            TableStore(spark, new_run_dir(spark, "nearest")))
    return found.select(F.col("place").alias("customer_zip_code_prefix"), F.col("rank").alias("seller_rank"),
                        F.col("target").alias("seller_id"), "distance_km")


def misplaced_points(lines: DataFrame, store: TableStore, tolerance: float = 0.5) -> DataFrame:
    """Geodata lines whose point lies over ``tolerance`` degrees outside their state, with the likely cause.

    A state's area is spanned by the middle points of its zip prefixes. A
    median ignores single wrong lines, so these don't stretch the area. The
    cause is 'swapped' if the point would fit with its coordinates exchanged,
    'sign' if it would with one or both signs changed, else null.
    """
    state, prefix, x, y = "geolocation_state", "geolocation_zip_code_prefix", "geolocation_lng", "geolocation_lat"
    middle = medians(lines, [state, prefix], [x, y], store)
    areas = convex_areas(middle.select(state, F.col(x).alias("x"), F.col(y).alias("y")), state)
    lng, lat = F.col(x), F.col(y)

    def fits(x: Column, y: Column) -> Column:
        return distance_to_area(x, y, "sides") <= tolerance

    cause = F.when(fits(lat, lng), "swapped").when(fits(-lng, lat) | fits(lng, -lat) | fits(-lng, -lat), "sign")
    return lines.join(areas, state).withColumn("distance_deg", distance_to_area(lng, lat, "sides")).filter(
        F.col("distance_deg") > tolerance).select("src_line", prefix, state, "distance_deg", cause.alias("likely_cause"))


def misplaced_zip_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the geodata export whose point lies outside their state."""
    return misplaced_points(RawTables(spark, source_dir).zip_geo, TableStore(spark, new_run_dir(spark, "misplaced")))


def located_orders(cur: Curated) -> DataFrame:
    """Orders with the map point and city of their customer; orders without a point are left out."""
    points = zip_points(cur, "customer_zip_code_prefix", "geolocation_lat", "geolocation_lng")
    customers = cur.customers.select("customer_id", "customer_city", "customer_zip_code_prefix").join(
        points, "customer_zip_code_prefix")
    return cur.orders.join(customers, "customer_id").select(
        "order_id", "order_status", "purchase_timestamp", "customer_city", "geolocation_lng", "geolocation_lat")


def store_by_location(store: TableStore, orders: DataFrame, files: int | None = None) -> DataFrame:
    """Store located orders along a curve over the map, so that a search in any small rectangle reads few of them.

    The order id comes last in the sort, so the orders of a crowded point are spread over several files.
    """
    order = ["map_place", "order_id"]
    placed = orders.withColumn("map_place", curve_place(F.col("geolocation_lng"), F.col("geolocation_lat")))
    return store.replace("orders_by_location", placed, range_by=order, sort_within=order, num_partitions=files).drop("map_place")


def orders_clustered_by_location(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Orders with their map point, stored so that neighbours in both directions lie together."""
    store = TableStore(spark, store_dir or new_run_dir(spark, "layout"))
    return store_by_location(store, located_orders(curated(spark, source_dir)))


def similar_names(names: DataFrame) -> DataFrame:
    """``(a, b, edits)`` for every pair of texts in the one column of ``names`` that one or two edits turn into each other.

    An edit inserts, deletes or replaces a character. Two such texts have a
    part in common that is left when up to two characters are taken out of
    each. So they meet by these parts, and only texts that meet are compared.
    Each text makes about half the square of its length of them. Each pair comes
    once, ``a`` before ``b``; repeated and null texts are ignored.
    """
    names = names.toDF("name").filter("name is not null").distinct()

    def shortened(texts: Column) -> Column:
        """Each text without one of its characters, for every character."""
        return F.flatten(F.transform(texts, lambda t: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(t)), lambda i: i > 0),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))

    once = F.array_distinct(shortened(F.array("name")))
    parts = F.array_distinct(F.concat(F.array("name"), once, shortened(once)))
    keyed = names.select("name", F.explode(F.transform(parts, lambda part: F.xxhash64(part))).alias("part"))
    pairs = keyed.toDF("a", "part").join(keyed.toDF("b", "part"), "part").filter("a < b").select("a", "b").distinct()
    return pairs.withColumn("edits", F.levenshtein("a", "b")).filter("edits <= 2")


def misspelt_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of city names that differ by one or two characters, with how often each is used."""
    cur = curated(spark, source_dir)
    cities = union_all([
        cur.customers.select(F.col("customer_city").alias("city")), cur.sellers.select(F.col("seller_city").alias("city")),
        cur.geolocation.select(F.col("geolocation_city").alias("city"))])
    uses = cities.groupBy("city").agg(F.count(F.lit(1)).alias("uses")).groupBy(city_key("city").alias("city")).agg(
        F.sum("uses").alias("uses"))
    uses = TableStore(spark, new_run_dir(spark, "cities")).replace("city_uses", uses)
    pairs = similar_names(uses.select("city")).join(uses.toDF("a", "uses_a"), "a").join(uses.toDF("b", "uses_b"), "b")
    # The more used name leads; the pair is in code-point order, so a tie goes to its first.
    sides = [F.struct(F.col(name).alias("name"), F.col(f"uses_{name}").alias("uses")) for name in ("a", "b")]
    a_leads = F.col("uses_a") >= F.col("uses_b")
    common, rare = F.when(a_leads, sides[0]).otherwise(sides[1]), F.when(a_leads, sides[1]).otherwise(sides[0])
    return pairs.select(rare["name"].alias("rare_name"), common["name"].alias("common_name"), "edits",
                        rare["uses"].alias("rare_uses"), common["uses"].alias("common_uses"))


NEAREST_SELLERS_SQL = CURATED_TABLES_SQL + """
, places AS (
  SELECT DISTINCT c.customer_zip_code_prefix, g.geolocation_lat AS lat, g.geolocation_lng AS lng
  FROM customers c JOIN geolocation g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix)
, ranked AS (
  SELECT p.customer_zip_code_prefix, s.seller_id,
         2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(g.geolocation_lat) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(g.geolocation_lat))
             * pow(sin((radians(g.geolocation_lng) - radians(p.lng)) / 2), 2)))) AS distance_km
  FROM places p CROSS JOIN sellers s JOIN geolocation g ON g.geolocation_zip_code_prefix = s.seller_zip_code_prefix)
SELECT customer_zip_code_prefix, seller_rank::INT AS seller_rank, seller_id, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY customer_zip_code_prefix ORDER BY distance_km, seller_id) AS seller_rank
      FROM ranked)
WHERE seller_rank <= 3
"""

ORDERS_BY_LOCATION_SQL = CURATED_TABLES_SQL + """
SELECT o.order_id, o.order_status, o.purchase_timestamp, c.customer_city, g.geolocation_lng, g.geolocation_lat
FROM orders o JOIN customers c ON c.customer_id = o.customer_id
JOIN geolocation g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix
"""

MISSPELT_CITIES_SQL = CURATED_TABLES_SQL + """
, names AS (
  SELECT trim(regexp_replace(lower(strip_accents(city)), '\\s+', ' ', 'g')) AS name, count(*) AS uses
  FROM (SELECT customer_city AS city FROM customers UNION ALL SELECT seller_city FROM sellers
        UNION ALL SELECT geolocation_city FROM geolocation)
  WHERE city IS NOT NULL GROUP BY 1)
SELECT r.name AS rare_name, c.name AS common_name, levenshtein(r.name, c.name)::INT AS edits,
       r.uses AS rare_uses, c.uses AS common_uses
FROM names r JOIN names c ON c.uses > r.uses OR (c.uses = r.uses AND c.name < r.name)
WHERE levenshtein(r.name, c.name) <= 2
"""
