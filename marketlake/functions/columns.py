"""Column expressions used by the warehouse, document and report jobs.

Every function returns a Spark ``Column`` built from built-in functions, so it
runs inside whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Purchase-time ranges of the stored orders table: label, inclusive lower
# bound, exclusive upper bound (UTC).
ORDER_PERIODS = (
    ("2016", dt.datetime(2016, 1, 1, tzinfo=UTC), dt.datetime(2017, 1, 1, tzinfo=UTC)),
    ("2017_p1", dt.datetime(2017, 1, 1, tzinfo=UTC), dt.datetime(2017, 7, 1, tzinfo=UTC)),
    ("2017_p2", dt.datetime(2017, 7, 1, tzinfo=UTC), dt.datetime(2018, 1, 1, tzinfo=UTC)),
    ("2018", dt.datetime(2018, 1, 1, tzinfo=UTC), dt.datetime(2019, 1, 1, tzinfo=UTC)),
)

# Text form of review dates in the raw export.
REVIEW_DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"

EARTH_RADIUS_KM = 6371.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime (naive ones are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value)


def make_sku(product_id: str | Column, width: int = 8) -> Column:
    """'SKU-' plus the first ``width`` characters of the id, upper-cased."""
    return F.concat(F.lit("SKU-"), F.upper(F.substring(col_(product_id), 1, width)))


def trunc_int_or_zero(value: str | Column) -> Column:
    """Truncate a double toward zero to int; null (or a value out of int range) gives 0."""
    return F.coalesce(col_(value).try_cast("int"), F.lit(0))


def pack_dimensions(length: str | Column, width: str | Column, height: str | Column) -> Column:
    """Three-element int array [length, width, height], nulls replaced by 0."""
    return F.array(trunc_int_or_zero(length), trunc_int_or_zero(width), trunc_int_or_zero(height))


def array_item(arr: str | Column, position: int) -> Column:
    """1-based array subscript that is null when out of range (0, negative or past the end)."""
    return F.get(col_(arr), F.lit(position - 1))


def array_length(arr: str | Column) -> Column:
    """Array length, null for an empty or null array."""
    return F.nullif(F.array_size(col_(arr)), F.lit(0))


def packed_volume(dimensions: str | Column) -> Column:
    """Product of the three dimensions as a long, so 2000^3 does not overflow."""
    d = col_(dimensions)
    return (
        array_item(d, 1).cast("long") * array_item(d, 2).cast("long") * array_item(d, 3).cast("long")
    )


def gateway_response(installments: str | Column, payment_type: str | Column,
                     status: str = "approved", processor: str = "default_gateway") -> Column:
    """JSON text of the payment gateway document stored with each payment."""
    doc = F.struct(
        F.lit(status).alias("status"),
        F.lit(processor).alias("processor"),
        F.struct(
            col_(installments).alias("installments_selected"),
            col_(payment_type).alias("fallback_payment"),
        ).alias("meta"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


def make_point(lng: str | Column, lat: str | Column, srid: int = 4326) -> Column:
    """Point geometry struct (x = longitude, y = latitude); null if either is null."""
    x, y = col_(lng), col_(lat)
    point = F.struct(x.alias("x"), y.alias("y"), F.lit(srid).alias("srid"))
    return F.when(x.isNotNull() & y.isNotNull(), point)


def strictly_inside_box(x: str | Column, y: str | Column,
                        xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """Point strictly inside a rectangle: points on an edge are outside."""
    x, y = col_(x), col_(y)
    return (x > F.lit(xmin)) & (x < F.lit(xmax)) & (y > F.lit(ymin)) & (y < F.lit(ymax))


def time_range(lower: str | Column, upper: str | Column) -> Column:
    """Half-open time range ``[lower, upper)``; a null upper bound means unbounded."""
    return F.struct(
        col_(lower).alias("lower"),
        col_(upper).alias("upper"),
        F.lit(True).alias("lower_inc"),
        F.lit(False).alias("upper_inc"),
    )


def range_contains(rng: str | Column, instant: str | Column) -> Column:
    """Whether a half-open range contains an instant."""
    r, t = col_(rng), col_(instant)
    return (r["lower"] <= t) & (r["upper"].isNull() | (t < r["upper"]))


def order_period(ts: str | Column) -> Column:
    """Label of the purchase-time range partition, null outside every range."""
    t = col_(ts)
    expr = None
    for label, lo, hi in ORDER_PERIODS:
        cond = (t >= ts_lit(lo)) & (t < ts_lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def periods_overlapping(start: dt.datetime, end: dt.datetime) -> list[str]:
    """Labels of the period partitions that overlap ``[start, end)``."""
    start = start if start.tzinfo else start.replace(tzinfo=UTC)
    end = end if end.tzinfo else end.replace(tzinfo=UTC)
    return [label for label, lo, hi in ORDER_PERIODS if lo < end and start < hi]


def is_late(delivered: str | Column, estimated: str | Column) -> Column:
    """True when the delivery is strictly later than the estimate; nulls are not late."""
    return F.coalesce(col_(delivered) > col_(estimated), F.lit(False))


def smoothed_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / (den + 0.01)`` in decimal arithmetic."""
    return col_(num) / (col_(den) + F.lit(Decimal("0.01")))


def month_label(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp in the session time zone (UTC)."""
    return F.date_format(col_(ts), "yyyy-MM")


def month_index(ts: str | Column) -> Column:
    """Months since year 0, for calendar-month offsets."""
    t = col_(ts)
    return F.year(t) * 12 + F.month(t) - 1


def parse_text_timestamp(text: str | Column, pattern: str = REVIEW_DATE_PATTERN) -> Column:
    """Parse text in exactly ``pattern`` after trimming spaces; anything else is null."""
    t = F.trim(col_(text))
    return F.when(t != F.lit(""), F.try_to_timestamp(t, F.lit(pattern)))


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    return F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    return micros_between(later, earlier) / F.lit(3_600_000_000.0)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return micros_between(later, earlier) / F.lit(86_400_000_000.0)


def haversine_km(lat1: str | Column, lng1: str | Column,
                 lat2: str | Column, lng2: str | Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dlat = p2 - p1
    dlng = F.radians(col_(lng2)) - F.radians(col_(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def ts_text(ts: str | Column) -> Column:
    """Timestamp as 'YYYY-MM-DD HH:MM:SS' in the session time zone (UTC)."""
    return F.date_format(col_(ts), "yyyy-MM-dd HH:mm:ss")


def key_text(*parts: str | Column) -> Column:
    """Row key as text, parts joined by '|'."""
    return F.concat_ws("|", *[col_(p).cast("string") for p in parts])


def sum_or_zero(value: str | Column, precision: int = 20, scale: int = 2) -> Column:
    """Sum that skips nulls and is 0 when every value is null."""
    return F.coalesce(F.sum(col_(value)), F.lit(0)).cast(f"decimal({precision},{scale})")


def new_uuid() -> Column:
    """A random UUID per row, as text (a generated key for rows that arrive without one)."""
    return F.expr("uuid()")


def format_amount(value: str | Column, decimals: int = 2) -> Column:
    """Money for display: thousands separators and fixed decimals ('1,234.50')."""
    return F.format_number(col_(value), decimals)


def padded_id(prefix: str, number: str | Column, width: int) -> Column:
    """Prefix plus a zero-padded number ('PROD_000000042'); longer numbers are kept whole."""
    return F.format_string(f"{prefix}%0{width}d", col_(number).cast("long"))


def cut_text(text: str | Column, length: int) -> Column:
    """The first ``length`` characters of a text, for fixed-width display."""
    return F.substring(col_(text), 1, length)


def round_half_even(value: str | Column, digits: int) -> Column:
    """Banker's rounding (half to even) of a value."""
    return F.bround(col_(value), digits)
