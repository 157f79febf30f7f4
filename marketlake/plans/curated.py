"""Curated warehouse tables derived from the raw exports.

Each table is a lazy DataFrame; nothing runs until a query or load job acts on
it. Rows that break a rule are kept aside in a quarantine frame with the names
of the rules they break, so a load can write them instead of failing.

Rules, per table:

* product_category_name: the first export line per category code.
* products: every product, with a derived SKU, int weight and dimensions.
* customers / sellers: rows with a null or over-long column are quarantined.
* geolocation: over-long city/state lines are quarantined, then the first line
  per zip prefix is kept, with a point geometry.
* orders: exact repeats count once; every row of an order id that still has
  several rows, rows outside the four purchase periods and rows naming an
  unknown customer are quarantined.
* order_items / payments: exact repeats count once; lines of unknown orders are
  dropped; the rest take their order's purchase time; key, reference, sign and
  null rules quarantine.
* promotions: a half-open duration range; bad rates, periods and products are
  quarantined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators.rows import (
    first_by, missing_reference_flag, rules_array, split_key_conflicts, unusual_references,
    with_reference_flag, with_shared_key_flag,
)
from marketlake.session import storage_root, stored
from marketlake.sources.raw import FrameTables, RawTables

# Character limits of the warehouse's text columns.
ID_MAX = 50
NAME_MAX = 100
STATUS_MAX = 30
STATE_MAX = 10

# Purchase times the orders table accepts: [2016-01-01, 2019-01-01) UTC.
PERIOD_START = C.ORDER_PERIODS[0][1]
PERIOD_END = C.ORDER_PERIODS[-1][2]

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "purchase_timestamp", "approved_at",
    "delivered_carrier_date", "delivered_customer_date", "estimated_delivery_date", "order_period",
)

RULES = "_rules"


def split_flagged(flagged: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows carrying a rules array into (clean rows, quarantined rows)."""
    ok = flagged.filter(F.size(RULES) == 0).select(*columns)
    bad = flagged.filter(F.size(RULES) > 0).select(*columns, RULES)
    return ok, bad


class Curated:
    """The curated tables of one raw export folder."""

    def __init__(self, raw: RawTables, load_time: dt.datetime | None = None, materialize: bool = False):
        """``materialize``: write each rule pass once to the shared checkpoint folder (for loads).

        A load then evaluates every rule once for its counts, writes and
        quarantine, and the stored pass cuts the lineage, so a lost executor
        re-reads the pass instead of recomputing the chain behind it.
        """
        self.raw = raw
        self.spark = raw.spark
        self.load_time = load_time
        self.materialize = materialize
        if materialize:
            storage_root(self.spark)

    def _pass(self, df: DataFrame) -> DataFrame:
        return stored(df, "rule-pass") if self.materialize else df

    def _split(self, flagged: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
        """Split flagged rows into clean and quarantined rows."""
        return split_flagged(self._pass(flagged), columns)

    # ---- dimensions -------------------------------------------------------

    @cached_property
    def categories(self) -> DataFrame:
        first = first_by(self.raw.category_names.select(
            "src_line", "product_category_name", "product_category_name_english"),
            ["product_category_name"], "src_line")
        return first.select("product_category_name", "product_category_name_english")

    @cached_property
    def products(self) -> DataFrame:
        p = self.raw.shop_products
        created = C.ts_lit(self.load_time) if self.load_time else F.current_timestamp()
        return p.select(
            "product_id",
            C.make_sku("product_id").alias("sku"),
            F.lit(True).alias("is_active"),
            C.trunc_int_or_zero("product_weight_g").alias("weight_g"),
            C.pack_dimensions("product_length_cm", "product_width_cm", "product_height_cm").alias("dimensions_cm"),
            "product_category_name",
            created.alias("created_at"),
        )

    @cached_property
    def _customers_split(self) -> tuple[DataFrame, DataFrame]:
        c = self.raw.shop_customers
        cols = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
        flagged = c.withColumn(RULES, rules_array(
            *[(f"not_null:{x}", F.col(x).isNull()) for x in cols],
            ("max_length:customer_id", F.length("customer_id") > ID_MAX),
            ("max_length:customer_unique_id", F.length("customer_unique_id") > ID_MAX),
            ("max_length:customer_city", F.length("customer_city") > NAME_MAX),
            ("max_length:customer_state", F.length("customer_state") > STATE_MAX),
        ))
        return self._split(flagged, cols)

    @property
    def customers(self) -> DataFrame:
        return self._customers_split[0]

    @property
    def customers_quarantine(self) -> DataFrame:
        return self._customers_split[1]

    @cached_property
    def _sellers_split(self) -> tuple[DataFrame, DataFrame]:
        s = self.raw.shop_sellers
        cols = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
        flagged = s.withColumn(RULES, rules_array(
            *[(f"not_null:{x}", F.col(x).isNull()) for x in cols],
            ("max_length:seller_id", F.length("seller_id") > ID_MAX),
            ("max_length:seller_city", F.length("seller_city") > NAME_MAX),
            ("max_length:seller_state", F.length("seller_state") > STATE_MAX),
        ))
        return self._split(flagged, cols)

    @property
    def sellers(self) -> DataFrame:
        return self._sellers_split[0]

    @property
    def sellers_quarantine(self) -> DataFrame:
        return self._sellers_split[1]

    @cached_property
    def _geolocation_split(self) -> tuple[DataFrame, DataFrame]:
        g = self.raw.zip_geo
        cols = ["src_line", "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                "geolocation_city", "geolocation_state"]
        flagged = g.select(*cols).withColumn(RULES, rules_array(
            ("max_length:geolocation_city", F.length("geolocation_city") > NAME_MAX),
            ("max_length:geolocation_state", F.length("geolocation_state") > STATE_MAX),
        ))
        ok, bad = self._split(flagged, cols)
        first = first_by(ok, ["geolocation_zip_code_prefix"], "src_line")
        geo = first.select(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
            "geolocation_city", "geolocation_state",
            C.make_point("geolocation_lng", "geolocation_lat").alias("geom"),
        )
        return geo, bad

    @property
    def geolocation(self) -> DataFrame:
        return self._geolocation_split[0]

    @property
    def geolocation_quarantine(self) -> DataFrame:
        return self._geolocation_split[1]

    # ---- orders -------------------------------------------------------------
    #
    # Order-level tables are flagged as a pair: rows whose key is held by one
    # distinct row (taken from a single aggregation, no join) and rows whose key
    # is shared by several (only needed for the quarantine). The clean rows
    # come from the first part alone. A load needs both, so it flags all rows in
    # one pass instead, and there is no builder.

    def _distinct(self, rows: DataFrame) -> DataFrame:
        """``rows`` without exact repeats; a load places them by order, as its next steps need them."""
        return (rows.repartition("order_id") if self.materialize else rows).distinct()

    def _flag_by_key(self, rows: DataFrame, keys: list[str], flag: Callable[[DataFrame, Column], DataFrame]):
        """Apply ``flag(rows, whether their key is shared)`` to distinct rows, as a flagged pair."""
        if self.materialize:
            return flag(with_shared_key_flag(rows, keys, "_shared"), F.col("_shared")), None
        unique, shared = split_key_conflicts(rows, keys)
        return flag(unique, F.lit(False)), lambda: flag(shared(), F.lit(True))

    def _with_missing_flag(self, rows: DataFrame, source: DataFrame, fk: str, parent: DataFrame, name: str) -> DataFrame:
        """Add boolean ``name``: the row's non-null ``fk`` is not in ``parent``. ``source`` holds all values of ``fk``.

        A load looks the values up first and stores those without exactly one
        match. They are few as a rule, so whole rows are not shuffled by ``fk``.
        """
        if not self.materialize:
            return missing_reference_flag(rows, fk, parent, fk, name)
        unusual = stored(unusual_references(source, fk, parent), "unusual-references")
        return rows.join(unusual, rows[fk] == unusual["_pk"], "left").select(
            *rows.columns, F.coalesce(~F.col("_found"), F.lit(False)).alias(name))

    def _split_pair(self, pair: tuple[DataFrame, Callable[[], DataFrame] | None],
                    columns: list[str]) -> tuple[DataFrame, Callable[[], DataFrame]]:
        """(clean rows, a builder of the quarantined rows) from a flagged pair."""
        rows, build_shared = pair
        ok, bad = self._split(rows, columns)
        return ok, lambda: bad.unionByName(build_shared().select(*columns, RULES)) if build_shared else bad

    def _orders_flagged_from(self, headers: DataFrame, customers: DataFrame):
        """Order header rows (repeats collapsed) with their broken rules, as (unique id, shared-id builder)."""
        ts = F.col("order_purchase_timestamp")

        def flag(rows: DataFrame, duplicate: Column) -> DataFrame:
            rows = self._with_missing_flag(rows, headers, "customer_id", customers, "_cust_missing")
            rules = rules_array(
                ("duplicate_key", duplicate),
                ("period_range", (ts < C.ts_lit(PERIOD_START)) | (ts >= C.ts_lit(PERIOD_END))),
                ("fk:customer_id", F.col("_cust_missing")),
            )
            return self.rename_orders(rows.select(*headers.columns, rules.alias(RULES)))

        return self._flag_by_key(self._distinct(headers), ["order_id"], flag)

    @staticmethod
    def rename_orders(h: DataFrame) -> DataFrame:
        """Drop the 'order_' prefix of the five timestamps and label the period."""
        return h.select(
            "order_id", "customer_id", "order_status",
            F.col("order_purchase_timestamp").alias("purchase_timestamp"),
            F.col("order_approved_at").alias("approved_at"),
            F.col("order_delivered_carrier_date").alias("delivered_carrier_date"),
            F.col("order_delivered_customer_date").alias("delivered_customer_date"),
            F.col("order_estimated_delivery_date").alias("estimated_delivery_date"),
            C.order_period("order_purchase_timestamp").alias("order_period"),
            *([RULES] if RULES in h.columns else []),
        )

    @cached_property
    def _orders_split(self) -> tuple[DataFrame, Callable[[], DataFrame]]:
        return self._split_pair(self._orders_flagged_from(self.raw.order_headers, self.customers),
                                list(ORDER_COLUMNS))

    @property
    def orders(self) -> DataFrame:
        return self._orders_split[0]

    @cached_property
    def orders_quarantine(self) -> DataFrame:
        return self._orders_split[1]()

    # ---- order items --------------------------------------------------------

    def _items_flagged_from(self, lines: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame,
                            carried: Sequence[str] = ()):
        """Flagged lines of known orders; ``carried`` names more columns to take from the order."""
        known = self._distinct(lines).join(orders.select("order_id", "purchase_timestamp", *carried), "order_id")

        def flag(rows: DataFrame, duplicate: Column) -> DataFrame:
            cols = rows.columns
            rows = self._with_missing_flag(rows, lines, "product_id", products, "_prod_missing")
            rows = self._with_missing_flag(rows, lines, "seller_id", sellers, "_sell_missing")
            rules = rules_array(
                ("duplicate_key", duplicate),
                ("fk:product_id", F.col("_prod_missing")),
                ("fk:seller_id", F.col("_sell_missing")),
                ("price_non_negative", F.col("price") < 0),
                ("freight_non_negative", F.col("freight_value") < 0),
            )
            return rows.select(*cols, rules.alias(RULES))

        return self._flag_by_key(known, ["order_id", "order_item_id"], flag)

    ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                    "price", "freight_value", "purchase_timestamp"]

    @cached_property
    def _items_split(self) -> tuple[DataFrame, Callable[[], DataFrame]]:
        pair = self._items_flagged_from(self.raw.order_lines, self.orders, self.products, self.sellers)
        return self._split_pair(pair, self.ITEM_COLUMNS)

    @property
    def order_items(self) -> DataFrame:
        return self._items_split[0]

    @cached_property
    def order_items_quarantine(self) -> DataFrame:
        return self._items_split[1]()

    # ---- payments -----------------------------------------------------------

    PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments",
                       "payment_value", "gateway_response", "purchase_timestamp"]

    def _payments_flagged_from(self, payments: DataFrame, orders: DataFrame):
        known = self._distinct(payments).join(orders.select("order_id", "purchase_timestamp"), "order_id")

        def flag(rows: DataFrame, duplicate: Column) -> DataFrame:
            rules = rules_array(
                ("not_null:payment_type", F.col("payment_type").isNull()),
                ("duplicate_key", duplicate),
                ("installments_non_negative", F.col("payment_installments") < 0),
                ("value_non_negative", F.col("payment_value") < 0),
            )
            return rows.select(*rows.columns,
                               C.gateway_response("payment_installments", "payment_type").alias("gateway_response"),
                               rules.alias(RULES))

        return self._flag_by_key(known, ["order_id", "payment_sequential"], flag)

    @cached_property
    def _payments_split(self) -> tuple[DataFrame, Callable[[], DataFrame]]:
        return self._split_pair(self._payments_flagged_from(self.raw.order_payments, self.orders),
                                self.PAYMENT_COLUMNS)

    @property
    def payments(self) -> DataFrame:
        return self._payments_split[0]

    @cached_property
    def payments_quarantine(self) -> DataFrame:
        return self._payments_split[1]()

    # ---- promotions ---------------------------------------------------------

    @cached_property
    def _promotions_split(self) -> tuple[DataFrame, DataFrame]:
        p = with_reference_flag(self.raw.promotions, "product_id", self.products.select("product_id"),
                                name="_prod_found")
        rate = F.col("discount_rate")
        flagged = p.select(
            "promotion_id", "product_id", "discount_rate",
            C.time_range("starts_at", "ends_at").alias("duration_range"),
            rules_array(
                ("discount_range", (rate <= F.lit(Decimal("0"))) | (rate > F.lit(Decimal("1")))),
                ("fk:product_id", F.col("product_id").isNotNull() & F.col("_prod_found").isNull()),
                ("period_order", F.col("ends_at") < F.col("starts_at")),
            ).alias(RULES),
        )
        return self._split(flagged, ["promotion_id", "product_id", "discount_rate", "duration_range"])

    @property
    def promotions(self) -> DataFrame:
        return self._promotions_split[0]

    @property
    def promotions_quarantine(self) -> DataFrame:
        return self._promotions_split[1]

    # ---- scoping -------------------------------------------------------------

    ORDER_LEVEL = ("order_headers", "order_lines", "order_payments", "order_reviews")

    def scoped_to_orders(self, order_ids: DataFrame) -> Curated:
        """The same curated tables restricted to the given order ids.

        Every order-level rule (repeats, key conflicts, unknown orders, period,
        signs) depends only on rows sharing an order id, plus lookups in the
        unrestricted dimension tables, so keeping whole orders gives exactly
        the rows of the full tables for those orders while scanning and
        shuffling only them.
        """
        ids = order_ids.select("order_id")
        frames = {name: self.raw.table(name) for name in RawTables.names()}
        for name in self.ORDER_LEVEL:
            frames[name] = frames[name].join(ids, "order_id", "left_semi")
        scoped = Curated(FrameTables(self.spark, frames), self.load_time, self.materialize)
        for shared_dimension in ("categories", "products", "_customers_split", "_sellers_split", "_geolocation_split"):
            if shared_dimension in self.__dict__:
                scoped.__dict__[shared_dimension] = self.__dict__[shared_dimension]
        return scoped

    # ---- joined views used by several reports ------------------------------

    def items_with_orders(self) -> DataFrame:
        """Order items with the columns of their order, taken along by the join that finds the order."""
        if self.materialize:
            return join_items_to_orders(self)
        carried = [c for c in self.orders.columns if c not in ("order_id", "purchase_timestamp", "order_period")]
        pair = self._items_flagged_from(self.raw.order_lines, self.orders, self.products, self.sellers, carried)
        return self._split_pair(pair, [*self.ITEM_COLUMNS, *carried])[0]


def join_items_to_orders(cur: Curated | StoredCurated) -> DataFrame:
    """Stored order items joined to their order on (order_id, purchase_timestamp)."""
    return cur.order_items.join(cur.orders.drop("order_period"), ["order_id", "purchase_timestamp"])


class StoredCurated:
    """The curated tables of a committed warehouse load, read from its ``TableStore``.

    It offers the same tables as ``Curated``, so every report built on a
    ``Curated`` (the ``*_from`` functions) also runs on stored data, without
    re-applying the load rules on each query. Stored orders keep their period
    partitions, so period and purchase-time filters prune files.
    """

    def __init__(self, store):
        self.store = store
        self.spark = store.spark

    @cached_property
    def categories(self) -> DataFrame:
        return self.store.read("product_category_name")

    @cached_property
    def products(self) -> DataFrame:
        return self.store.read("products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.store.read("customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.store.read("sellers")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.store.read("geolocation")

    @cached_property
    def orders(self) -> DataFrame:
        return self.store.read("orders").select(*ORDER_COLUMNS)

    @cached_property
    def order_items(self) -> DataFrame:
        return self.store.read("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.store.read("payments")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.store.read("promotions")

    @cached_property
    def raw(self) -> FrameTables:
        """The exports that a load stores unchanged."""
        return FrameTables(self.spark, {"order_reviews": self.store.read("order_reviews")})

    def items_with_orders(self) -> DataFrame:
        return join_items_to_orders(self)
