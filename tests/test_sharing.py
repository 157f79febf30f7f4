"""Orders shared without ids, and words of critical reviews."""

from __future__ import annotations

import collections
import hashlib
import hmac

from comparing import assert_same_rows
from pyspark.sql import functions as F

from marketlake.plans import review_words, sharing
from marketlake.sources.store import TableStore


def test_shared_orders_match_sql_and_hide_ids(spark, sf0001, odd_dir, scratch):
    for folder in (sf0001, odd_dir):
        copy = sharing.share_anonymous_orders(spark, folder, f"{scratch}/{folder[-3:]}", b"made up for this test")
        assert_same_rows(copy.drop("order_code", "shopper_code"), folder, sharing.ANONYMOUS_ORDERS_SQL)
        shoppers, rows = collections.defaultdict(set), copy.collect()
        for r in rows:
            shoppers[r.area].add(r.shopper_code)
        assert all(len(s) >= 5 for area, s in shoppers.items() if area is not None)
        assert len({r.order_code for r in rows}) == len(rows) and len({r.shopper_code for r in rows}) > 100
        assert TableStore(spark, f"{scratch}/{folder[-3:]}").tables() == ["orders"]


def test_codes_need_the_secret(spark):
    ids = spark.createDataFrame([("é1",), ("",), (None,)], "id string")
    for secret in (b"k", b"x" * 64):
        found = [r[0] for r in ids.select(sharing.keyed_code(F.col("id"), secret)).collect()]
        assert found == [hmac.new(secret, v.encode(), hashlib.sha256).hexdigest() for v in ("é1", "")] + [None]


def test_areas_widen_until_enough_shoppers_share_them(spark, scratch):
    rows = [("12345", f"a{i % 5}") for i in range(9)] + [("12300", "b"), ("12399", "a1")]
    rows += [("45600", f"c{i}") for i in range(4)] + [("45611", "c9")] + [("47000", "d"), ("90000", "e"), (None, "f")]
    orders = spark.createDataFrame(rows, "zip string, shopper string")
    found = collections.Counter((r.zip, r.area) for r in sharing.widen_areas(orders, TableStore(spark, scratch)).collect())
    assert found == {("12345", "12345"): 9, ("12300", None): 1, ("12399", None): 1, ("45600", "456"): 4,
                     ("45611", "456"): 1, ("47000", None): 1, ("90000", None): 1, (None, None): 1}


def test_complaint_words_match_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_rows(review_words.complaint_words(spark, folder), folder, review_words.COMPLAINT_WORDS_SQL)


def test_word_spellings_and_reviews_without_words(spark):
    # Made-up reviews: both spellings of an accent, marks without a letter, digits and emoji between words.
    rows = [("Péssimo péssimo", 1), ("PÉSSIMO", 0), ("́ 12 🎉", 1), ("bom2bom", 0)]
    found = review_words.word_lift(spark.createDataFrame(rows, "text string, critical int")).collect()
    assert sorted(map(tuple, found)) == [("bom", 1, 0, 0.0), ("péssimo", 2, 1, 1.5)]
    assert [r.lift for r in review_words.word_lift(spark.createDataFrame([("a", 0)], "text string, critical int")).collect()] == [None]
    assert review_words.word_lift(spark.createDataFrame([], "text string, critical int")).count() == 0
