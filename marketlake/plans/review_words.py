"""Words that are typical of critical reviews."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.sources.raw import RawTables

WORD = r"\p{L}[\p{L}\p{M}]*"
CRITICAL_BELOW = 3


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Accents joined to their letters, so that both spellings of ``é`` are equal."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many reviews hold each word, how many of them are critical, and how much more often than usual that is.

    A word counts once per review, in title or message. ``lift`` compares its
    share of critical reviews with that of all reviews that have words.
    """
    reviews = RawTables(spark, source_dir).order_reviews.filter(F.col("review_score").isNotNull())
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    reviews = reviews.select((F.col("review_score") < CRITICAL_BELOW).cast("int").alias("critical"), text.alias("text"))
    return word_lift(reviews.filter(F.col("text") != ""))


def word_lift(reviews: DataFrame) -> DataFrame:
    """Counts and lift of every word over rows of ``text`` and ``critical`` (0 or 1).

    Only text beyond ASCII can have accents to join, so the rest stays out of Python.
    """
    beyond_ascii = F.octet_length("text") != F.char_length("text")
    lower = reviews.withColumn("text", F.lower("text"))
    accented = lower.filter(beyond_ascii).withColumn("text", composed("text"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    found = lower.filter(~beyond_ascii).unionByName(accented).select("critical", words.alias("words"))
    # One more entry per review with words, under a null word, counts them all in the same pass.
    entries = found.filter(F.size("words") > 0).select(
        "critical", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
    counts = entries.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("critical").alias("critical_reviews"))
    usual = counts.filter("word is null").select((F.col("critical_reviews") / F.col("reviews")).alias("usual"))
    share = F.col("critical_reviews") / F.col("reviews")
    # ``usual`` is a single row.
    return counts.filter("word is not null").join(F.broadcast(usual)).select(
        "word", "reviews", "critical_reviews", F.try_divide(share, F.col("usual")).alias("lift"))


COMPLAINT_WORDS_SQL = r"""
WITH found AS (
  SELECT review_score < 3 AS critical, list_distinct(regexp_extract_all(
    nfc_normalize(lower(concat_ws(chr(10), review_comment_title, review_comment_message))), '\p{L}[\p{L}\p{M}]*')) AS words
  FROM order_reviews WHERE review_score IS NOT NULL)
, usual AS (SELECT avg(critical::INT) AS share FROM found WHERE len(words) > 0)
, entries AS (SELECT critical, unnest(words) AS word FROM found)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE critical) AS critical_reviews,
       CASE WHEN any_value(share) > 0 THEN avg(critical::INT) / any_value(share) END AS lift
FROM entries, usual GROUP BY word
"""
