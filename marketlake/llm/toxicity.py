"""Score texts for toxicity: boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import free_name, stored

# Insults known beforehand. Training adds word beginnings that mark toxic texts.
INSULTS = ("asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile",
           "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
SECOND_PERSON = frozenset(("you", "your", "you're", "u", "du", "dich", "dein", "deine", "ihr", "tu", "toi", "ton",
                           "vous", "votre", "tú", "te", "usted", "ustedes", "eres"))
# Digits and signs that stand for letters inside a disguised word.
DISGUISE = str.maketrans("013457@$!", "oieastasi", "*_.-")
PUNCTUATION = string.punctuation
STEMS = (4, 5, 6)
# Words before and after an insult in which a second person counts as near.
NEAR = 4
FEATURES = ("words", "insults", "insult_density", "hints", "hint_density", "near_second_person", "capitals",
            "punctuation", "disguised")


def plain_word(word: str) -> str:
    """A lower-case word without outer punctuation, with disguised letters put back."""
    word = word.strip(PUNCTUATION)
    return word if word.isalpha() else word.translate(DISGUISE) if any(map(str.isalpha, word)) else ""


def text_features(text: str | None, insults: frozenset[str], hints: frozenset[str]) -> list[float]:
    """The ``FEATURES`` of one whole text; all 0 for a null or empty one."""
    text = text or ""
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    plain = [w if w.isalpha() else plain_word(w) for w in words]
    at = [i for i, w in enumerate(plain) if w in insults or w[:4] in insults or w[:5] in insults or w[:6] in insults]
    hinted = sum(w[:4] in hints or w[:5] in hints or w[:6] in hints for w in plain)
    near = sum(not SECOND_PERSON.isdisjoint(plain[max(0, i - NEAR):i + NEAR + 1]) for i in at)
    disguised = sum(plain[i] != words[i].strip(PUNCTUATION) for i in at)
    data = text.encode()
    return [math.log1p(len(words)), len(at), 100 * len(at) / len(words), hinted, 100 * hinted / len(words), near,
            1 - len(data.translate(None, string.ascii_uppercase.encode())) / len(data),
            1 - len(data.translate(None, PUNCTUATION.encode())) / len(data), disguised]


def learn_stems(sample: DataFrame, least: int = 5, most: int = 2000) -> tuple[frozenset[str], frozenset[str]]:
    """Word beginnings that mark toxic texts strongly, and weakly, in a table of ``(text, toxic)``."""
    def stems(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({w[:n] for x in set((t or "").lower().split()) if (w := plain_word(x))
                                         for n in STEMS if len(w) >= n}))

    seen = sample.select("toxic", F.explode(F.pandas_udf(stems, "array<string>")("text")).alias("stem"))
    totals = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = seen.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    lift = (F.col("bad") + 0.1) / (toxic + 1) / ((F.col("good") + 0.5) / (clean + 1))
    top = counts.filter(F.col("bad") >= least).withColumn("lift", lift).filter("lift > 4").orderBy(
        F.desc("lift"), "stem").limit(most).collect()
    strong = frozenset(r["stem"] for r in top if r["lift"] > 30)
    return strong | frozenset(INSULTS), frozenset(r["stem"] for r in top) - strong


@dataclass
class ToxicityModel:
    """What training found. Without labels of both kinds, every text gets ``base``."""

    insults: frozenset[str]
    hints: frozenset[str]
    base: float
    trees: Model | None = None
    calibration: Model | None = None

    def features(self, text: Column) -> Column:
        insults, hints = self.insults, self.hints

        def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in parts:
                yield texts.map(lambda t: text_features(t, insults, hints))

        # The annotations name types that only this module imports.
        run.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(run, "array<double>")(text)

    def score(self, docs: DataFrame, score_col: str, text_col: str = "text") -> DataFrame:
        """``docs`` with the chance, 0 to 1, that each whole text is toxic. Nothing is shuffled."""
        if self.trees is None:
            return docs.withColumn(score_col, F.lit(self.base))
        row, features, raw = "row", "features", "raw"
        inner = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias(row),
                            array_to_vector(self.features(docs[text_col])).alias(features))
        scored = self.calibration.transform(_with_chance(self.trees, inner, raw))
        return scored.select(*[F.col(row).getField(c).alias(c) for c in docs.columns],
                             F.col("calibrated").alias(score_col))


def _with_chance(trees: Model, rows: DataFrame, name: str) -> DataFrame:
    """Add the trees' own chance, before calibration."""
    scored = trees.transform(rows)
    return scored.withColumn(name, vector_to_array("probability")[1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Fit on the labelled texts among ``docs``; ``labels`` has an id and a 0/1 column.

    About ``max_rows`` labelled rows are used, chosen by a hash of their id. A
    fifth of them is kept from the trees to fit the calibration. Labels that are
    null or belong to no document are ignored.
    """
    wanted = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("toxic"))
    share = min(1.0, max_rows / max(1, wanted.count()))
    deal = F.pmod(F.xxhash64("of", F.lit("train")), F.lit(1_000_000))
    wanted = wanted.filter(deal < int(share * 1_000_000))
    # Ids and labels of the sample: its size is bounded by ``max_rows``.
    sample = stored(docs.join(F.broadcast(wanted), docs[id_col] == wanted["of"]).select(
        F.col("of"), docs[text_col].alias("text"), "toxic"), "toxicity-sample")
    kinds = dict(sample.groupBy("toxic").count().collect())
    insults, hints = learn_stems(sample)
    model = ToxicityModel(insults, hints, kinds.get(1, 0) / max(1, sum(kinds.values())))
    rows = stored(sample.select(F.col("toxic").cast("double").alias("label"), array_to_vector(
        model.features(F.col("text"))).alias("features"), (F.pmod(F.xxhash64("of"), F.lit(5)) == 0).alias("held")),
        "toxicity-features").coalesce(4)
    fit, held = rows.filter("not held"), rows.filter("held")
    if min(fit.filter("label = 0").count(), fit.filter("label = 1").count(), held.count()) == 0:
        return model
    model.trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(fit)
    model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        _with_chance(model.trees, held, "raw"))
    return model


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, score, predicted)`` for every row of ``docs``: 1 where the score reaches ``threshold``.

    Trains on ``labels`` first. Null and empty texts are scored like any other;
    repeated rows score alike; an empty table gives an empty result.
    """
    model = train(docs, labels, id_col=id_col, text_col=text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return model.score(rows, "score").select("id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``.

    Null and empty texts are scored as texts without words. Repeated rows are
    judged alike and all columns are kept; an empty table gives an empty result.
    """
    model = train(docs, labels, id_col=id_col, text_col=text_col)
    score = free_name(docs, "score")
    return model.score(docs, score, text_col).filter(F.col(score) < threshold).select(*docs.columns)
