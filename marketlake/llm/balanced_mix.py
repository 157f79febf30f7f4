"""Mix sources to target weights by balanced sampling (the cube method).

Every document of a source is to be taken at the source's rate: a whole number
of copies and, for the fraction left, one more copy with that probability. The
cube method settles these probabilities to 0 or 1 three documents at a time. It
moves them along the one direction that leaves both the expected tokens and the
expected number of documents as they are, until one of the three is settled. At
the end a few documents remain for which no such direction exists; the best of
all their combinations is taken.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import ranked, stored, word_count

# Documents settled together in one group. A group leaves at most two open,
# which meet those of other groups in the next pass.
BLOCK = 2048
# Largest documents kept for the last choice, whose combinations are all tried.
LANDING = 10


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Add ``source_id``, ``target`` and ``rate`` to a table of ``(source, source_size)``.

    Weights repeat over the sources in code-point order, a null source last.
    Together the targets make ``share`` times all sizes. None exceeds ``most``
    times its source: what a source can't take goes to the others by weight.
    Only sums over the table reach the driver.
    """
    table = ranked(sources, F.col("source").asc_nulls_last(), "source_id")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    table = table.withColumns({"weight": weight, "limit": most * F.col("source_size")})
    goal = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, last = 0.0, None  # words for each unit of weight
    while level != last:
        full = F.col("limit") <= level * F.col("weight")
        held, open_weight = table.agg(F.sum(F.when(full, F.col("limit"))),
                                      F.sum(F.when(~full, F.col("weight")))).first()
        last, level = level, (goal - (held or 0)) / open_weight if open_weight else level
    target = F.least("limit", level * F.col("weight"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return table.withColumn("target", target).withColumn("rate", rate).drop("weight", "limit")


def settle(size: Sequence[int], prob: list[float], rng: random.Random, land: bool) -> None:
    """Move probabilities to 0 or 1 in place, keeping their expected tokens and documents.

    At most two stay open. With ``land`` these and the largest documents are
    settled too, by the combination nearest to the expected totals.
    """
    order = sorted(range(len(size)), key=size.__getitem__)
    order = [i for i in order if 0 < prob[i] < 1]
    kept = order[-LANDING:] if land else []
    trio: list[int] = []
    for i in order[: len(order) - len(kept)]:
        trio.append(i)
        if len(trio) < 3:
            continue
        a, b, c = (size[j] for j in trio)
        step = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min((1 - prob[j] if v > 0 else prob[j]) / abs(v) for j, v in zip(trio, step) if v)
        down = min((prob[j] if v > 0 else 1 - prob[j]) / abs(v) for j, v in zip(trio, step) if v)
        move = up if rng.random() * (up + down) < down else -down
        for j, v in zip(trio, step):
            p = prob[j] + move * v
            prob[j] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        trio = [j for j in trio if 0 < prob[j] < 1]
    last = trio + kept
    if land and last:
        choices = (np.arange(1 << len(last))[:, None] >> np.arange(len(last))) & 1
        sizes, probs = np.array([size[j] for j in last], float), np.array([prob[j] for j in last])
        off = np.abs(choices @ sizes - probs @ sizes)
        off += 0.01 * sizes.mean() * np.abs(choices.sum(axis=1) - probs.sum())
        for j, taken in zip(last, choices[int(np.argmin(off))]):
            prob[j] = float(taken)


def _settle_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "order", "id"], kind="stable", ignore_index=True)
    prob = rows["prob"].tolist()
    first = rows.iloc[0]
    rng = random.Random(f"{first['source_id']}/{first['block']}/{first['blocks']}")
    settle(rows["size"].tolist(), prob, rng, land=first["blocks"] == 1)
    return rows.assign(prob=prob)


def mix_to_targets(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``(id, source, size, source_size, target, copies)``.

    ``size`` counts words; ``copies`` is the rounded-down or rounded-up rate of
    the document's source, so at most ``most`` rounded up. A null text has size
    0, a null source is a source of its own, and equal rows are separate
    documents. Reruns give the same mix: random numbers are seeded by source and
    block, and blocks by the rows' own values. Other columns are ignored; an
    empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size")), "mix-rows")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = stored(source_targets(sources, weights, share, most), "mix-targets")

    per_source = targets.select(F.col("source").alias("of"), "source_id", "rate",
                                F.ceil(F.col("docs") / BLOCK).alias("blocks"))
    left = rows.join(per_source, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source_id", "size", F.floor("rate").cast("int").alias("whole"),
        (F.col("rate") - F.floor("rate")).alias("prob"), "blocks")
    most_blocks = targets.agg(F.max(F.ceil(F.col("docs") / BLOCK))).first()[0] or 1
    done = []
    while True:
        order = F.xxhash64("id", "size", "blocks")
        dealt = left.withColumn("order", order).withColumn("block", F.pmod("order", "blocks"))
        out = stored(dealt.groupBy("source_id", "block").applyInPandas(_settle_block, dealt.schema), "mix-pass")
        is_open = (F.col("prob") > 0) & (F.col("prob") < 1)
        done.append(out.filter(~is_open))
        if most_blocks == 1:
            break
        most_blocks = -(-2 * most_blocks // BLOCK)
        left = out.filter(is_open).withColumn("blocks", F.ceil(F.col("blocks") * 2 / BLOCK)).drop("order", "block")
    settled = done[0]
    for more in done[1:]:
        settled = settled.unionByName(more)
    return settled.join(targets, "source_id").select(
        "id", "source", "size", "source_size", "target",
        (F.col("whole") + F.col("prob").cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once, or repeated.

    Rows sharing an id are taken equally often, as often as the mix takes the
    least taken of them. Null and empty texts have no words and are taken at
    their source's rate like any other; a null source is one of its own. All
    columns are kept; an empty table gives an empty result.
    """
    id_col = options.get("id_col", "doc_id")
    copies = mix_to_targets(docs, **options).groupBy(F.col("id").alias("mixed_id")).agg(
        F.min("copies").alias("mixed_copies")).filter("mixed_copies > 0")
    columns = [docs[c] for c in docs.columns]
    taken = docs.join(copies, docs[id_col].eqNullSafe(copies["mixed_id"]))
    return taken.select(*columns, F.explode(F.sequence(F.lit(1), copies["mixed_copies"])).alias("mixed_copy")).select(
        *docs.columns)
