"""Spread documents over shards of near equal bytes, tokens and rows (vector bin packing)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored, word_count

# Groups of equal texts are packed in lots: this many lots of small groups per
# shard, and every group larger than an average lot on its own. That bounds the
# packing problem by the number of shards, whatever the corpus size.
LOTS_PER_SHARD = 512
# A lot holds texts of one size class (by powers of two), so that lots rich in
# rows can make up for lots rich in bytes.
SIZE_CLASSES = 16
# Slots of a shard are numbered in this many independent parts.
SLOT_PARTS = 1024


def pack(loads: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each load: the fullest dimension first, each where it fits the free room best.

    ``loads`` has a row per lot and a column per resource, as shares of the
    total. A lot goes to the shard whose residual capacity has the highest dot
    product with it. A shard that the lot would overfill is taken only when it
    would overfill all of them; then the one left with most room wins.
    """
    room = np.full((shards, loads.shape[1]), 1.0 / shards)
    chosen = np.zeros(len(loads), dtype=np.int64)
    for i in np.lexsort((np.arange(len(loads)), -loads.max(axis=1))):
        left = (room - loads[i]).min(axis=1)
        fits = left >= 0
        score = np.where(fits, room @ loads[i], -np.inf) if fits.any() else left
        chosen[i] = int(np.argmax(score))
        room[chosen[i]] -= loads[i]
    return chosen


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, tokens, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one for a separator, ``tokens`` its
    words. Bytes, tokens and rows are balanced together. Equal texts share a
    shard, except where one text's copies are more than a whole shard can take:
    these are dealt out over all shards. ``slot`` numbers a shard's rows without gaps from 0.

    A null text counts as empty but keeps a null-safe checksum of 0, the value
    of an empty text. Rows repeating an id are all placed. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), word_count(text).alias("tokens"),
        F.xxhash64(text).alias("copies_of")), "shard-rows")

    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    total = [max(1, x or 0) for x in total]
    lots = shards * LOTS_PER_SHARD
    share = F.greatest(F.col("g_size") / total[0], F.col("g_tokens") / total[1], F.col("g_rows") / total[2])
    groups = rows.groupBy("copies_of").agg(
        F.sum("size").alias("g_size"), F.sum("tokens").alias("g_tokens"), F.count(F.lit(1)).alias("g_rows"))
    # At most 3 * lots groups can hold over 1 / lots of one of the three totals.
    heavy = groups.filter(share > 1 / lots).select(
        "copies_of", F.when(share * shards > 1, 4 * shards).otherwise(1).alias("pieces"))
    placed = rows.join(F.broadcast(heavy), "copies_of", "left")
    spread = F.xxhash64("id", "size", F.lit("piece"))
    size_class = F.least(F.floor(F.log2("size")), F.lit(SIZE_CLASSES - 1))
    small = F.pmod("copies_of", F.lit(lots // SIZE_CLASSES)) * SIZE_CLASSES + size_class
    lot = F.when(F.col("pieces").isNull(), small).otherwise(F.col("copies_of"))
    piece = F.when(F.col("pieces").isNull(), F.lit(-1)).otherwise(F.pmod(spread, F.col("pieces")))
    placed = placed.withColumns({"lot": lot, "piece": piece.cast("int")})

    loads = placed.groupBy("lot", "piece").agg(
        F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).orderBy("lot", "piece").collect()
    share_of = np.array([[r[2 + k] / total[k] for k in range(3)] for r in loads]).reshape(-1, 3)
    where = [(r[0], r[1], int(s)) for r, s in zip(loads, pack(share_of, shards))]
    spark = docs.sparkSession
    shard_of = spark.createDataFrame(where, "lot long, piece int, shard int")
    placed = placed.join(F.broadcast(shard_of), ["lot", "piece"])
    return number_slots(placed).select("id", "size", "text_crc32", "tokens", "shard", "slot")


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within each shard, without one task per shard.

    Rows are numbered within hashed parts of a shard; each part starts where
    the ones before it end, by a table of at most shards x ``SLOT_PARTS`` rows.
    """
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id", "size", "text_crc32", F.lit("slot")),
                                              F.lit(SLOT_PARTS)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("id", "size", "text_crc32")
    return placed.withColumn("nth", F.row_number().over(within) - 1).join(
        F.broadcast(starts), ["shard", "part"]).withColumn("slot", (F.col("start") + F.col("nth")).cast("long"))
