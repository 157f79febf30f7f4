"""Remove passages that an earlier document already has, found by level-wise doubling.

Windows of about half the wanted length are looked up first, and only one in
each stretch: the one with the smallest hash, which equal passages choose alike.
Only where such a window repeats in another document are windows of twice its
length looked up, and so on until the wanted length is reached or none is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import run_ends, slices, utf8, window_hashes

# Stands for a null id inside the operator.
NO_ID = -(1 << 63)
WORD_WITH_SPACE = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")


def levels(window: int) -> list[int]:
    """Window lengths to look up: each at most twice the one before, the last being ``window``."""
    out = [window]
    while out[0] > 8:
        out.insert(0, -(-out[0] // 2))
    return out


def word_windows(words: list[list[bytes]], lengths: list[int]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word windows of each length over texts laid end to end.

    Also returns, for every word, the number of its text and how many words
    its text has from there on (a longer window runs into the next text), and
    where each text starts.
    """
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), dtype=np.uint64, count=counts.sum())
    owner = np.repeat(np.arange(len(words)), counts)
    starts, ends = run_ends(counts)
    return [window_hashes(flat, n) for n in lengths], owner, ends[owner] - np.arange(len(flat)), starts


def smallest_inside(hashes: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """For windows starting at ``at``: where the smallest of the ``span`` shorter windows in each starts."""
    if not len(at):
        return at
    return at + np.lib.stride_tricks.sliding_window_view(hashes, span)[at].argmin(axis=1)


def _look_up(batches: Iterable[pa.RecordBatch], shorter: int | None, length: int,
             longer: int | None) -> Iterator[pa.RecordBatch]:
    """The windows of one length to compare, a row for each window and document.

    With ``shorter``, only windows whose chosen shorter one is among the
    document's ``marks``. With ``longer``, only the window with the smallest
    hash within each of that length. ``place`` is a window's first word in the
    document, ``more`` its other places there.

    Of the documents of one slice that share a window, only the first is left to
    compare with others (``apart`` is 0); the rest are known to repeat it.
    """
    for part in slices(batches):
        words = [t.split() for t in utf8(part.column("text"))]
        (full, *short), owner, left, starts = word_windows(words, [length, shorter] if shorter else [length])
        at = np.flatnonzero(left >= length)
        if longer:
            at = np.unique(smallest_inside(full, np.flatnonzero(left >= longer), longer - length + 1))
        if shorter:
            marks = part.column("marks")
            sizes = np.diff(marks.offsets.to_numpy())
            wanted = _with_owner(marks.flatten().to_numpy(), np.repeat(np.arange(len(words)), sizes))
            inner = short[0][smallest_inside(short[0], at, length - shorter + 1)]
            at = at[np.isin(_with_owner(inner, owner[at]), wanted)]
        if not len(at):
            continue
        mark, ids = full[at].view(np.int64), part.column("id").to_numpy()[owner[at]]
        place = at - starts[owner[at]]
        order = np.lexsort((place, ids, mark))
        mark, ids, place = mark[order], ids[order], place[order].astype(np.int32)
        same_mark = np.r_[False, mark[1:] == mark[:-1]]
        new = np.flatnonzero(~(same_mark & np.r_[False, ids[1:] == ids[:-1]]))
        group = np.flatnonzero(~same_mark)
        sizes = np.diff(np.append(group, len(mark)))
        first, last = np.repeat(ids[group], sizes)[new], np.repeat(ids[group + sizes - 1], sizes)[new]
        offsets = np.append(new, len(mark)) - np.arange(len(new) + 1)
        more = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.delete(place, new)),
                                        mask=pa.array(np.diff(offsets) == 0))
        ids = ids[new]
        rows = pa.RecordBatch.from_arrays(
            [pa.array(mark[new]), pa.array(ids), pa.array(np.where(ids == first, 0, ids | 1)), pa.array(first != last),
             pa.array(place[new]), more], ["mark", "id", "apart", "shared", "place", "more"])
        # Neighbours of one text have most of their bytes in common, which shuffles smaller.
        yield rows.take(pa.array(np.argsort(at[order[new]])))


def _with_owner(marks: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One number for a mark and the text that it is from."""
    return marks.view(np.uint64) ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _cut(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Take the covered words out of each text; white space before a kept word stays."""
    for part in slices(batches):
        texts, places = utf8(part.column("text")), part.column("places")
        bounds, flat = places.offsets.to_numpy(), places.values.to_numpy()
        n_words, n_removed, kept = [], [], []
        for i, text in enumerate(texts):
            starts = flat[bounds[i]:bounds[i + 1]] if places[i].is_valid else flat[:0]
            if not len(starts):
                n_words.append(len(text.split()))
                n_removed.append(0)
                kept.append(part.column("text")[i].as_py())
                continue
            words = WORD_WITH_SPACE.findall(text)
            edge = np.zeros(max(len(words), int(starts.max())) + window + 1, dtype=np.int64)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + window, -1)
            gone = np.cumsum(edge)[: len(words)] > 0
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            kept.append(b"".join(w for w, g in zip(words, gone.tolist()) if not g).decode())
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.string()), part.column("text_hash")],
            ["id", "n_words", "n_removed", "text", "text_hash"])


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, text, text_hash)`` for every row of ``docs``; ``text_hash`` is of the given text.

    Removes each word covered by a run of ``window`` words that also occurs in a
    document with a smaller id. Runs are judged on the given texts, not on what
    is left of them; repeats within one document stay. The text keeps the white
    space before its kept words, and is unchanged when nothing is removed.

    ``id`` must be an integer. A null id takes no part: its text stays, and
    removes nothing elsewhere. A null text stays null. Rows repeating an id
    count as one document. Other columns are ignored; an empty table gives an
    empty result.
    """
    # Without nulls in its key, the one shuffle of the texts serves all the joins below.
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    # ``apart`` spreads the rows that need no comparison: a window that many
    # documents share reaches one task once for each slice of text at most.
    same = Window.partitionBy("mark", "apart")
    first, last = F.min("id").over(same), F.max("id").over(same)
    lengths = levels(window)
    looked = rows.filter(F.col("id") != NO_ID)
    for shorter, length, longer in zip([None, *lengths], lengths, [*lengths[1:], None]):
        found = looked.mapInArrow(lambda b, s=shorter, n=length, m=longer: _look_up(b, s, n, m),
                                  "mark long, id long, apart long, shared boolean, place int, more array<int>")
        if longer:
            repeats = found.select("mark", "id", ((first != last) | (F.col("shared"))).alias("repeats"))
            marks = repeats.filter("repeats").groupBy("id").agg(F.collect_list("mark").alias("marks"))
            looked = rows.join(marks, "id")
    later = found.select("id", "place", "more", ((F.col("id") > first) | (F.col("apart") != 0)).alias("later"))
    places = later.filter("later").groupBy(F.col("id").alias("of")).agg(
        F.concat(F.collect_list("place"), F.flatten(F.collect_list("more"))).alias("places"))
    cut = rows.join(places, F.col("id") == F.col("of"), "left").select(
        "id", "text", "places", F.xxhash64("text").alias("text_hash")).mapInArrow(
        lambda b: _cut(b, window), "id long, n_words long, n_removed long, text string, text_hash long")
    return cut.withColumn("id", F.nullif("id", F.lit(NO_ID)))


def without_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                    length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with repeated passages taken out of the text and its length in characters set anew.

    Documents that lose all their words are dropped; those that had none stay.
    Rows that share an id but not a text each keep what is left of their own.
    """
    cut = remove_repeats(docs, window, id_col, text_col).filter("n_removed > 0").select(
        F.col("id").alias("cut_id"), (F.col("n_removed") == F.col("n_words")).alias("cut_all"),
        F.col("text").alias("cut_text"), "text_hash").dropDuplicates(["cut_id", "text_hash"])
    same = (docs[id_col] == cut["cut_id"]) & (F.xxhash64(docs[text_col]) == cut["text_hash"])
    joined = docs.join(cut, same, "left").filter(~F.coalesce("cut_all", F.lit(False)))
    text = F.coalesce(cut["cut_text"], docs[text_col])
    new = {text_col: text}
    if length_col in docs.columns:
        new[length_col] = F.when(cut["cut_id"].isNull(), docs[length_col]).otherwise(
            F.char_length(text).cast(docs.schema[length_col].dataType))
    return joined.select(*[new.get(c, docs[c]).alias(c) for c in docs.columns])
