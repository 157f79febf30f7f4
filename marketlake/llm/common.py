"""Shared pieces of the corpus operators: words, Arrow slices, window hashes, stored tables.

A word is a run of characters other than the six ASCII white-space characters.
``bytes.split()`` cuts UTF-8 text at exactly these, so the Python and the SQL
side of an operator see the same words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text bytes that one step of a Python operator holds as words at a time. A
# longer text is still taken whole, in a step of its own.
SLICE_BYTES = 4 << 20


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def sound_vectors(rows: DataFrame, zero: bool) -> tuple[DataFrame, int]:
    """Rows whose ``vector`` can be computed with, and the vectors' common length.

    Left out are vectors that are null or empty, hold a null or non-finite
    component or have another length than most, and all-zero ones unless
    ``zero``.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & (F.size("vector") > 0)
    if not zero:
        sound &= F.exists("vector", lambda x: x != 0)
    rows = rows.filter(sound)
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else 1
    return rows.filter(F.size("vector") == length), length


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of equally long vectors as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def ranked(df: DataFrame, order: Column, name: str) -> DataFrame:
    """``df`` with ``name``: its place from 0 under ``order``, found without sorting in one task.

    Rows are range-partitioned and sorted; each partition then starts where
    the ones before it end, by a table with one row per partition.
    """
    row, part = free_name(df, "row"), free_name(df, "part")
    spread = stored(df.orderBy(order).withColumn(row, F.monotonically_increasing_id()), "ranked")
    spread = spread.withColumn(part, F.shiftright(row, 33))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy(part).count().select(
        part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col(row).bitwiseAND((1 << 33) - 1)
    return spread.join(F.broadcast(starts), part).select(*df.columns, rank.alias(name))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def run_ends(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each of several runs laid end to end in one flat array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return ends - lengths, ends


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes; the order within a pair matters."""
    h = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h += (b ^ (b >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbours, built by doubling shorter runs.

    Entry ``i`` covers ``hashes[i : i + length]``; the last step may overlap
    its two halves when ``length`` is no power of two.
    """
    if len(hashes) < length:
        return hashes[:0]
    size = 1
    while size * 2 <= length:
        hashes = mix(hashes[:-size], hashes[size:])
        size *= 2
    rest = length - size
    return mix(hashes[:-rest], hashes[rest:]) if rest else hashes
