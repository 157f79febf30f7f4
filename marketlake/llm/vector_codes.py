"""Compress vectors to short codes: each part of a vector is named by the nearest entry of a codebook.

The codebooks come from all rows, by Lloyd's rounds. Every part of a vector
lives with an owner, the entry it was last assigned to; a busy entry has
several owners, told apart by a salt. Owners sum up their resident parts to
move their entry. Only parts that change their entry are shuffled to another
owner; all others stay where they are.

Components are integers on a fixed grid, so that sums are exact and codebooks
don't depend on the order in which rows are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import matrix, sound_vectors, stored

# Parts that one owner holds, about.
OWNER_PARTS = 1 << 20
# Largest component on the grid, which keeps squared distances within 64 bits.
LARGEST = 1 << 24


def on_grid(vectors: pa.Array, length: int, scale: int, parts: int) -> np.ndarray:
    """Vectors as integers, by row, part and place; a last part that is too short is filled up with zeros."""
    whole = np.clip(np.floor(scale * matrix(vectors, length)), -LARGEST, LARGEST).astype(np.int64)
    width = -(-length // parts)
    return np.pad(whole, ((0, 0), (0, width * parts - length))).reshape(len(whole), parts, width)


def nearest_entry(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of several, and its squared distance."""
    far = sum((parts[:, place, None] - book[:, place]) ** 2 for place in range(book.shape[1]))
    entry = far.argmin(axis=1)
    return entry, far[np.arange(len(parts)), entry]


def _arrays(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A matrix as an Arrow column with one list per row."""
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))


def _update(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of the parts that live with it, rounded down; an entry without parts stays."""
    parts, entries, width = books.shape

    def resident_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = batch.column("position").to_numpy() * entries + batch.column("entry").to_numpy()
            values = batch.column("part").flatten().to_numpy().reshape(-1, width)
            sums = np.zeros((parts * entries, width + 1), dtype=np.int64)
            np.add.at(sums, owner, np.column_stack([np.ones(len(values), np.int64), values]))
            here = np.flatnonzero(sums[:, 0])
            yield pa.record_batch([pa.array(here, pa.int32()), _arrays(sums[here], pa.int64())], ["owner", "sums"])

    sums = members.mapInArrow(resident_sums, "owner int, sums array<long>").groupBy("owner").agg(
        *[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width + 1)])
    books = books.copy()
    for owner, count, *totals in sums.collect():  # one row per entry
        books[divmod(owner, entries)] = [int(total) // int(count) for total in totals]
    return books


def train_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks of the vectors' parts, as integers by part, entry and place.

    A component ``x`` becomes ``floor(scale * x)``. The first entries are the
    parts of the vectors with the smallest ids; fewer vectors make fewer
    entries. Each round assigns every part to its nearest entry, ties to the
    lower one, and moves every entry to the mean of its parts, rounded down.

    Vectors that are null or empty, hold a null or non-finite component or have
    another length than most are left out. Repeated rows count as often as they
    occur. An empty table gives codebooks without entries.
    """
    rows, length = sound_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), zero=True)
    first = rows.orderBy("id", "vector").limit(entries).select("vector").toArrow().column("vector")
    books = on_grid(first, length, scale, parts).transpose(1, 0, 2)
    if not len(first):
        return books
    salts = -(-rows.count() // OWNER_PARTS)
    width = books.shape[2]
    schema = "position int, entry int, salt int, part array<int>, moved boolean"

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = on_grid(batch.column("vector"), length, scale, parts)
            n = len(values)
            yield pa.record_batch([
                pa.array(np.tile(np.arange(parts, dtype=np.int32), n)), pa.array(np.full(n * parts, -1, np.int32)),
                pa.array(np.repeat(batch.column("salt").to_numpy(), parts)), _arrays(values.reshape(-1, width), pa.int32()),
                pa.array(np.ones(n * parts, bool))], ["position", "entry", "salt", "part", "moved"])

    members = rows.select("vector", F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int").alias("salt")).mapInArrow(cut, schema)
    for _ in range(rounds):
        def reassign(batches: Iterable[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                position, before = batch.column("position").to_numpy(), batch.column("entry").to_numpy()
                values = batch.column("part").flatten().to_numpy().astype(np.int64).reshape(-1, width)
                entry = before.copy()
                for p in np.unique(position):
                    entry[position == p] = nearest_entry(values[position == p], books[p])[0]
                yield pa.record_batch([batch.column("position"), pa.array(entry), batch.column("salt"), batch.column("part"),
                                       pa.array(entry != before)], batch.schema.names)

        assigned = stored(members.mapInArrow(reassign, schema), "members", "moved")
        arrived = stored(assigned.filter("moved").repartition("position", "entry", "salt"), "arrived")
        members = assigned.filter("not moved").unionByName(arrived)
        books = _update(members, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 4096, id_col: str = "vec_id",
                   vector_col: str = "embedding", keep: Sequence[str] = ()) -> DataFrame:
    """``(id, code, error)`` for every vector that ``train_codebooks`` takes, and the columns in ``keep``.

    ``code`` has one byte per part, the number of the nearest entry in
    ``books``. ``error`` sums the squared distances to these entries, on the
    grid of ``scale``. An empty table gives an empty result.
    """
    rows, length = sound_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), *keep),
                                 zero=True)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = on_grid(batch.column("vector"), length, scale, len(books))
            found = [nearest_entry(values[:, p], book) for p, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([
                batch.column("id"), pa.array([code.tobytes() for code in codes], pa.binary()),
                pa.array(sum(far for _, far in found)), *[batch.column(name) for name in keep]], ["id", "code", "error", *keep])

    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.select("id", *keep).schema)
    first, *others = kept.split(", ", 1)
    return rows.mapInArrow(encode, ", ".join([first, "code binary, error long", *others]))
