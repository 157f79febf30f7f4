"""Near-duplicate embeddings by an exact metric range join.

Vectors are scaled to length one, where a cosine bound is a distance bound.
Each goes to the cell of its nearest pivot, and is copied to every other cell
that the triangle inequality does not rule out: if two vectors are within the
radius, neither is more than twice the radius nearer to its own pivot than to
the other's. So a vector's cell holds all its partners, and cells are joined
independently, in blocks of bounded size.

In high-dimensional data without clusters most cells lie within the radius and
nearly everything is copied everywhere: the join is then exact but quadratic.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.llm.components import connected_components

# Vectors that one block of a cell holds on either side.
BLOCK = 4096
# Most pivots of one label. Beyond that cells grow and are joined in more blocks.
PIVOTS = 32
ROUNDING = 1e-6


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    # Scaling by the largest component first keeps squares from over- and underflowing.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_of(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which cells can hold a partner of it."""
    far = np.sqrt(np.maximum(2 - 2 * vectors @ pivots.T, 0))
    own = far.argmin(axis=1)
    return own, far <= far.min(axis=1, keepdims=True) + 2 * radius + ROUNDING


def forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Few edges that connect what a matrix of links connects: each member to one of its group."""
    edges = []
    todo = linked.any(axis=1)
    while todo.any():
        start = int(todo.argmax())
        front, rows, columns = np.array([start]), np.zeros(len(left), bool), np.zeros(len(right), bool)
        while len(front):
            rows[front] = True
            new = linked[front].any(axis=0) & ~columns
            columns |= new
            front = np.flatnonzero(linked[:, new].any(axis=1) & ~rows)
        todo &= ~rows
        members = np.concatenate([left[rows], right[columns]])
        edges += [(int(m), int(members[0])) for m in np.unique(members[1:]) if m != members[0]]
    return edges


def link_vectors(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(id, n_links, component_id)`` for every row of ``vectors``.

    Vectors of one label are linked when their cosine, in double precision, is
    at least ``min_cosine``. ``n_links`` counts a vector's partners and
    ``component_id`` is the smallest id that it reaches by links, itself
    included. Equal vectors are joined once and counted as often as they occur.

    Vectors that are null, all zero or hold a null or non-finite component link
    with nothing, as do those with a null label. The others only link with
    vectors of their own length. Repeated rows are partners of each other. Other columns are ignored;
    an empty table gives an empty result.
    """
    radius = math.sqrt(2 - 2 * min_cosine)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    label = rows.schema["label"].dataType.simpleString()

    distinct = rows.filter(usable).groupBy("label", "vector").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.withColumn("width", F.size("vector")).withColumn("deal", F.xxhash64("vector")), "vectors")
    # Vectors only compare with those of their own length.
    space = ["label", "width"]
    sizes = distinct.groupBy(*space).agg(F.count(F.lit(1)).alias("n"), F.min("deal").alias("least")).select(
        *space, F.ceil(F.col("n") / BLOCK).alias("blocks"), "n", "least")
    dealt = distinct.join(sizes, space)
    chance = F.least(F.col("blocks") - 1, F.lit(PIVOTS - 1)) / F.col("n")
    is_pivot = (F.col("deal") == F.col("least")) | (F.pmod(F.col("deal"), F.lit(1 << 40)) < chance * (1 << 40))
    pivots = stored(dealt.filter(is_pivot).select(
        *space, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"), "deal", "vector"), "pivots")
    dealt = dealt.select(*space, F.pmod("deal", "blocks").alias("part"), "node", "copies", "vector")

    def assign(rows: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows.assign(own=0, cell=0)
        pivots = pivots.sort_values("deal")
        own, near = cells_of(unit_rows(rows["vector"]), unit_rows(pivots["vector"]), radius)
        at, cell = np.nonzero(near)
        return rows.iloc[at].assign(own=own[at] == cell, cell=cell)

    key = [*space, "part"]
    in_cells = stored(dealt.groupBy(*key).cogroup(pivots.groupBy(*key)).applyInPandas(
        assign, f"label {label}, width int, part long, node long, copies long, vector array<double>, "
                "own boolean, cell long").drop("part"), "cells")

    cell = [*space, "cell"]
    blocks = in_cells.groupBy(*cell).agg(F.ceil(F.sum(F.col("own").cast("int")) / BLOCK).alias("n_left"),
                                         F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_right"))
    spread = in_cells.join(blocks, cell)
    number = lambda n: F.pmod(F.xxhash64("node", F.lit("block")), n)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = spread.filter("own").select("*", F.lit(True).alias("is_left"), number("n_left").alias("i"),
                                        every("n_right").alias("j"))
    sides = sides.unionByName(spread.filter("n_left > 0").select(
        "*", F.lit(False).alias("is_left"), every("n_left").alias("i"), number("n_right").alias("j")))

    def join_block(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["is_left"]], block[~block["is_left"]]
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "partners": [], "linked": []})
        ids, others, weight = left["node"].to_numpy(), right["node"].to_numpy(), right["copies"].to_numpy()
        a, b = unit_rows(left["vector"]), unit_rows(right["vector"])
        linked = np.concatenate([a[i:i + 512] @ b.T >= min_cosine for i in range(0, len(a), 512)])
        linked |= ids[:, None] == others  # a vector and its copies, whatever the rounding
        counts = pd.DataFrame({"node": ids, "partners": [int(weight[row].sum()) for row in linked], "linked": None})
        linked[:, :] &= ids[:, None] != others
        edges = pd.DataFrame(forest(linked, ids, others), columns=["node", "linked"]).assign(partners=0)
        return pd.concat([counts[counts["partners"] > 0], edges])[["node", "partners", "linked"]].astype(
            {"node": "int64", "partners": "int64", "linked": "Int64"})

    found = stored(sides.groupBy(*cell, "i", "j").applyInPandas(
        join_block, "node long, partners long, linked long"), "vector-links")
    partners = found.groupBy("node").agg(F.sum("partners").alias("partners"))
    roots = connected_components(found.filter("linked is not null").select("node", "linked"))
    result = distinct.join(partners, "node").join(roots, "node", "left").select(
        F.col("label").alias("of_label"), F.col("vector").alias("of_vector"), "partners",
        F.coalesce("root", "node").alias("root"))
    keyed = rows.withColumn("key", F.when(usable, F.col("vector")))
    return keyed.join(result, (F.col("label") == F.col("of_label")) & (F.col("key") == F.col("of_vector")), "left").select(
        "id", F.coalesce(F.col("partners") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
