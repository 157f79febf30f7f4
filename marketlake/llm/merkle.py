"""Merkle manifest of a dataset: one root digest, and a proof per row that it belongs to the root.

Rows are the leaves of one tree per part of the dataset; the parts' subroots
are the leaves of a last tree. Each tree is cut into superblocks of neighbours
that share a node a few levels up. Going up, a superblock is reduced to one node
by one task, and these nodes are the leaves of the next layer. Going down, a
superblock's nodes are cogrouped with the nodes outside it that their proofs
need, so that one pass reduces them again, joins the proofs and folds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import ranked, stored

ARITY = 8


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row; each field goes in with its length, so that no two rows read the same."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def block_levels(digests: Sequence[str], total: int, height: int) -> list[list[str]]:
    """A superblock's nodes level by level, from its leaves to its one top node.

    ``total`` counts the nodes of the whole tree at the lowest level. A tree of
    one superblock ends at its only node; in a larger one each superblock rises
    by ``height`` levels, even one that holds a single leaf.
    """
    levels = [list(digests)]
    while len(levels[-1]) > 1 or (total > ARITY ** height and len(levels) <= height):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def block_proofs(levels: list[list[str]], outer: list[str]) -> list[list[str]]:
    """The proof of each leaf of a superblock: per level the siblings before it and those after it.

    ``outer`` is the proof of the superblock's top node.
    """
    beside = [[("".join(level[i - i % ARITY:i]), "".join(level[i + 1:i - i % ARITY + ARITY]))
               for i in range(len(level))] for level in levels[:-1]]
    return [[side for depth, pairs in enumerate(beside) for side in pairs[leaf // ARITY ** depth]] + outer
            for leaf in range(len(levels[0]))]


def fold(digest: str, proof: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in zip(proof[::2], proof[1::2]):
        digest = sha256(before + digest + after)
    return digest


def _superblock(height: int) -> Column:
    return F.floor(F.col("at") / ARITY ** height).alias("block")


def _top_nodes(nodes: DataFrame, height: int) -> DataFrame:
    """One node per superblock, as ``(tree, at, n, digest)`` of the next layer."""
    size = ARITY ** height

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block, first = block.sort_values("at"), block.iloc[0]
        n = int(first["n"])
        return pd.DataFrame({"tree": [first["tree"]], "at": [int(first["at"]) // size], "n": [-(-n // size)],
                             "digest": [block_levels(block["digest"].tolist(), n, height)[-1][0]]})

    return nodes.select("tree", "at", "n", "digest").groupBy("tree", _superblock(height)).applyInPandas(
        reduce, "tree string, at long, n long, digest string")


def _layers(leaves: DataFrame, most: int, height: int) -> list[DataFrame]:
    """The layers above ``leaves``, up to one node per tree; ``most`` is the size of the largest tree."""
    layers = []
    while not layers or most > 1:
        layers.append(stored(_top_nodes(layers[-1] if layers else leaves, height), "merkle-layer"))
        most = -(-most // ARITY ** height)
    return layers


def _in_block(nodes: DataFrame, outer: DataFrame, height: int):
    """Nodes by superblock, beside the one row that holds the proof of the superblock's top node."""
    return nodes.groupBy("tree", _superblock(height)).cogroup(outer.groupBy("tree", "at"))


def _proofs(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """``(tree, at, proof)`` of every node, given the proofs of the superblocks' top nodes."""
    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        levels = block_levels(block["digest"].tolist(), int(block["n"].iloc[0]), height)
        return block[["tree", "at"]].assign(proof=block_proofs(levels, list(above["proof"].iloc[0])))

    return _in_block(nodes, outer, height).applyInPandas(prove, "tree string, at long, proof array<string>")


def prove_rows(rows: DataFrame, height: int = 4) -> DataFrame:
    """``(id, leaf, subroot, root, proof, folded_root)`` for every row of ``rows``.

    ``rows`` has ``id``, ``part`` (text), ``leaf`` (the row's digest when the
    manifest was made) and ``received`` (the digest of the row to be checked).
    Leaves are ordered by id within their part, and parts by name, null first.
    ``proof`` holds, level by level up to the root, the siblings before the
    node and those after it as joined hex text; ``folded_root`` is where
    ``received`` leads by that proof, so it equals ``root`` only for an
    unchanged row. A task works on superblocks of ``8 ** height`` leaves.

    Rows that repeat an id are leaves of their own, ordered by digest. A null
    id comes first. An empty table gives an empty result. Other columns are
    ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), "id", "leaf", "received"), "merkle-rows")
    placed = ranked(leaves, F.struct("tree", "id", "leaf", "received"), "rank")
    spans = stored(placed.groupBy("tree").agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("n")), "merkle-trees")
    placed = stored(placed.join(spans, "tree").select(
        "tree", (F.col("rank") - F.col("start")).alias("at"), "n", F.col("leaf").alias("digest"),
        F.col("id").cast("string"), "received"), "merkle-leaves")

    trees, most = spans.agg(F.count(F.lit(1)), F.max("n")).first()
    lower = _layers(placed, most or 1, height)
    subroots = lower[-1].select(F.col("tree").alias("part"), F.col("digest").alias("subroot"))
    # The subroots are leaves of one more tree.
    parts = stored(ranked(subroots, F.col("part"), "at").select(
        F.lit("").alias("tree"), "at", F.lit(trees).alias("n"), F.col("subroot").alias("digest"), "part"), "merkle-parts")
    upper = _layers(parts, trees, height)
    top = upper[-1].first()

    proofs = upper[-1].select("tree", "at", F.array().cast("array<string>").alias("proof"))
    for nodes in [*upper[-2::-1], parts]:
        proofs = _proofs(nodes, proofs, height)
    proofs = parts.select("part", F.col("at").alias("of")).join(proofs, F.col("of") == F.col("at")).select(
        F.col("part").alias("tree"), F.lit(0).cast("long").alias("at"), "proof")
    for nodes in lower[-2::-1]:
        proofs = _proofs(nodes, proofs, height)

    def check(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        levels = block_levels(block["digest"].tolist(), int(block["n"].iloc[0]), height)
        found = block_proofs(levels, list(above["proof"].iloc[0]))
        return block[["tree", "id", "digest"]].assign(
            proof=found, folded_root=[fold(digest, proof) for digest, proof in zip(block["received"], found)])

    checked = _in_block(placed, proofs, height).applyInPandas(
        check, "tree string, id string, digest string, proof array<string>, folded_root string")
    return checked.join(subroots, F.col("tree") == F.col("part")).select(
        F.col("id").cast(rows.schema["id"].dataType), F.col("digest").alias("leaf"), "subroot", F.lit(top["digest"] if top else None).alias("root"), "proof",
        "folded_root")
