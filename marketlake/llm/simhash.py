"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Candidates come from the generalised pigeonhole principle. The 64 bits are
split into parts and each part gets its own threshold; if the thresholds, each
plus one, add up to the allowed distance plus one, then any two fingerprints
within that distance stay within the threshold of at least one part. Bits that
tend to agree share a part, which keeps the others selective, and a dynamic
program picks the thresholds with the fewest expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import run_ends, slices, stored, utf8
from marketlake.llm.components import connected_components

BITS = 64
SEED = 42
# Fingerprints sharing one part's value beyond this are linked through their
# common neighbours instead of in pairs.
CROWD = 32


# For each byte, its eight bits as the eight bytes of one number: sums of up to
# 255 such numbers count all eight bits at once.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def set_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set within each run of hashes."""
    ends = np.append(starts[1:], len(hashes))
    pieces = -(-(ends - starts) // 255)
    first_piece = np.cumsum(pieces) - pieces
    nth = np.arange(pieces.sum()) - np.repeat(first_piece, pieces)
    lanes = np.add.reduceat(LANES[hashes.view(np.uint8)].reshape(-1, 8), np.repeat(starts, pieces) + 255 * nth, axis=0)
    return np.add.reduceat(lanes.view(np.uint8).reshape(-1, BITS).astype(np.int64), first_piece, axis=0)


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """SimHash of each text's word shingles, repeats included; 0 without words.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle. A
    bit is set when over half of the shingles' hashes have it set.
    """
    digest = xxhash.xxh64_intdigest
    hashes, counts = [], []
    for text in texts:
        words = text.lower().split()
        runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words] if words else []
        own = [digest(b" ".join(run), SEED) for run in runs]
        hashes.append(own)
        counts.append(len(own))
    flat = np.fromiter(chain.from_iterable(hashes), dtype="<u8", count=sum(counts))
    lengths = np.array(counts, dtype=np.int64)
    full = np.flatnonzero(lengths)
    out = np.zeros(len(texts), dtype="<u8")
    if len(full):
        ones = set_bits(flat, run_ends(lengths[full])[0])
        out[full] = np.packbits(2 * ones > lengths[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def pair_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set, over the whole table."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float64)
            both, rows = both + bits.T @ bits, rows + len(bits)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), rows).astype(np.int64))],
                ["cell", "n"])

    cells = prints.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    table = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        table[cell] = n
    return int(table[-1]), table[:-1].reshape(BITS, BITS)


def group_bits(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of near equal size, keeping correlated bits together."""
    left = set(range(BITS))
    out = []
    for k in range(parts):
        part = [max(sorted(left), key=lambda b: agreement[b, sorted(left)].sum())]
        left.remove(part[0])
        while len(part) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            part.append(max(sorted(left), key=lambda b: agreement[b, part].sum()))
            left.remove(part[-1])
        out.append(sorted(part))
    return out


def plan_parts(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe, as (bits, threshold), with the lowest expected work.

    For every number of parts, a dynamic program over the parts spends the
    budget of ``distance + 1`` where it adds the fewest probes and candidates. A
    part that gets nothing of it is not probed.
    """
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    agreement = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    differ = 2 * share * (1 - share)

    def work(bits: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        apart = np.array([1.0])  # chance of 0, 1, 2, ... differing bits between two fingerprints
        for b in bits:
            apart = np.convolve(apart, [1 - differ[b], differ[b]])
        return rows * sum(comb(len(bits), t) for t in range(threshold + 1)) + rows**2 / 2 * apart[: threshold + 1].sum()

    plans = []
    for parts in range(1, distance + 2):
        groups = group_bits(agreement, parts)
        best = {0: (0.0, [])}  # budget spent so far: work and thresholds
        for bits in groups:
            best = {
                total: min((cost + work(bits, total - spent - 1), [*chosen, total - spent - 1])
                           for spent, (cost, chosen) in best.items() if spent <= total)
                for total in range(distance + 2)}
        cost, chosen = best[distance + 1]
        plans.append((cost, [(bits, t) for bits, t in zip(groups, chosen) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: Iterable[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of ``bits``, fewest first."""
    bits = list(bits)
    return [_signed(sum(1 << b for b in chosen)) for n in range(most + 1) for chosen in combinations(bits, n)]


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints that connect all those within ``distance`` bits.

    Two fingerprints of a sparsely filled part are compared and linked when they
    are close enough. Where many share a part's value, each is listed under all
    values half the distance away instead, and those meeting at one value are
    linked to the smallest of them: every such link is within the distance, every
    close pair meets somewhere, and no value gathers more fingerprints than there
    are ways to flip that many bits.
    """
    rows, both = pair_counts(prints)
    parts = plan_parts(rows, both, distance)
    fp = F.col("fp")
    own = [F.struct(F.lit(i).alias("part"), fp.bitwiseAND(_signed(sum(1 << b for b in bits))).alias("value"))
           for i, (bits, _) in enumerate(parts)]
    listed = prints.select("fp", F.inline(F.array(*own)))
    flips = F.element_at(F.array(*[F.array(*map(F.lit, _flips(bits, t))) for bits, t in parts]), F.col("part") + 1)
    probes = listed.select(fp.alias("near"), "part", "value", F.explode(flips).alias("flip")).select(
        "near", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    crowds = stored(listed.groupBy("part", "value").count().filter(F.col("count") > CROWD)
                    .select("part", "value"), "crowds")

    apart = F.bit_count(fp.bitwiseXOR(F.col("near")))
    pairs = listed.join(crowds, ["part", "value"], "left_anti").join(probes, ["part", "value"]).filter(
        (fp != F.col("near")) & (apart <= distance)).select("fp", "near")

    inner, outer = distance // 2, distance - distance // 2
    crowded = probes.join(crowds, ["part", "value"], "left_semi").select("near").distinct()
    around = F.explode(F.array(*map(F.lit, _flips(range(BITS), outer)))).alias("flip")
    meeting = crowded.select("near", around).groupBy(F.col("near").bitwiseXOR(F.col("flip")).alias("at")).agg(
        F.min(F.when(F.bit_count("flip") <= inner, F.col("near"))).alias("fp"), F.collect_list("near").alias("all"))
    met = meeting.filter("fp is not null and size(all) > 1").select("fp", F.explode("all").alias("near"))
    return pairs.unionByName(met.filter("fp != near"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that a document reaches by links, its own
    included. ``fingerprint`` is the 64-bit value as a signed long.

    Where more than ``CROWD`` fingerprints agree in one part, they are linked
    through values between them, not pair by pair. Components stay exact.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows are in one component. Other columns are ignored; an empty table
    gives an empty result.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = fingerprints(utf8(part.column("text")), shingle)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view("<i8"))], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long"), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_pairs(prints.select("fp"), distance))
    linked = prints.join(roots, prints["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    component = linked.join(smallest, "root").select("fp", "component_id")
    return rows.join(component, "fp").select("id", F.col("fp").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their component; rows sharing that id all stay.

    Null and empty texts are copies of each other, so one of them stays. All
    columns are kept; an empty table gives an empty result.
    """
    found = near_duplicates(docs, shingle, distance, id_col, text_col)
    kept = found.filter(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("kept_id"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
