"""Sampled SentencePiece segmentations of whole texts, without repeats, and their decoding.

A text's segmentations are the paths through a lattice whose edges are pieces of
the vocabulary. Adding Gumbel noise to their log-probabilities and taking the k
largest draws k distinct ones without replacement. The noise need not be drawn
for every path: the largest perturbed score of any set of paths follows from the
set's total probability. So the search starts from the set of all paths, draws
its best one, splits the rest by where they first leave it, and goes on with the
set that has the highest score, as A* does with its best bound.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import run_ends, slices

SPACE = "▁"
# Text bytes whose chunks share one lattice.
LATTICE_BYTES = 1 << 20
# Of the hash that finds pieces in a text.
BASE = 0x100000001B3
# No piece has a space after another character, so a text's lattice is a chain of these.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Pieces:
    """A vocabulary with log-probabilities that fall with a piece's rank, as word frequencies do.

    ``steps`` has, for each length, the sorted hashes of all pieces' beginnings of
    that length, with the id of the piece that ends there or -1.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.vocab_size())
        total = np.log(sum(1 / (i + 1) for i in ids))
        self.logp = -np.log(np.arange(len(ids)) + 1) - total
        self.bytes = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_logp = -np.log(len(ids)) - total
        found: list[dict[int, int]] = []
        for i in ids:
            if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i):
                continue
            piece, code = vocabulary.id_to_piece(i), 0
            for n, letter in enumerate(piece):
                code = (code * BASE + ord(letter) + 1) % (1 << 64)
                if n == len(found):
                    found.append({})
                found[n].setdefault(code, -1)
            found[len(piece) - 1][code] = i
        self.steps = [(np.array(sorted(f), dtype=np.uint64), np.array([f[c] for c in sorted(f)])) for f in found]


class Lattice:
    """The lattices of many chunks, with edges in one flat array ordered by the node they leave.

    ``edges[n]`` is the first edge of node ``n``; ``after`` is the node an edge
    leads to, -1 at a chunk's end; ``share`` is its probability at its node.
    ``floor`` is the share of its node's paths that the edges before it have.
    """

    def __init__(self, chunks: list[str], pieces: Pieces):
        letters = np.frombuffer("".join(chunks).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        self.first, ends = run_ends(lengths)
        left = np.repeat(ends, lengths) - np.arange(len(letters))  # letters up to the chunk's end
        self.leaves, size, piece = self._match(letters, left, pieces)
        score = np.where(piece >= 0, pieces.logp[piece], 0)
        utf8_size = 1 + (letters > 0x7F).astype(np.int64) + (letters > 0x7FF) + (letters > 0xFFFF)
        spelled = np.flatnonzero(piece < 0)  # letters outside the vocabulary, as their bytes
        self.sizes = np.ones(len(piece), dtype=np.int64)
        self.sizes[spelled] = utf8_size[self.leaves[spelled]]
        score[spelled] = self.sizes[spelled] * pieces.byte_logp
        self.id_start = np.cumsum(self.sizes) - self.sizes
        self.ids = np.repeat(piece, self.sizes).astype(np.int32)
        for letter in np.unique(letters[self.leaves[spelled]]).tolist():
            at = self.id_start[spelled[letters[self.leaves[spelled]] == letter]]
            for n, byte in enumerate(chr(letter).encode()):
                self.ids[at + n] = pieces.bytes[byte]

        self.edges = np.append(0, np.cumsum(np.bincount(self.leaves, minlength=len(letters))))
        target = self.leaves + size
        self.after = np.where(left[self.leaves] == size, -1, target)
        ahead = np.zeros(len(letters) + 1)  # log-probability of all paths from a node on
        rest = left[self.leaves]
        order = np.argsort(rest.astype(np.min_scalar_type(rest.max(initial=0))), kind="stable")
        steps = np.append(0, np.cumsum(np.bincount(rest)))
        for low, high in zip(steps, steps[1:]):
            if low < high:
                own = order[low:high]
                nodes = self.leaves[own]
                starts = np.flatnonzero(np.diff(nodes, prepend=-1))
                paths = score[own] + np.where(self.after[own] < 0, 0, ahead[target[own]])
                ahead[nodes[starts]] = np.logaddexp.reduceat(paths, starts)
        self.log_share = score + np.where(self.after < 0, 0, ahead[target]) - ahead[self.leaves]
        self.share = np.exp(self.log_share)
        so_far = np.append(0, np.cumsum(self.share))
        self.floor = so_far[:-1] - so_far[self.edges[self.leaves]]
        self.floor[self.edges[:-1]] = 0.0

    @staticmethod
    def _match(letters: np.ndarray, left: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces at all places: where, how long, which; -1 for a letter that is no piece."""
        at, code = np.arange(len(letters)), np.zeros(len(letters), dtype=np.uint64)
        found = []
        for n, (codes, ids) in enumerate(pieces.steps):
            code = code * np.uint64(BASE) + letters[at + n] + np.uint64(1)
            slot = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            begun = codes[slot] == code
            piece = np.where(begun, ids[slot], -1)
            ends = np.flatnonzero((piece >= 0) | (n == 0))
            found.append((at[ends], n + 1, piece[ends]))
            on = begun & (left[at] > n + 1)
            at, code = at[on], code[on]
        counts = np.zeros(len(letters), dtype=np.int64)
        for where, _, _ in found:
            counts[where] += 1
        slot = np.cumsum(counts) - counts
        size, piece = np.empty(counts.sum(), dtype=np.int64), np.empty(counts.sum(), dtype=np.int64)
        for where, n, ids in found:
            size[slot[where]], piece[slot[where]] = n, ids
            slot[where] += 1
        return np.repeat(np.arange(len(letters)), counts), size, piece

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each node to its chunk's end: all edges in order, and each path's length."""
        steps, lengths = [], np.zeros(len(nodes), dtype=np.int64)
        who = np.flatnonzero(nodes >= 0)
        at = nodes[who]
        while len(who):
            draw = uniform(seeds[who], len(steps))
            edge = self.edges[at + 1] - 1  # the longest piece, mostly the likeliest
            above = np.flatnonzero(self.floor[edge] > draw)
            while len(above):
                edge[above] -= 1
                above = above[self.floor[edge[above]] > draw[above]]
            steps.append((who, edge))
            lengths[who] += 1
            at = self.after[edge]
            who, at = who[at >= 0], at[at >= 0]
        start = np.cumsum(lengths) - lengths
        path = np.empty(lengths.sum(), dtype=np.int64)
        for n, (who, edge) in enumerate(steps):
            path[start[who] + n] = edge
        return path, lengths

    def piece_ids(self, paths: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The vocabulary ids along several paths end to end, and where each path's begin and end."""
        path = np.concatenate(paths) if paths else np.zeros(0, dtype=np.int64)
        sizes = self.sizes[path]
        ends = np.append(0, np.cumsum(sizes))
        nth = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
        return self.ids[np.repeat(self.id_start[path], sizes) + nth], ends[np.cumsum([0, *map(len, paths)])]


def uniform(seeds: np.ndarray, step: int | np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend on the seed and the step alone."""
    with np.errstate(over="ignore"):
        x = seeds + np.uint64(0x9E3779B97F4A7C15) * (np.asarray(step).astype(np.uint64) + np.uint64(1))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(24)) * (1 - 2.0**-20) / 2.0**40


def below(limit: float, location: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Gumbel noise around each location, given that it stays below ``limit``."""
    return limit - np.logaddexp(0, limit - location + np.log(-np.log(np.maximum(draws, 1e-300))))


class Search:
    """The search for one text's distinct paths: sets of paths, each with the perturbed score of its best one.

    A set is held as that score, the edges its paths start with, the chunk and
    node where they go on, and the edges barred there.
    """

    def __init__(self, lattice: Lattice, nodes: np.ndarray, seed: int, wanted: int):
        self.lattice, self.nodes, self.seed, self.wanted = lattice, nodes, np.uint64(seed), wanted
        self.draws = uniform(self.seed, np.arange(wanted + 1)).tolist()
        score = -math.log(-math.log(max(self.draws[0], 1e-300)))
        self.sets = [(score, np.zeros(0, dtype=np.int64), 0, int(nodes[0]) if len(nodes) else -1, ())]
        self.found: list[np.ndarray] = []
        self.log_probs: list[float] = []

    def open_best(self) -> tuple[np.ndarray, np.ndarray]:
        """Take the set with the best score and choose its next edge; where random walks have to finish the path."""
        best = self.sets.pop(max(range(len(self.sets)), key=lambda i: self.sets[i][0]))
        self.best, (_, start, word, node, barred) = best, best
        if node < 0:
            self.begun = start
            return self.nodes[:0], self.nodes[:0].astype(np.uint64)
        edges = [e for e in range(self.lattice.edges[node], self.lattice.edges[node + 1]) if e not in barred]
        odds = np.cumsum(self.lattice.share[edges])
        edge = edges[min(int(np.searchsorted(odds, self.draws[len(self.found) + 1] * odds[-1], side="right")), len(edges) - 1)]
        self.begun = np.append(start, edge)
        rest = self.nodes[word:].copy()
        rest[0] = self.lattice.after[edge]
        own = self.seed ^ np.uint64((len(self.found) + 1) * 0x5851F42D4C957F2D & (1 << 64) - 1)
        return rest, own + np.arange(word, len(self.nodes), dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)

    def finish(self, tail: np.ndarray) -> None:
        """Note the finished path, and split what is left of its set by the first edge that differs."""
        score, start, first_word, node, barred = self.best
        path = np.concatenate([self.begun, tail])
        self.found.append(path)
        start_log = float(self.lattice.log_share[start].sum())
        at = path[len(start):]
        log_share = self.lattice.log_share[at]
        before = np.cumsum(log_share)
        self.log_probs.append(start_log + (float(before[-1]) if len(at) else 0.0))
        if node < 0:
            return
        # Leaving the path later than this has less chance than a double can add to one.
        at = at[: 1 + np.searchsorted(-before, 45)]
        left = -np.expm1(log_share[: len(at)])
        left[0] -= self.lattice.share[list(barred)].sum()
        more = np.flatnonzero(left > 1e-12)
        mass = start_log + np.append(0.0, before)[more] + np.log(left[more])
        noise = uniform(self.seed ^ np.uint64(len(self.found) << 32), more + 1)
        scores = below(score, mass, noise)
        words = np.append(0, np.cumsum(self.lattice.after[at] < 0))
        # No more of these sets than paths still wanted, and one for the bound, can come up.
        for i in np.argsort(-scores)[: self.wanted - len(self.found) + 1]:
            n = int(more[i])
            self.sets.append((float(scores[i]), path[: len(start) + n], first_word + int(words[n]),
                              int(self.lattice.leaves[at[n]]), (int(at[n]), *(() if n else barred))))


def sample_texts(texts: list[str], seeds: list[int], pieces: Pieces, k: int) -> tuple[Lattice, list[Search]]:
    """Up to ``k`` distinct segmentations of each text; all texts' random walks are made together."""
    chunks = [CHUNK.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__  # a new chunk gets the next number
    numbered = [np.fromiter(map(number.__getitem__, own), dtype=np.int64, count=len(own)) for own in chunks]
    number.default_factory = None  # else the table refers to itself and stays in memory
    lattice = Lattice(list(number), pieces)
    searches = [Search(lattice, lattice.first[own], seed, k) for own, seed in zip(numbered, seeds)]
    for _ in range(k):
        going = [s for s in searches if s.sets]
        if not going:
            break
        starts = [s.open_best() for s in going]
        path, lengths = lattice.walk(np.concatenate([n for n, _ in starts]), np.concatenate([r for _, r in starts]))
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([0, *(len(n) for n, _ in starts)])]
        for search, low, high in zip(going, ends, ends[1:]):
            search.finish(path[low:high])
    return lattice, searches


def sampled_rows(part: pa.RecordBatch, pieces: Pieces, k: int) -> pa.RecordBatch:
    """The result rows of ``encode_samples`` for rows of ``(id, text, seed)``."""
    texts = [t or "" for t in part.column("text").to_pylist()]
    lattice, searches = sample_texts(texts, part.column("seed").to_numpy().view(np.uint64).tolist(), pieces, k)
    paths = [path for s in searches for path in s.found]
    counts = [len(s.found) for s in searches]
    bound = np.repeat([max((x[0] for x in s.sets), default=-np.inf) for s in searches], counts)
    log_prob = np.array([p for s in searches for p in s.log_probs], dtype=np.float64)
    over = np.minimum(log_prob - bound, 700)
    log_in = np.where(over < -30, over, np.log(-np.expm1(-np.exp(np.maximum(over, -30)))))
    ids, ends = lattice.piece_ids(paths)
    return pa.RecordBatch.from_arrays(
        [part.column("id").take(pa.array(np.repeat(np.arange(len(texts)), counts))),
         pa.array([i for n in counts for i in range(n)], pa.int32()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(log_prob), pa.array(log_in)],
        ["id", "sample", "pieces", "log_prob", "log_inclusion"])


def encode_samples(docs: DataFrame, model_file: str, k: int = 2, seed: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Up to ``k`` distinct sampled segmentations of every whole text.

    Returns ``(id, sample, pieces, log_prob, log_inclusion)``: ``pieces`` are ids
    of the SentencePiece vocabulary in ``model_file`` (read once on the driver),
    ``sample`` counts from 0, ``log_prob`` is the segmentation's log-probability
    among all of its text, and ``log_inclusion`` that of being among the samples,
    given the best one left out.

    Random numbers depend on ``seed`` and the row's id alone, so reruns and rows
    repeating an id and text agree. A null or empty text has one segmentation
    without pieces, and a text with fewer than ``k`` segmentations gives as many
    rows as it has. Other columns are ignored; an empty table gives an empty
    result.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for part in slices(batches, limit=LATTICE_BYTES):
            yield sampled_rows(part, pieces, k)  # its lattice is gone before the next one is built

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(id_col), F.lit(seed)).alias("seed"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, sample int, pieces array<int>, "
                                "log_prob double, log_inclusion double")


def decode_pieces(spark: SparkSession, pieces: Column, model_file: str) -> Column:
    """The text that a column of piece ids stands for; null for null."""
    with open(model_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for rows in parts:
            yield rows.map(lambda ids: None if ids is None else vocabulary.decode(list(map(int, ids))))

    run.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "string")(pieces)
