"""Keep documents that are mostly content, by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores each line by its own features
and each pair of neighbours by whether the label changes. Viterbi decoding finds
the best labels of a whole document; the share of its words on content lines
decides whether it is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import mix, run_ends, slices, utf8, window_hashes

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b"!?{}[]()=_~^/\\@+"
# Bytes that continue a UTF-8 character.
TAILS = bytes(range(128, 192))
FEATURES = ("one", "words", "symbols", "capitals", "digits", "marks", "repeats", "letters", "first", "ended")
WINDOW = 5


def line_features(lines: list[bytes]) -> np.ndarray:
    """The ``FEATURES`` of each line that has a word; all within about 0 to 1."""
    rows = []
    for i, line in enumerate(lines):
        words = line.split()
        n, size = len(words), len(line)
        without = lambda drop: 1 - len(line.translate(None, drop)) / size
        rows.append((1.0, min(n, 40) / 40, min(1.0, (size - len(line.translate(None, SYMBOLS))) / n), without(UPPER),
                     without(DIGITS), min(1.0, (size - len(line.translate(None, MARKS))) / n), 1 - len(set(words)) / n,
                     min(size / n, 20) / 20, float(i == 0), float(words[-1][-1:] in b".!?:")))
    return np.array(rows).reshape(-1, len(FEATURES))


@dataclass
class LineModel:
    """Weight of each feature for content, and what a change of label costs in either direction."""

    weights: np.ndarray
    moves: np.ndarray  # [label before, label after]

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best labels (1 is content) of several documents' lines laid end to end, by Viterbi."""
        starts, _ = run_ends(lengths)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        back = np.zeros((len(scores), 2), dtype=np.int8)
        best = np.zeros((len(lengths), 2))
        for t, n in enumerate(alive):
            at = starts[:n] + t
            if t:
                ways = best[:n, :, None] + self.moves
                back[at] = ways.argmax(axis=1)
                best[:n] = ways.max(axis=1)
            best[:n, 1] += scores[at]
        labels = np.zeros(len(scores), dtype=np.int8)
        now = best.argmax(axis=1)
        for t in range(len(alive) - 1, -1, -1):
            n = alive[t]
            at = starts[:n] + t
            labels[at] = now[:n]
            now[:n] = back[at, now[:n]]
        return labels


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, steps: int = 200) -> LineModel:
    """Maximum-likelihood weights by gradient ascent; forward and backward sums run over all documents at once."""
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    if not len(lengths):
        return LineModel(np.eye(1, features.shape[1])[0], moves)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = run_ends(lengths)[0][order], lengths[order]
    at = [starts[: np.searchsorted(-lengths, -t, side="left")] + t for t in range(lengths[0])]
    joint = np.zeros((2, 2))
    for t in range(1, len(at)):
        np.add.at(joint, (labels[at[t] - 1], labels[at[t]]), 1)
    wanted = features.T @ labels
    speed, pace = [np.zeros_like(weights), np.zeros((2, 2))], [np.zeros_like(weights), np.zeros((2, 2))]
    for step in range(1, steps + 1):
        own = np.stack([np.zeros(len(features)), features @ weights], axis=1)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        for t, i in enumerate(at):
            ahead[i] = own[i] + (np.logaddexp.reduce(ahead[i - 1][:, :, None] + moves, axis=1) if t else 0)
        for i in at[:0:-1]:
            behind[i - 1] = np.logaddexp.reduce(moves + (own[i] + behind[i])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead + behind, axis=1)
        chance = np.exp(ahead[:, 1] + behind[:, 1] - total)
        expected = np.zeros((2, 2))
        for i in at[1:]:
            pair = ahead[i - 1][:, :, None] + moves + (own[i] + behind[i])[:, None, :] - total[i][:, None, None]
            expected += np.exp(pair).sum(axis=0)
        slopes = [(wanted - features.T @ chance) / len(features) - 1e-3 * weights,
                  (joint - expected) / len(features) - 1e-3 * moves]
        for k, (value, slope) in enumerate(zip((weights, moves), slopes)):
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            pace[k] = 0.99 * pace[k] + 0.01 * slope**2
            value += 0.2 * speed[k] / (1 - 0.9**step) / (np.sqrt(pace[k] / (1 - 0.99**step)) + 1e-8)
    return LineModel(weights, moves)


def splice(texts: list[np.ndarray], good: list[int], run: int = 60) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training sequences whose labels change within them: features, labels and lengths, laid end to end.

    Texts of one label throughout would teach that labels never change. So every
    text is cut into runs of lines, and every other pair of a good and a poor run
    becomes one sequence, the poor run in the middle of the good one. All lines
    of all texts are used.
    """
    runs = [[text[i:i + run] for text, label in zip(texts, good) if label == kind for i in range(0, len(text), run)]
            for kind in (0, 1)]
    mixed = min(map(len, runs)) // 2
    parts = [([top[:len(top) // 2], low, top[len(top) // 2:]], (1, 0, 1)) for low, top in zip(*(r[:mixed] for r in runs))]
    parts += [([rows], (kind,)) for kind in (0, 1) for rows in runs[kind][mixed:]]
    features, labels, lengths = [np.zeros((0, len(FEATURES)))], [np.zeros(0, np.int64)], []
    for pieces, kinds in parts:
        rows = np.concatenate(pieces)
        rows[:, FEATURES.index("first")] = np.arange(len(rows)) == 0
        features.append(rows)
        labels.append(np.repeat(kinds, list(map(len, pieces))))
        lengths.append(len(rows))
    return np.concatenate(features), np.concatenate(labels), np.array(lengths, dtype=np.int64)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 3000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> LineModel:
    """Fit on all lines of about ``max_docs`` documents of known quality, half of either kind.

    Only documents are labelled, so a line takes the label of the document it
    comes from; ``splice`` then mixes lines of good and poor ones. Without
    usable labels every line counts as content.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("good"))
    sizes = dict(known.groupBy("good").count().collect())
    chance = F.when(F.col("good") == 1, max_docs / 2 / max(1, sizes.get(1, 0))).otherwise(
        max_docs / 2 / max(1, sizes.get(0, 0)))
    known = known.filter(F.pmod(F.xxhash64("of", F.lit("lines")), F.lit(1_000_000)) < chance * 1_000_000)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [line_features([x for x in t.split(b"\n") if x.strip()]) for t in utf8(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("of"), part.column("good"), pa.array([f.ravel().tolist() for f in found], pa.list_(pa.float64()))],
                ["of", "good", "features"])

    # The sample's ids are bounded by ``max_docs``.
    sample = docs.join(F.broadcast(known), docs[id_col] == known["of"]).select("of", "good", docs[text_col].alias("text"))
    rows = sample.mapInArrow(run, f"of {known.schema['of'].dataType.simpleString()}, good int, features array<double>")
    rows = sorted((r for r in rows.collect() if r["features"]), key=lambda r: (r["of"], r["good"]))
    return fit(*splice([np.array(r["features"]).reshape(-1, len(FEATURES)) for r in rows], [r["good"] for r in rows]))


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """For each text: words in runs of ``WINDOW`` words that occur there more than once."""
    counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), dtype=np.uint64, count=counts.sum())
    _, ends = run_ends(counts)
    owner = np.repeat(np.arange(len(words)), counts)
    at = np.flatnonzero(np.arange(len(flat)) + WINDOW <= ends[owner])
    if not len(at):
        return np.zeros(len(words), dtype=np.int64)
    runs = mix(window_hashes(flat, WINDOW)[at], owner[at].astype(np.uint64))
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    again = at[order[np.r_[False, same] | np.r_[same, False]]]
    edge = np.zeros(len(flat) + 1, dtype=np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + WINDOW, -1)
    return np.bincount(owner[np.cumsum(edge)[:-1] > 0], minlength=len(words))


def judge_lines(docs: DataFrame, model: LineModel, least_content: float = 0.5, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Word and line counts of every row of ``docs``, the words on content lines, and whether to keep it.

    Returns ``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    content_words, kept)``. A document is kept when at least ``least_content`` of
    its words are on lines labelled as content; one without words is not.

    A null text has no words. Repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty result.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = utf8(part.column("text"))
            words = [t.split() for t in texts]
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            n_lines = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
            features = [line_features(x) for x in lines]
            labels = model.decode(np.concatenate(features) @ model.weights, n_lines)
            per_line = np.fromiter((len(x.split()) for x in chain.from_iterable(lines)), dtype=np.int64, count=n_lines.sum())
            content = np.bincount(np.repeat(np.arange(len(texts)), n_lines), per_line * labels, minlength=len(texts))
            n_words = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
            columns = [n_words, [len(t.translate(None, TAILS + SPACE)) for t in texts],
                       [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
                       [len(x) - len(set(x)) for x in lines], repeated_words(words), content.astype(np.int64)]
            kept = (n_words > 0) & (content >= least_content * n_words)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *[pa.array(c, pa.int64()) for c in columns], pa.array(kept)], ["id", *counts, "kept"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, "
                                f"{', '.join(f'{c} long' for c in counts)}, kept boolean")
