"""Token counts of a byte-level BPE vocabulary, merged for many words at once in numpy arrays."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import slices, utf8

# How byte-level BPE vocabularies of this kind cut a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 500_000
# Bytes from which on a pre-token is merged by visiting only the places that change.
LONG = 1024
NO_RANK = np.iinfo(np.int64).max
# Stands between two pre-tokens; no pair with it merges.
GAP = -1


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others for the letters from
    U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


def every_other(at: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """The places of equal pairs to merge, from the left, where a pair may share a symbol with the one before it."""
    number = np.arange(len(at))
    run = np.maximum.accumulate(np.where(overlaps, 0, number))
    return at[(number - run) % 2 == 0]


class MergeTable:
    """Merge ranks of a vocabulary file as sorted arrays, looked up for many pairs at a time."""

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the JSON text of the tokenizer file."""
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.first = np.array([ids[c] for c in byte_letters()], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; ``NO_RANK`` where they don't merge."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], NO_RANK)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Symbols left in each word when no pair merges any more."""
        is_long = np.fromiter((len(w) >= LONG for w in words), dtype=bool, count=len(words))
        counts = np.empty(len(words), dtype=np.int64)
        counts[~is_long] = self.count_short([w for w in words if len(w) < LONG])
        counts[is_long] = self.count_long([w for w in words if len(w) >= LONG])
        return counts

    def count_long(self, words: list[bytes]) -> np.ndarray:
        """``count`` for words with so many merges that a pass over all symbols for each would be quadratic.

        The words lie end to end, as a list linked by ``before`` and ``after``.
        Places wait under the rank of the pair that starts there; the lowest
        rank merges at all its places, and only their neighbours are ranked anew.
        """
        if not words:
            return np.empty(0, dtype=np.int64)
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        symbols = np.full(starts[-1], GAP)
        left = np.ones(len(symbols), dtype=bool)
        left[starts[1:] - 1] = False
        symbols[left] = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after, before = np.roll(np.arange(len(symbols)), -1), np.roll(np.arange(len(symbols)), 1)
        ranks = np.empty(len(symbols), dtype=np.int64)
        waiting, queue = defaultdict(list), []

        def rank_anew(at: np.ndarray) -> None:
            ranks[at] = found = self.rank(symbols[at], symbols[after[at]])
            order = np.argsort(found, kind="stable")
            values, firsts = np.unique(found[order], return_index=True)
            for value, places in zip(values.tolist(), np.split(at[order], firsts[1:])):
                if value != NO_RANK:
                    if value not in waiting:
                        heapq.heappush(queue, value)
                    waiting[value].append(places)

        rank_anew(np.arange(len(symbols)))
        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[ranks[at] == rank]
            if not len(at):
                continue
            at = every_other(at, np.append(False, after[at[:-1]] == at[1:]))
            gone = after[at]
            symbols[at], ranks[gone], left[gone] = self.merged[rank], NO_RANK, False
            after[at] = after[gone]
            before[after[at]] = at
            rank_anew(np.union1d(before[at], at))
        return np.add.reduceat(left, starts[:-1], dtype=np.int64)

    def count_short(self, words: list[bytes]) -> np.ndarray:
        """``count`` for many words at once.

        All words lie end to end in one array. Each round finds the lowest rank
        in every word and merges all pairs of that rank, then drops the words
        that had none.
        """
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        counts = lengths.copy()
        symbols = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        while len(symbols) > 1:
            ranks = np.where(owner[:-1] == owner[1:], self.rank(symbols[:-1], symbols[1:]), NO_RANK)
            ranks = np.append(ranks, NO_RANK)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(owner)))
            active = np.repeat(lowest != NO_RANK, sizes)
            hit = active & (ranks == np.repeat(lowest, sizes))
            at = np.flatnonzero(hit)
            if not len(at):
                break
            at = every_other(at, np.diff(at, prepend=-2) == 1)
            symbols[at] = self.merged[ranks[at]]
            active[at + 1] = False
            counts -= np.bincount(owner[at], minlength=len(counts))
            symbols, owner = symbols[active], owner[active]
        return counts


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row of ``docs``.

    ``vocabulary_file`` is a byte-level BPE tokenizer file (JSON), read once on
    the driver. Its special tokens count as one token each where their text
    occurs. No token is added, and no text is cut or padded.

    A null or empty text has no bytes and no tokens. Repeated rows are counted
    each; other columns are ignored; an empty table gives an empty result.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        table = docs.sparkSession.sparkContext.broadcast(MergeTable(f.read()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, known = table.value, {}
        pieces = regex.compile(PRE_TOKENS).findall
        special = regex.compile("|".join(map(regex.escape, sorted(merges.special, key=len, reverse=True))) or r"(?!)")
        for part in slices(batches):
            texts = [t.decode() for t in utf8(part.column("text"))]
            n_special = np.zeros(len(texts), dtype=np.int64)
            cut = []
            for i, text in enumerate(texts):
                spans = special.split(text)
                n_special[i] = len(spans) - 1
                cut.append(list(chain.from_iterable(map(pieces, spans))))
            new = list(set(chain.from_iterable(cut)).difference(known))
            if len(known) + len(new) > REMEMBERED:
                known, new = {}, list(set(chain.from_iterable(cut)))
            known.update(zip(new, merges.count([w.encode() for w in new]).tolist()))
            counts = [sum(map(known.__getitem__, words)) for words in cut]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("n_bytes"), pa.array(n_special + np.array(counts, dtype=np.int64))],
                ["id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), n_bytes.alias("n_bytes"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
