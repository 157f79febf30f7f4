"""Small made-up documents with the odd rows that every operator has to take, and plain versions of operators."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, id string"
WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "inlet", "junco", "knoll", "larch",
         "maple", "notch", "ocean", "prado", "quill", "ridge", "slate", "tundra", "ürsine", "vale", "wharf", "yew"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, repeats, near copies, a shared passage and one very long text."""
    passage = prose(99, 30)
    base = prose(1, 80)
    return [base, base, base + " yew", prose(2, 40) + "\n" + passage, passage + "\n" + prose(3, 25), None, None, "", "   \n",
            "one", prose(4, 12), prose(5, 13), "la " * 60, prose(6, 20_000), prose(7, 200) + " " + passage]


def frame(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    """Documents with ids from 0 and columns whose names clash with those operators use inside."""
    rows = [(i, t, None, columns.get("source", [None] * len(texts))[i], len(t) if t is not None else None, "x", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def plain_counts(text):
    own = words(text)
    runs = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.split()]
    return (len(own), sum(len(w.decode()) for w in own), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(again))


def smallest_reachable(nodes, linked):
    """Smallest node that each node reaches, by plain search."""
    out = {}
    for start in sorted(nodes):
        if start in out:
            continue
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += [other for other in nodes if other not in out and linked(node, other)]
    return out


def plain_fingerprint(text, shingle=3):
    own = (text or "").encode().lower().split()
    runs = [own[i:i + shingle] for i in range(len(own) - shingle + 1)] or ([own] if own else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_removal(texts, window):
    first = {}
    for i, text in enumerate(texts):
        own = words(text)
        for p in range(len(own) - window + 1):
            first.setdefault(tuple(own[p:p + window]), i)
    out = []
    for i, text in enumerate(texts):
        own = words(text)
        gone = [False] * len(own)
        for p in range(len(own) - window + 1):
            if first[tuple(own[p:p + window])] < i:
                gone[p:p + window] = [True] * window
        out.append((len(own), sum(gone), [w for w, g in zip(own, gone) if not g]))
    return out
