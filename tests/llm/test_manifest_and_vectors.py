"""Merkle manifests, vector codes and neighbour search, each against a plain version."""

from __future__ import annotations

import hashlib
import math
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import merkle, neighbour_forest, queries, vector_codes

from helpers import frame, odd_texts


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, int, list[str]]]]]:
    """Root of a tree, and for each leaf its place and run on every level."""
    paths, nodes, above = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            run = nodes[at // 8 * 8:at // 8 * 8 + 8]
            paths[leaf].append((at % 8, run))
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        above = [at // 8 for at in above]
    return nodes[0], paths


def climb(digest: str, path) -> str:
    for at, run in path:
        digest = sha("".join([*run[:at], digest, *run[at + 1:]]))
    return digest


def plain_manifest(rows: list[tuple]) -> dict:
    """``{id: (leaf, subroot, root, siblings, folded root)}`` for rows of (id, part, leaf, received)."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    parts = [list(group) for _, group in groupby(rows, key=lambda r: r[1])]
    trees = [plain_tree([leaf for _, _, leaf, _ in part]) for part in parts]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    out = {}
    for part, (subroot, paths), top in zip(parts, trees, tops):
        for (key, _, leaf, received), path in zip(part, paths):
            siblings = "".join("".join(run[:at] + run[at + 1:]) for at, run in [*path, *top])
            out[key] = (leaf, subroot, root, siblings, climb(received, [*path, *top]))
    return out


@pytest.mark.parametrize("height", [1, 4])
def test_proofs_equal_those_of_one_plain_tree(spark, height):
    sizes = {None: 1, "": 9, "de": 64, "en": 600, "z": 2} | {f"l{i:02}": 1 for i in range(12)}
    rows, n = [], 0
    for part, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7919 % 1009, part, sha(f"a{n}"), sha(f"a{n}" if n % 3 else f"b{n}")))
            n += 1
    found = merkle.prove_rows(spark.createDataFrame(rows, "id long, part string, leaf string, received string").repartition(5), height)
    got = {r["id"]: (r["leaf"], r["subroot"], r["root"], "".join(r["proof"]), r["folded_root"]) for r in found.collect()}
    assert got == plain_manifest(rows)
    assert {key for key, row in got.items() if row[2] != row[4]} == {r[0] for r in rows if r[2] != r[3]}


def test_manifest_of_odd_documents(spark, tmp_path):
    texts = [*odd_texts(), "Upper Case", "UPPER", None]
    docs = frame(spark, texts, source=["web", None, "a:b"] * 6).withColumn("lang", F.when(F.col("doc_id") % 4 > 0, "en"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.manifest_proofs(spark, str(tmp_path)).collect()}

    def leaf(row, text):
        fields = [str(row["doc_id"]), row["source"], row["lang"], None if row["n_chars"] is None else str(row["n_chars"]), text]
        return sha("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))

    import zlib

    rows, changed = [], set()
    for row in docs.collect():
        text, key = row["text"], row["doc_id"]
        low = text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        late = low if zlib.crc32(str(key).encode()) % 3 == 0 else text
        changed |= {key} if late != text else set()
        rows.append((key, row["lang"], leaf(row, text), leaf(row, late)))
    wanted = plain_manifest(rows)
    assert len(got) == len(texts) and changed
    for key, (own, subroot, root, siblings, folded) in wanted.items():
        assert got[key][1:] == (own, subroot, root, sha(siblings), folded, key not in changed), key


def test_manifest_of_repeated_null_and_no_rows(spark):
    schema = "id long, part string, leaf string, received string"
    assert merkle.prove_rows(spark.createDataFrame([], schema)).count() == 0
    alone = merkle.prove_rows(spark.createDataFrame([(None, None, "aa", "aa")], schema)).first()
    assert alone[:4] == (None, "aa", "aa", "aa") and alone["proof"] == [] and alone["folded_root"] == "aa"
    twins = merkle.prove_rows(spark.createDataFrame([(1, "x", "aa", "aa")] * 3 + [(None, "x", "bb", "bb")], schema)).collect()
    assert {r["folded_root"] for r in twins} == {sha("bbaaaaaa")} and len(twins) == 4


def made_up_vectors(n: int, length: int = 10, seed: int = 3) -> list[tuple]:
    """Vectors around a few centres, with copies, near copies and every odd kind of row."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, length))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.3, size=length)).astype(np.float32).tolist(), i % 3) for i in range(n)]
    rows += [(n + i, rows[0][1], None) for i in range(n // 3)]
    odd = [None, [], [None] * length, [math.nan] * length, [math.inf] + [1.0] * (length - 1), [0.0] * length, [1.0, 2.0]]
    return rows + [(2 * n + i, vector, 7) for i, vector in enumerate(odd)]


SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int):
    """Lloyd's rounds with Python integers; rows are (id, vector)."""
    width = -(-len(rows[0][1]) // parts)
    whole = {key: [math.floor(scale * x) for x in vector] + [0] * (width * parts - len(vector)) for key, vector in rows}
    part = lambda vector, p: vector[p * width:(p + 1) * width]
    books = [[part(whole[key], p) for key in sorted(whole)[:entries]] for p in range(parts)]
    nearest = lambda values, book: min((sum((a - b) ** 2 for a, b in zip(values, entry)), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for vector in whole.values():
                members[nearest(part(vector, p), book)[1]].append(part(vector, p))
            books[p] = [[sum(column) // len(m) for column in zip(*m)] if m else entry for m, entry in zip(members, book)]
    found = {key: [nearest(part(vector, p), books[p]) for p in range(parts)] for key, vector in whole.items()}
    return books, {key: (bytes(i for _, i in f), sum(far for far, _ in f)) for key, f in found.items()}


@pytest.mark.parametrize("length, parts", [(10, 5), (10, 4)])
def test_codes_equal_plain_rounds(spark, monkeypatch, length, parts):
    monkeypatch.setattr(vector_codes, "OWNER_PARTS", 50)  # several owners for each entry
    rows = made_up_vectors(150, length)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    sound = [(key, v) for key, v, _ in rows if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    books = vector_codes.train_codebooks(vectors, parts, entries=7, rounds=4, scale=512)
    wanted_books, wanted = plain_codes(sound, parts, 7, 4, 512)
    assert books.tolist() == wanted_books
    coded = vector_codes.encode_vectors(vectors, books, scale=512, keep=["label"])
    assert {r["id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == wanted
    assert coded.columns == ["id", "code", "error", "label"]


def test_codes_by_label(spark, tmp_path):
    rows = made_up_vectors(60, 16)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    sound = {key: (v, label) for key, v, label in rows if v and len(v) == 16 and all(x is not None and math.isfinite(x) for x in v)}
    books, codes = plain_codes([(key, v) for key, (v, _) in sound.items()], 8, 16, 6, 4096)
    by_label = {}
    for key, (_, error) in codes.items():
        by_label[sound[key][1]] = by_label.get(sound[key][1], 0) + error
    digest = sha(",".join(str(x) for book in books for entry in book for x in entry))
    got = queries.compressed_vectors(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {(key, code.hex(), error, by_label[sound[key][1]], digest)
                                       for key, (code, error) in codes.items()}


def test_codes_of_few_huge_and_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1)], SCHEMA)
    assert vector_codes.encode_vectors(none, vector_codes.train_codebooks(none)).count() == 0
    few = spark.createDataFrame([(1, [1e30] * 8, 1), (2, [-1e30] * 8, 1), (2, [-1e30] * 8, 1)], SCHEMA)
    books = vector_codes.train_codebooks(few)
    assert books.shape == (8, 3, 1) and abs(books).max() == vector_codes.LARGEST
    assert [r["error"] for r in vector_codes.encode_vectors(few, books).collect()] == [0, 0, 0]


def plain_neighbours(rows: list[tuple], query: int, k: int) -> list[tuple[int, float]]:
    vectors = {key: np.array(v, dtype=np.float64) for key, v in rows}
    far = [(float(np.sqrt(((v - vectors[query]) ** 2).sum())), key) for key, v in vectors.items() if key != query]
    return [(key, distance) for distance, key in sorted(far)[:k]]


def neighbours_and_recall(found, rows, asked, k):
    got = {}
    for r in found.collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["id"], r["score"])
    hits = total = 0
    vectors = {key: np.array(v, dtype=np.float64) for key, v in rows}
    for query in asked:
        wanted, mine = plain_neighbours(rows, query, k), [got[query][rank] for rank in range(1, len(got[query]) + 1)]
        assert len(mine) == len(wanted) and query not in dict(mine)
        assert mine == sorted(mine, key=lambda pair: (pair[1], pair[0]))
        for key, score in mine:
            assert math.isclose(score, np.sqrt(((vectors[key] - vectors[query]) ** 2).sum()), rel_tol=1e-12, abs_tol=1e-12)
        hits, total = hits + len(dict(mine).keys() & dict(wanted).keys()), total + len(wanted)
    assert got.keys() == set(asked)
    return hits / total


def test_small_tables_are_searched_whole(spark):
    rows = made_up_vectors(200)
    sound = [(key, v) for key, v, _ in rows if v and len(v) == 10 and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    vectors = spark.createDataFrame(rows + rows[:5] + [(None, rows[0][1], 1)], SCHEMA).repartition(3)
    found = neighbour_forest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=4)
    asked = [key for key, _ in sound if key % 20 == 0]
    assert neighbours_and_recall(found, sound, asked, 4) == 1
    assert neighbour_forest.nearest_neighbours(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    pair = spark.createDataFrame(rows[:2], SCHEMA)
    assert neighbour_forest.nearest_neighbours(pair, F.col("vec_id") == 0, k=10).count() == 1


def test_forest_opens_few_leaves_of_clustered_vectors_and_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbour_forest, "LEAF_ROWS", 40)
    monkeypatch.setattr(neighbour_forest, "BLOCK", 64)
    needed, learn = [], neighbour_forest._leaves_needed
    monkeypatch.setattr(neighbour_forest, "_leaves_needed", lambda *a: needed.append(learn(*a)) or needed[-1])
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + rng.normal(scale=0.05, size=24)).tolist()) for i in range(4000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbour_forest.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=10, tried=40)
    assert neighbours_and_recall(found, rows, range(0, 4000, 50), 10) >= 0.9
    assert needed[0] < 4 * 64 / 4


def test_a_walk_opens_every_leaf_once_and_its_own_first():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(500, 6))
    forest = neighbour_forest.plant(rows, trees=3, depth=4)
    for row, own in zip(rows[:20], neighbour_forest.leaves_of(forest, rows[:20])):
        opened = list(neighbour_forest.walk(forest, row))
        assert sorted(opened) == list(range(3 * 16)) and set(opened[:3]) == set(own.tolist())
