"""Near-duplicate documents and vectors, repeated passages, and components, against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from marketlake.llm import embedding_dedup, simhash, substring_dedup
from marketlake.llm.components import connected_components

from helpers import frame, odd_texts, plain_fingerprint, plain_removal, prose, smallest_reachable, words


def test_components_of_chains_hubs_and_loops(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(200, 200), (None, 3)]
    edges += [(rng.randrange(300, 380), rng.randrange(300, 380)) for _ in range(50)]
    real = {(a, b) for a, b in edges if a is not None and a != b}
    wanted = smallest_reachable({n for e in real for n in e}, lambda a, b: (a, b) in real or (b, a) in real)
    rng.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == wanted and len(found) == len(wanted)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("crowd", [32, 1])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)  # 1: nearly every value is linked through its neighbours
    long_text = odd_texts()[13]
    texts = odd_texts() + [long_text.replace("amber", "AMBER", k) + " yew" * k for k in range(6)]
    prints = [plain_fingerprint(t) for t in texts]
    wanted = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash.near_duplicates(frame(spark, texts)).collect()
    assert {r.id: r.component_id for r in found} == wanted
    assert [r.fingerprint % 2**64 for r in sorted(found)] == prints
    assert len(set(wanted.values())) < len(texts) - 5


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_fingerprints_stay_connected(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "CROWD", 3)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(12)})
    wanted = smallest_reachable(values, lambda a, b: (a ^ b).bit_count() <= distance)
    prints = spark.createDataFrame([(simhash._signed(v),) for v in values], "fp long")
    edges = {(r[0] % 2**64, r[1] % 2**64) for r in simhash.close_pairs(prints, distance).collect()}
    assert all((a ^ b).bit_count() <= distance for a, b in edges)
    assert smallest_reachable(values, lambda a, b: (a, b) in edges or (b, a) in edges) == wanted


def test_parts_cover_every_pair_within_the_distance():
    both = np.full((64, 64), 25.0) + np.eye(64) * 25
    for distance in range(5):
        parts = simhash.plan_parts(100, both, distance)
        assert sum(t + 1 for _, t in parts) == distance + 1
        assert len({b for bits, _ in parts for b in bits}) == sum(len(bits) for bits, _ in parts)


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, odd_texts())
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and 1 not in ids and len(ids & {5, 6, 7, 8}) == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("window", [5, 13, 20])
def test_repeated_passages_match_plain_search(spark, window):
    texts = odd_texts() + ["la " * 70, odd_texts()[13][500:9000]]
    found = sorted(substring_dedup.remove_repeats(frame(spark, texts), window).collect())
    assert [(r.n_words, r.n_removed, words(r.text)) for r in found] == plain_removal(texts, window)
    assert found[5].text is None and found[8].text == "   \n"


def test_passages_are_cut_from_documents(spark):
    docs = frame(spark, odd_texts())
    left = {r.doc_id: r for r in substring_dedup.without_repeats(docs).collect()}
    assert 1 not in left and {5, 7, 9} <= set(left)
    assert left[4].n_chars == len(left[4].text) < len(odd_texts()[4])
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [4096, 7])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)  # 7: several pivots, cells and blocks
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 8))
    rows = [(i, (centres[i % 9] * (1 + i % 3) + rng.normal(size=8) * 0.12).tolist(), i % 2) for i in range(70)]
    rows += [(70 + i, rows[0][1], 0) for i in range(4)]
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] + [1.0] * 7, [math.inf] * 8, []]
    rows += [(80 + i, v, 0) for i, v in enumerate(odd)] + [(90, rows[0][1], None)]

    def usable(row):
        return row[2] is not None and row[1] and None not in row[1] and np.isfinite(row[1]).all() and any(row[1])

    def linked(a, b):
        x, y = by_id[a], by_id[b]
        if a == b or x[2] != y[2] or not usable(x) or not usable(y):
            return False
        u, v = np.array(x[1]), np.array(y[1])
        return u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98

    by_id = {r[0]: r for r in rows}
    roots = smallest_reachable(by_id, linked)
    wanted = {a: (sum(linked(a, b) for b in by_id), roots[a]) for a in by_id}
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    found = embedding_dedup.link_vectors(vectors).collect()
    assert {r.id: (r.n_links, r.component_id) for r in found} == wanted and len(found) == len(rows)
    assert max(n for n, _ in wanted.values()) > 4
    assert embedding_dedup.link_vectors(vectors.limit(0)).count() == 0


def test_rows_sharing_an_id_keep_their_own_texts(spark):
    first, second, passage = prose(1, 40), prose(2, 40), prose(3, 20)
    rows = [(1, passage), (2, f"{passage} {first}"), (2, f"{passage} {second}")]
    left = substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.strip() for r in left) == sorted([passage, first, second])
