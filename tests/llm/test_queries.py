"""The queries over whole tables and the pipeline, every column against a plain version."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import queries, segmentation

from helpers import frame, odd_texts, plain_counts, plain_fingerprint, plain_removal, prose, smallest_reachable, words

SHARED = prose(70, 60)
# Made-up documents: odd ones, insults in every fifth of the rest, and a passage that two share.
TEXTS = odd_texts() + [prose(k, 40 + k % 30) + (" you stupid LOSER! shut up, m0ron" if k % 5 == 0 else "") + ".\n" + prose(k + 900, 9)
                       for k in range(200, 320)] + [f"{prose(71, 30)} {SHARED}", f"{prose(72, 30)} {SHARED} {prose(73, 8)}"]
SOURCES = [("a", "b", None, "é")[i % 4] for i in range(len(TEXTS))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    root = str(tmp_path_factory.mktemp("tables"))
    frame(spark, TEXTS, source=SOURCES).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int("." in (t or "")), int("stupid" in (t or ""))) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return sorted(rows, key=lambda r: r[key])


def held_out(i: int) -> bool:
    return zlib.crc32(str(i).encode()) % 3 == 1


def test_source_mix(spark, tables):
    found = by_id(queries.source_mix(spark, tables))
    sizes = [len(words(t)) for t in TEXTS]
    per_source = collections.Counter()
    for source, n in zip(SOURCES, sizes):
        per_source[source] += n
    assert [(r.size, r.source_size) for r in found] == [(n, per_source[s]) for n, s in zip(sizes, SOURCES)]
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes))
    assert all(t <= 2 * per_source[s] + 1e-6 for s, t in targets.items())


def test_document_quality(spark, tables):
    found = by_id(queries.document_quality(spark, tables))
    wanted = [plain_counts(t) if len(t or "") < 20_000 else None for t in TEXTS]
    for r, plain in zip(found, wanted, strict=True):
        own = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert plain is None or own == plain
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_near_duplicate_documents(spark, tables):
    prints = [plain_fingerprint(t) for t in TEXTS]
    roots = smallest_reachable(range(len(TEXTS)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = by_id(queries.near_duplicate_documents(spark, tables))
    assert [(r.fingerprint, r.component_id) for r in found] == [(f"{p:016x}", roots[i]) for i, p in enumerate(prints)]


def test_toxicity_scores(spark, tables):
    found = by_id(queries.toxicity_scores(spark, tables))
    assert [r.held_out for r in found] == [held_out(i) for i in range(len(TEXTS))]
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in found)
    assert all(r.predicted == int("stupid" in (TEXTS[r.doc_id] or "")) for r in found if r.held_out)


def test_document_tokens(spark, tables):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    counts = [len(plain.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    found = by_id(queries.document_tokens(spark, tables))
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in found] == [
        (len((t or "").encode()), n, n > 512) for t, n in zip(TEXTS, counts)]


def test_documents_without_repeats(spark, tables):
    found = by_id(queries.documents_without_repeats(spark, tables))
    assert [(r.n_words, r.n_removed, r.kept_sha256) for r in found] == [
        (n, gone, hashlib.sha256(b" ".join(kept)).hexdigest()) for n, gone, kept in plain_removal(TEXTS, 13)]


def test_document_shards(spark, tables):
    found = by_id(queries.document_shards(spark, tables))
    assert [(r.size, r.text_crc32, r.law, r.grown_shard) for r in found] == [
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "bytes", None) for t in TEXTS]
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_page_verdicts(spark, tmp_path):
    canonical = '<link rel="canonical" href="http://bad.net/1">'
    pages = [("http://A.net/x?y", None, ("a.net", "/x", "net/", "block")), ("http://b.com/1", canonical, ("b.com", "/1", None, "block")),
             ("http://c.org/fr/", canonical, ("c.org", "/fr/", "org/fr/", "allow")), (None, None, ("", "", None, "allow"))]
    spark.createDataFrame([(i, u, h) for i, (u, h, _) in enumerate(pages)], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    # The allowed page names the same address as the other one, so it vouches for both.
    wanted = [p[2] for p in pages]
    wanted[1] = (*wanted[1][:3], "allow")
    assert [tuple(r)[1:] for r in by_id(queries.page_verdicts(spark, str(tmp_path)), "page_id")] == wanted


def test_near_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(12, 6))
    rows = [(i, (base[i % 12] + rng.normal(size=6) * 0.02).tolist(), i % 3) for i in range(60)] + [(60, None, 0), (61, [math.nan] * 6, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = np.array([r[1] for r in rows[:60]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = lambda a, b: a != b and max(a, b) < 60 and a % 3 == b % 3 and unit[a] @ unit[b] >= 0.98
    roots = smallest_reachable(range(62), linked)
    found = by_id(queries.near_duplicate_vectors(spark, str(tmp_path)), "vec_id")
    assert [tuple(r) for r in found] == [(a, sum(linked(a, b) for b in range(62)), roots[a], roots[a] == a) for a in range(62)]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    (_, toxic), (_, near), (_, repeats), (_, mix), _ = corpus_pipeline.STAGES
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    clean = toxic(spark, docs, tables)
    assert ids(docs) - ids(clean) == {i for i, t in enumerate(TEXTS) if "stupid" in (t or "")}
    single = near(spark, clean, tables)
    prints = {i: plain_fingerprint(TEXTS[i]) for i in ids(clean)}
    roots = smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(ids(single)) == single.count() == len(set(roots.values()))
    assert {roots[i] for i in ids(single)} == set(roots.values())
    cut = repeats(spark, single, tables)
    left = {r.doc_id: r.text for r in cut.collect()}
    assert SHARED in left[len(TEXTS) - 2] and SHARED not in left[len(TEXTS) - 1]
    assert all(df.columns == docs.columns for df in (clean, single, cut, mix(spark, cut, tables)))


def test_pipeline_ends_in_pieces_of_its_documents(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    path = queries.tokenizer_file("piece_bpe_32k.model")
    rows = found.withColumn("text", segmentation.decode_pieces(spark, F.col("pieces"), path)).collect()
    assert len({r.doc_id for r in rows}) > 50 and not any("stupid" in r.text for r in rows)
    assert all(r.text == (TEXTS[r.doc_id] or "") for r in rows if 20 <= r.doc_id < 130)


def test_pipeline_of_an_empty_table(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_sampled_segmentations(spark, tables):
    found = queries.sampled_segmentations(spark, tables)
    path = queries.tokenizer_file("piece_bpe_32k.model")
    rows = found.withColumn("text", segmentation.decode_pieces(spark, F.col("pieces"), path)).collect()
    samples = collections.defaultdict(set)
    for r in rows:
        assert r.text == (TEXTS[r.doc_id] or "")
        samples[r.doc_id].add(tuple(r.pieces))
    assert [len(samples[i]) for i in range(len(TEXTS))] == [2 if t else 1 for t in TEXTS]


def test_nearest_vectors(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, rng.integers(-3, 4, size=4).astype(float).tolist()) for i in range(310)] + [(400, None), (500, [0.0] * 4)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    sound = {i: np.array(v) for i, v in rows if v and any(v)}
    wanted = []
    for query in (i for i in sound if i % 100 == 0):
        near = sorted((float(np.linalg.norm(v - sound[query])), i) for i, v in sound.items() if i != query)[:10]
        wanted += [(query, rank, i, pytest.approx(d)) for rank, (d, i) in enumerate(near, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, str(tmp_path)).collect())) == wanted
