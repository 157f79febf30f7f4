"""Token counts, sampled segmentations, source mixing and sharding."""

from __future__ import annotations

import collections
import gc
import math
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import balanced_mix, segmentation, sharding, token_counts

from helpers import frame, odd_texts, prose, words

SPECIAL_CASES = ["a" * n for n in range(1, 20)] + ["x<|endoftext|>y <|endoftext|>", "I'LL don't　\x85 \x1c", "🎉👩‍👩 中 ²½", "\n\n \n"]


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_token_counts_match_the_tokenizer_library(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    path = vocabulary("byte_bpe_50k.json")
    texts = odd_texts() + SPECIAL_CASES
    plain = Tokenizer.from_file(path)
    wanted = [(len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    found = sorted(token_counts.count_tokens(frame(spark, texts), path).collect())
    assert [(r.n_bytes, r.n_tokens) for r in found] == wanted


def test_long_unbroken_words_match_the_tokenizer_library():
    from tokenizers import Tokenizer

    path, rng = vocabulary("byte_bpe_50k.json"), random.Random(4)
    with open(path, encoding="utf-8") as f:
        merges = token_counts.MergeTable(f.read())
    long = ["".join(rng.choice(letters) for _ in range(n)) for letters, n in
            [("abcdefghijklmnopqrstuvwxyz", 100_000), ("ab", 3000), ("a", 5001), ("é中a", 2000), ("aein", 1024), ("aein", 1023)]]
    mixed = [w for word in long for w in (word, "the", "x")]
    plain = Tokenizer.from_file(path)
    wanted = [len(plain.encode(w, add_special_tokens=False).ids) for w in mixed]
    assert merges.count([w.encode() for w in mixed]).tolist() == wanted
    assert merges.count([]).tolist() == []


def test_segmentations_decode_to_their_text(spark):
    path = vocabulary("piece_bpe_32k.model")
    texts = odd_texts() + SPECIAL_CASES
    found = segmentation.encode_samples(frame(spark, texts), path, k=3)
    found = found.withColumn("text", segmentation.decode_pieces(spark, F.col("pieces"), path)).collect()
    assert all(r.text == (texts[r.id] or "") for r in found)
    per_text = collections.defaultdict(list)
    for r in found:
        per_text[r.id].append(tuple(r.pieces))
    assert len(per_text) == len(texts) and all(len(p) == len(set(p)) for p in per_text.values())
    assert len(per_text[0]) == 3 and per_text[7] == [()]
    again = segmentation.encode_samples(frame(spark, texts).repartition(5), path, k=3).collect()
    assert {(r.id, r.sample, tuple(r.pieces)) for r in again} == {(r.id, r.sample, tuple(r.pieces)) for r in found}


def test_segmentations_keep_no_memory_between_slices():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        pieces = segmentation.Pieces(f.read())
    texts = [" ".join(f"word{n}" for n in range(20_000))]
    gc.collect()
    gc.disable()  # memory has to be free at once, not when Python next looks for cycles
    tracemalloc.start()
    try:
        segmentation.sample_texts(texts, [1], pieces, 2)
        left, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert left < 100_000 < most


def test_segmentations_are_drawn_without_replacement_by_their_probability():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        pieces = segmentation.Pieces(f.read())
    pieces.logp = pieces.logp * 0.3  # flatter, so that several segmentations are likely
    draws = 6000
    seeds = [random.Random(i).getrandbits(64) for i in range(draws)]
    lattice, searches = segmentation.sample_texts(["then x"] * draws, seeds, pieces, 2)
    chance = {tuple(p): math.exp(lattice.log_share[p].sum()) for s in searches for p in s.found}
    pairs = collections.Counter((tuple(s.found[0]), tuple(s.found[1])) for s in searches)
    assert sum(chance.values()) <= 1 + 1e-9 and len(pairs) > 10
    for (a, b), n in pairs.most_common(10):
        assert n / draws == pytest.approx(chance[a] * chance[b] / (1 - chance[a]), abs=0.03)


def test_mix_meets_the_targets(spark, monkeypatch):
    monkeypatch.setattr(balanced_mix, "BLOCK", 40)  # several blocks and passes
    rng = random.Random(2)
    sources = [rng.choice(["a", "a", "a", "b", "c", "é", None]) for _ in range(900)]
    docs = frame(spark, [prose(i, rng.randrange(0, 120)) for i in range(900)], source=sources)
    found = balanced_mix.mix_to_targets(docs).collect()
    assert len(found) == 900 and {r.copies for r in found} <= {0, 1, 2}
    taken, target, size = collections.Counter(), {}, {}
    for r in found:
        taken[r.source] += r.size * r.copies
        target[r.source], size[r.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    weight = dict(zip(["a", "b", "c", "é", None], (3, 1, 2, 3, 1)))
    level = max(target[s] / weight[s] for s in target)
    for s in target:
        assert taken[s] == pytest.approx(target[s], rel=0.01)
        assert target[s] == pytest.approx(min(2 * size[s], level * weight[s]))
    assert sorted(found, key=str) == sorted(balanced_mix.mix_to_targets(docs.repartition(7)).collect(), key=str)


def test_settling_keeps_tokens_and_documents():
    sizes = [random.Random(i).randrange(1, 900) for i in range(3000)]
    prob = [0.3] * 3000
    balanced_mix.settle(sizes, prob, random.Random(1), land=False)
    assert sum(0 < p < 1 for p in prob) <= 2
    assert sum(prob) == pytest.approx(900, abs=1e-3)
    assert np.dot(prob, sizes) == pytest.approx(0.3 * sum(sizes), abs=1)


def test_mixed_documents_repeat_rows(spark):
    docs = frame(spark, odd_texts(), source=["a", "b", None] * 5)
    copies = {r.id: r.copies for r in balanced_mix.mix_to_targets(docs).collect()}
    mixed = balanced_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert collections.Counter(r.doc_id for r in mixed.collect()) == collections.Counter(copies)
    assert balanced_mix.mix_to_targets(docs.limit(0)).count() == 0


def test_shards_balance_all_three_resources(spark):
    copies = ["same text"] * 700  # a third of all rows
    texts = [prose(i, 5 + i % 90) for i in range(1400)] + copies + [None, ""]
    found = sharding.assign_shards(frame(spark, texts), 4).collect()
    assert len(found) == len(texts)
    by_shard = collections.defaultdict(list)
    for r in found:
        by_shard[r.shard].append(r)
        assert (r.size, r.text_crc32, r.tokens) == (
            len((texts[r.id] or "").encode()) + 1, zlib.crc32((texts[r.id] or "").encode()), len(words(texts[r.id])))
    assert sorted(by_shard) == [0, 1, 2, 3]
    for rows in by_shard.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    for total in (lambda r: r.size, lambda r: r.tokens, lambda r: 1):
        sums = [sum(map(total, rows)) for rows in by_shard.values()]
        assert max(sums) < 1.05 * min(sums)
    assert sharding.assign_shards(frame(spark, ["x"]).limit(0), 4).count() == 0


def test_equal_texts_share_a_shard_while_they_fit(spark):
    texts = [prose(i % 200, 30) for i in range(600)]
    found = sharding.assign_shards(frame(spark, texts), 8).collect()
    assert len({(texts[r.id], r.shard) for r in found}) == 200
    # Words of three letters: every text has as many bytes and words as any other.
    even = lambda k: " ".join(f"{(k * 31 + j * 7) % 1000:03}" for j in range(30))
    for copies, whole in ((240, True), (260, False)):  # a quarter of 1,000 rows fills one of four shards
        texts = [even(0)] * copies + [even(i) for i in range(1, 1001 - copies)]
        found = sharding.assign_shards(frame(spark, texts), 4).collect()
        assert (len({r.shard for r in found if r.id < copies}) == 1) == whole
        assert max(collections.Counter(r.shard for r in found).values()) < 270
