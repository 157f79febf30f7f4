"""URL rules, line labelling and toxicity."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import line_labelling, toxicity, url_filter

from helpers import frame, odd_texts, plain_counts, prose

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judge(spark, pages, links=()):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(pages)], "page_id long, url string, rule string")
    edges = spark.createDataFrame(list(links), "url string, target string")
    return [r[1:] for r in sorted(url_filter.judge_pages(table, rules, edges).collect())]


def test_longest_rule_wins(spark):
    found = judge(spark, [
        "http://A.Example.NET/en/1?x#y", "https://example.net/de/", "http://notexample.com/de/1", "ftp://example.com/de/1#a",
        "http://x.net", "http://x.org?/fr/", "http://b.org/fr/", None, "no scheme", "", "http://" + "a." * 500 + "net/"])
    assert [(r[2], r[3]) for r in found] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("example.com/de/", "block"),
        (None, "allow"), (None, "allow"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
        ("net/", "block")]
    assert found[0][:2] == ("a.example.net", "/en/1") and found[7][:2] == ("", "")


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    pages = ["http://a.com/1", "http://b.com/1", "http://c.com/1", "http://d.com/1", "http://c.com/2"]
    links = [("https://a.com/1#top", "http://b.com/1"), ("http://b.com/1", "http://bad.net/"),
             ("http://c.com/1", "http://bad.net/2"), ("http://c.com/1", "http://good.org/fr/"), (None, "http://bad.net/")]
    assert [r[3] for r in judge(spark, pages, links)] == ["block", "block", "allow", "allow", "allow"]


def test_links_in_pages(spark):
    html = ['<link href="/x?a=1&amp;b=2" rel="canonical">', "<LINK rel=canonical href=https://o.org/>",
            '<meta http-equiv="refresh" content="0; url=next.html">', "<p>", None]
    pages = spark.createDataFrame([("http://s.com/dir/page", h) for h in html], "url string, html string")
    assert {r.target for r in url_filter.page_links(pages).collect()} == {
        "http://s.com/x?a=1&b=2", "https://o.org/", "http://s.com/dir/next.html"}


def test_best_labels_match_all_labellings():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 7, 1])
    scores = rng.normal(size=12)
    model = line_labelling.LineModel(np.ones(1), rng.normal(size=(2, 2)))
    found, start = model.decode(scores, lengths), 0
    for n in lengths:
        own = scores[start:start + n]
        total = lambda y: sum(s for s, k in zip(own, y) if k) + sum(model.moves[a, b] for a, b in zip(y, y[1:]))
        assert total(found[start:start + n]) == pytest.approx(max(map(total, itertools.product((0, 1), repeat=n))))
        start += n


def test_junk_lines_are_dropped_and_counts_are_exact(spark):
    # Made-up junk: words between signs, as broken pages have them.
    junk = lambda k: "\n".join(" ".join(f"{w}{'#*%|'[k % 4] * 3}" for w in prose(k * 9 + j, 8).split()) for j in range(5))
    good = lambda k: "\n".join(prose(k * 9 + j + 1000, 12).capitalize() + "." for j in range(5))
    train = [junk(k) if k % 2 else good(k) for k in range(120)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)] + [(500, 1), (3, None)], "doc_id long, quality int")
    model = line_labelling.train(frame(spark, train), labels)
    texts = [junk(k) if k % 2 else good(k) for k in range(200, 240)]
    found = sorted(line_labelling.judge_lines(frame(spark, texts), model).collect())
    assert [r.kept for r in found] == [k % 2 == 0 for k in range(200, 240)]
    mixed = [junk(2) + "\n" + good(300), good(301) + "\n" + junk(3) + "\n" + good(302)]
    for r in line_labelling.judge_lines(frame(spark, mixed), model).collect():
        clean = sum(len(x.split()) for x in mixed[r.id].split("\n") if x.endswith("."))
        assert 0 < r.content_words < r.n_words and abs(r.content_words - clean) <= 0.2 * r.n_words
    odd = [t for t in odd_texts() if len(t or "") < 10_000] + ["a\na\n \n \na | b"]
    found = sorted(line_labelling.judge_lines(frame(spark, odd), model).collect())
    assert [tuple(r)[1:6] for r in found] == list(map(plain_counts, odd))
    empty = frame(spark, odd).limit(0)
    assert line_labelling.judge_lines(empty, line_labelling.train(empty, labels)).count() == 0


def test_toxic_texts_are_found_on_held_out_documents(spark):
    # Made-up insults among made-up prose; "grobian" is not in the built-in list and has to be learned.
    def text(k):
        own = prose(k, 50 + k % 37).split()  # length must tell nothing
        if k % 3 == 0:
            own[20:20] = ["you", ["stupid", "m0ron", "grobianisch"][k % 9 // 3]]
            own[45:45] = ["grobian"] if k % 9 == 6 else ["LOSER!"]
        return " ".join(own)

    docs = frame(spark, [text(k) for k in range(400)] + odd_texts()[:9])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    found = sorted(toxicity.score_documents(docs, labels).collect())
    assert [r.predicted for r in found[300:400]] == [int(k % 3 == 0) for k in range(300, 400)]
    assert len(found) == 409 and all(0 <= r.score <= 1 for r in found) and not any(r.predicted for r in found[400:])
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.filter(F.col("doc_id") < 400).count() == 266


def test_toxicity_without_usable_labels(spark):
    docs = frame(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_documents(docs, none).collect()} == {0.0}
    assert toxicity.score_documents(docs.limit(0), none).count() == 0
