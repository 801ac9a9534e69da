"""Classifiers on held-out rows; URL verdicts and vector search against plain versions."""

from __future__ import annotations

import random
import zlib
from urllib.parse import urldefrag, urljoin

import numpy as np

from retailbank.llm import quality, toxicity, url_filter, vector_search
from retailbank.llm.components import components


def _labelled(spark, marked):
    draw = random.Random(3)
    rows, labels = [(-1, None), (-2, "")], []
    for i in range(600):
        words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(draw.randint(8, 60))]
        label = int(draw.random() < 0.4)
        rows.append((i, marked(draw, words) if label else " ".join(words)))
        labels.append((i, label, label))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), dict(x[:2] for x in labels)


def _accuracy(rows, wanted):
    held = [(row["score"] >= 0.5) == wanted[row["doc_id"]] for row in rows if row["doc_id"] in wanted and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0]
    assert len(held) > 50 and all(0 <= row["score"] <= 1 for row in rows)
    return sum(held) / len(held)


def test_quality_is_learnt(spark):
    docs, labels, wanted = _labelled(spark, lambda draw, words: " ".join(w.capitalize() + "." for w in words))
    rows = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(rows) == 602 and _accuracy(rows, wanted) > 0.95
    unlabelled = quality.fit_quality(docs, labels.where("quality is null"))
    assert {round(row["score"], 3) for row in quality.score_quality(docs, unlabelled).collect()} == {0.5}


def test_toxicity_is_learnt(spark):
    # made-up insults
    docs, labels, wanted = _labelled(spark, lambda draw, words: " ".join(words[:4] + ["you", draw.choice(["zorkhead", "grumpface"])] + words[4:]))
    rows = toxicity.ToxicityModel(docs, labels).score(docs).collect()
    assert len(rows) == 602 and _accuracy(rows, wanted) > 0.95
    assert {row["score"] for row in toxicity.ToxicityModel(docs, labels.where("toxic is null")).score(docs).collect()} == {0.5}


def test_url_verdicts(spark):
    canonical = '<LINK href="https://bad.example.com/en/1" rel="canonical">'
    pages = [(1, "http://bad.Example.com/en/1?x#y", None), (2, "https://alias.org/a", canonical), (3, "https://www.example.com/en/2", canonical), (4, None, None), (5, "no url", ""), (6, "http://x.net/es/", None), (7, "http://third.org/b", None)]
    redirects = spark.createDataFrame([("http://third.org/b", "http://alias.org/a"), (None, "http://alias.org/a")], "src string, dst string")
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), url_filter.SECTION_RULES, redirects)
    got = {row["page_id"]: tuple(row)[1:] for row in found.collect()}
    assert got[1] == ("bad.example.com", "/en/1", "example.com/en/", "block") and got[6] == ("x.net", "/es/", "net/es/", "block")
    assert got[3][2:] == ("www.example.com/en/", "allow") and got[4] == got[5] == ("", "", None, "allow")
    # the canonical link names the page without its query, which is another address than page 1
    assert got[2] == ("alias.org", "/a", None, "block") and got[7][3] == "block"


def test_relative_links_are_resolved(spark):
    page = "http://a.org/x/y/p.html?q=1"
    targets = ["page2.html", "../a", "./", "..", "../../../top", "/r/./s/../t", "?n=2", "#part", "//b.org/c", "https://c.org/d", "a/b/../c?x=../y"]
    rows = [(url, f'{base}<link rel="canonical" href="{target}">', urljoin(urljoin(url, href), target)) for url in (page, "http://a.org") for base, href in (("", ""), ('<base href="../z/">', "../z/")) for target in targets if target != "#part" or url == page]
    links = url_filter.page_links(spark.createDataFrame([row[:2] for row in rows], "url string, html string")).collect()
    assert sorted(row["dst"] for row in links) == sorted(urldefrag(want)[0].split("://")[1] for *_, want in rows)


def test_pages_are_searched_for_links_once(spark):
    links = url_filter.page_links(spark.createDataFrame([("http://a.org/x", '<link rel="canonical" href="y">')], "url string, html string"))
    assert "html" not in links._jdf.queryExecution().toString() and links.first()["dst"] == "a.org/y"


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(5, i) for i in range(40, 60)] + [(7, 7), (None, 3), (130, 2)]
    got = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {i: 2 for i in [2, *range(100, 131)]} | {i: 5 for i in [5, *range(40, 60)]}


def test_components_joined_through_a_larger_node(spark):
    for links in ([(3, 1), (3, 2)], [(2, 3), (3, 4), (4, 5), (5, 1)]):
        got = [tuple(row) for row in components(spark.createDataFrame(links, "src long, dst long")).collect()]
        assert sorted(got) == [(node, 1) for node in sorted({node for link in links for node in link})]


def test_vector_search_is_exact(spark):
    draw = np.random.default_rng(1)
    vectors = {i: draw.normal(size=6).round(1) for i in range(300)} | {i: np.ones(6) for i in range(300, 320)}
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<float>").repartition(3)
    whole = {i: np.floor(v.astype(np.float32).astype(float) * 256) for i, v in vectors.items()}
    want = set()
    for i in range(0, 320, 50):
        best = sorted((-int(v @ whole[i]), j) for j, v in whole.items() if j != i)[:5]
        want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert {tuple(row) for row in vector_search.nearest(table, table.where("vec_id % 50 = 0")).collect()} == want
    assert vector_search.nearest(table.where("vec_id < 0"), table).isEmpty()


def test_vector_search_with_large_components(spark):
    rows = [(1, [1e7, 3.0]), (2, [256.0, -1.0]), (3, [1e12, 1.0]), (4, [1e12, 1.25]), (5, [1e300, 0.0]), (6, [-2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [max(min(int(np.floor(x * 256)), 2**63), -(2**63)) for x in v] for i, v in rows}
    want = set()
    for i, query in whole.items():
        scores = {j: max(min(sum(a * b for a, b in zip(query, v)), 2**63 - 1), -(2**63)) for j, v in whole.items() if j != i}
        want |= {(i, rank, j, scores[j]) for rank, j in enumerate(sorted(scores, key=lambda j: (-scores[j], j)), 1)}
    assert {tuple(row) for row in vector_search.nearest(table, table).collect()} == want
