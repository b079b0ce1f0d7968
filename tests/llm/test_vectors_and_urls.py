"""Exact vector search against all products, and URL verdicts."""

from __future__ import annotations

import numpy as np

from daybook.llm.top_k import nearest_vectors, whole_vectors
from daybook.llm.url_filter import url_verdicts


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 0.2, (700, 8)), 2)
    vectors[5:60] = vectors[4]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [1.0, 2.0]), (None, [0.0] * 8)]
    table = whole_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").repartition(3))
    found = nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id = 903")).collect()
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 700, 50):
        best = sorted((-int(whole[q] @ whole[k]), k) for k in range(700) if k != q)[:5]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == expected


def test_rules_come_before_trees(spark):
    rules = {"good.org/": "allow", "good.org/ads/": "block", "bad.com/": "block"}
    urls = [f"http://www.good.org/page{k}" for k in range(60)] + [f"http://x.bad.com/{k}{k}{k}?a=1&b=2&c={k}" for k in range(60)]
    urls += ["https://GOOD.org/ads/1", "http://else.net/7777?a=1&b=2&c=3", None, "", "no scheme", "http://notgood.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_verdicts(pages, rules).collect()}
    assert (found[0].rule, found[0].verdict, found[60].verdict) == ("good.org/", "allow", "block")
    assert (found[120].host, found[120].path, found[120].rule) == ("good.org", "/ads/1", "good.org/ads/")
    assert found[121].rule is None and found[121].verdict == "block"
    assert all((found[k].host, found[k].path, found[k].rule) == ("", "", None) for k in (122, 123, 124))
    assert found[125].rule is None and len(found) == len(urls)
    assert {r.verdict for r in url_verdicts(pages, {}).collect()} == {"allow"}
