"""Withdrawn files, products bought together and price outliers on rows worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from daybook.operators.baskets import frequent_pairs

DAY, NEXT = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


@pytest.mark.parametrize("min_share, large", [(0.05, 1024), (0.2, 64), (0.001, 1024)])
def test_pairs_match_counting_all(spark, min_share, large):
    rng, baskets = random.Random(6), {}
    for k in range(150):
        baskets[f"o{k}"] = set(rng.choices("ABCDEFGHIJ", weights=range(1, 11), k=rng.randint(1, 4)))
    for k in range(20):
        baskets[f"large{k}"] = {f"p{j}" for j in range(30)} | set("ABCDEFGHIJ"[: k % 10])
    rows = [(order, product) for order, held in baskets.items() for product in sorted(held)]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    number = len(baskets) + 3
    each, both = Counter(p for _, p in rows), Counter()
    for held in baskets.values():
        both.update(itertools.combinations(sorted(held), 2))
    wanted = {
        pair: (n, each[pair[0]], each[pair[1]], pytest.approx(n * number / (each[pair[0]] * each[pair[1]])))
        for pair, n in both.items() if n >= 2 and n >= min_share * number
    }
    found = frequent_pairs(df, number, min_share, large).collect()
    assert {(r.product_a, r.product_b): (r.orders, r.orders_a, r.orders_b, r.lift) for r in found} == wanted
    assert frequent_pairs(df.where("false"), 0, min_share).count() == 0
