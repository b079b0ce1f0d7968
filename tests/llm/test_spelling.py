"""Near words against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from daybook.llm.components import saved
from daybook.llm.spelling import near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def grouped(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * n:
            form[word] = best
    found = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found[word] = (n, len(near[word]), form.get(word), counts.get(form.get(word)), root)
    return found


def test_variants_match_all_pairs(table, odd_texts):
    # Slips made up for the test.
    rng, texts = random.Random(2), list(odd_texts)
    for word, times in (("separate", 2500), ("aaaaaaaa", 40), ("Éclairée", 30), ("definitely", 300), ("strength", 60)):
        texts.append(" ".join([word] * times))
        for _ in range(60):
            slip, k = list(word), rng.randrange(len(word))
            slip[k : k + 1] = rng.choice([[], [slip[k], "e"], [rng.choice("aeé÷")]])
            texts.append(f"{''.join(slip)} " * rng.choice([1, 2, 3, 30]))
    # A chain: each step is ten times as usual as the one before.
    texts += ["chainedxx " * 2, "chainedxy " * 20, "chainedzy " * 200, "CHAINED,chained;chained"]
    docs = table(texts)
    counts = Counter(w for t in texts if t for w in "".join(
        c.lower() if "A" <= c <= "Z" else c if c.isalpha() and c <= "ÿ" or c in "×÷" else " " for c in t
    ).split())
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()}
    assert found == grouped(counts)
    assert found["chainedxx"][4] == "chainedzy"


def test_filters_in_parts_find_the_same_pairs(spark):
    rng = random.Random(3)
    rows = sorted({("".join(rng.choices("abc", k=rng.randint(1, 6))), 1) for _ in range(400)})
    words = saved(spark.createDataFrame(rows, "word string, n long"), "words")
    wanted = sorted((a, b) for a, _ in rows for b, _ in rows if one_edit(a, b))
    for words_per_filter in (1000, 70):
        pairs = near_words(words, words_per_filter).select("word", "near").collect()
        assert sorted(map(tuple, pairs)) == wanted


def test_no_words(table):
    assert spelling_variants(table([None, "", "short words only"])).count() == 0
    assert spelling_variants(table(["a"]).where("false")).count() == 0
