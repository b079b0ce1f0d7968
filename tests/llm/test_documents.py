"""Operators on documents against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm import language_id, likelihood, ngram_join, toxicity
from daybook.llm.components import connected_components
from daybook.llm.decontamination import benchmark_passages, nearest
from daybook.llm.id_filter import id_filter, passing
from daybook.llm.likelihood import pseudo_likelihood, train
from daybook.llm.line_dedup import without_boilerplate
from daybook.llm.ngram_join import often_listed, similar_documents
from daybook.llm.packing import ids_crc32, packed
from daybook.llm.sharding import interleaved_shards
from daybook.llm.word_hashes import word_hashes
from llm.conftest import sentence


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def linked_groups(texts):
    """Component of every text by comparing all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_similarity_join_matches_all_pairs(table, odd_texts):
    rng, texts = random.Random(4), list(odd_texts)
    for size in (5, 7, 8, 10, 14, 60, 120):
        base = sentence(size, size).split()
        for _ in range(12):
            changed = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                changed[rng.choice([0, -1, rng.randrange(size)])] = rng.choice(["new", "other", "Third"])
            texts.append(" ".join(changed[: rng.choice([size, size, size - 1])]))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table(texts)).collect()}
    assert [found[k] for k in range(len(texts))] == linked_groups(texts)


def test_join_looks_again_only_at_texts_in_enough_lists(spark):
    lists = [(1, 1, 40), (2, 1, 40), *[(s, d, 40) for s in range(3, 7) for d in (2, 3)], *[(s, 4, 3) for s in (7, 8, 9)], (7, 5, 3)]
    left = often_listed(spark.createDataFrame(lists, "shingle long, doc long, n long"), 75)
    assert {r.doc for r in left.select("doc").distinct().collect()} == {2, 3, 4}


def test_few_pairs_of_near_copies_meet(table, monkeypatch):
    # Most copies are not similar enough to link with any other. The changed words are made up for the test.
    rng, base, texts = random.Random(8), sentence(3, 150).split(), []
    for k in range(120):
        changed = list(base)
        for place in rng.sample(range(5, 145), rng.choice([1, 4, 5, 5, 5])):
            changed[place] = f"changed{k}x{place}"
        texts.append(" ".join(changed))
    met = []

    def counted(members, percent, shared):
        met.append([members.where(ngram_join.early_enough(percent, n)).count() for n in (shared, ngram_join.SHARED)])
        return meeting(members, percent, shared)

    meeting = ngram_join.meeting
    monkeypatch.setattr(ngram_join, "meeting", counted)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table(texts)).collect()}
    assert [found[k] for k in range(len(texts))] == linked_groups(texts)
    assert len(met) == ngram_join.PIVOT_ROUNDS + 1 and 2 * met[-1][0] < met[-1][1], met


def test_id_filter_passes_all_its_ids_and_few_others(spark):
    found = id_filter(spark.range(0, 30_000, 3, 4))
    passed = np.array(passing(found, pa.array([*range(30_000), None])).to_pylist())
    assert passed[:-1:3].all() and not passed[-1] and passed.sum() < 10_200
    assert not any(passing(id_filter(spark.range(0)), pa.array([0, 1])).to_pylist())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, 99: 99, 100: 99}


def test_packing_round_trip(table, odd_texts):
    marked = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>c  ", "a  <|endoftext|>  b|", "<|endof", "text|> d"]
    texts = [*odd_texts, *marked, *[sentence(k, 300) for k in range(30)]]
    docs = table(texts).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3)).cache()
    pieces = packed(docs, ranks_path(), window=512, quantum=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: b"" for k in range(len(texts))}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start * 2 == len(ids[piece.doc_id])
        ids[piece.doc_id] += piece.ids
    for k, text in enumerate(texts):
        assert np.frombuffer(ids[k], "<u2").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled.get(piece.sequence_id, 0) == piece.offset
        filled[piece.sequence_id] = piece.offset + piece.length
    assert sorted(filled) == list(range(len(filled))) and sum(n != 512 for n in filled.values()) <= 1


def test_packed_windows_follow_the_mixture(table):
    docs = table([sentence(k, 400) for k in range(60)]).withColumn("source", F.when(F.col("doc_id") < 30, "a").otherwise("b"))
    pieces = packed(docs, ranks_path(), window=512, quantum=64, mixture={"a": 3.0, "b": 1.0})
    early = pieces.where("sequence_id < 20").groupBy("source").agg(F.sum("length").alias("n"))
    tokens = {r.source: r.n for r in early.collect()}
    assert tokens["a"] / (tokens["a"] + tokens["b"]) == pytest.approx(0.75, abs=0.02)


def test_piece_digest(table):
    row = ids_crc32(packed(table(["a b"]), ranks_path())).head()
    ids = Tokenizer.from_file(ranks_path().replace(".tiktoken", ".json")).encode("a b").ids
    assert row.ids_crc32 == zlib.crc32(np.array([*ids, 1], "<u4").tobytes())


def test_shards_have_equal_counts_and_mixtures(table, odd_texts):
    docs = table([*odd_texts, *["text"] * 391]).withColumn("source", F.when(F.col("doc_id") % 4 > 0, F.col("doc_id") % 4))
    rows = interleaved_shards(docs).toPandas()
    assert sorted(rows.doc_id) == list(range(400))
    assert (rows.groupby("shard").slot.apply(sorted).apply(lambda x: x == list(range(50)))).all()
    assert rows.groupby(["shard", rows.source.fillna("-")]).size().between(11, 14).all()


def test_boilerplate_goes_by_site(table, odd_texts):
    pages = [f"Shared line\n{sentence(k, 5)}\n\nrare" if k < 2 else f"Shared line \n{sentence(k, 5)}" for k in range(10)]
    result = {r.doc_id: r for r in without_boilerplate(table([*pages, *odd_texts]), ratio=0.4).collect()}
    assert [result[k].text for k in range(10)] == [p.split("\n", 1)[1] for p in pages]
    assert [result[10 + k].text for k in range(len(odd_texts))] == odd_texts


@pytest.mark.parametrize(("pages", "planted"), [(2, 2), (40, 4), (3000, 30)])
def test_repeated_passages_go_and_clean_pages_stay(table, pages, planted):
    passage = "\n" + sentence(7, 60)
    texts = [f"{sentence(100 + k, 80)}\n{sentence(9000 + k, 90)}" for k in range(pages)]
    docs = table([text + passage * (k < planted) for k, text in enumerate(texts)])
    result = {r.doc_id: r.text for r in without_boilerplate(docs).collect()}
    assert [result[k] for k in range(pages)] == texts


def test_copies_do_not_make_a_document_boilerplate(table):
    lines = [sentence(k, 12) for k in range(12)]
    copies = ["\n".join(lines)] * 60
    for k in range(60):
        edited = list(lines)
        edited[k % 12] = edited[k % 12].replace(" ", f" word{k} ", 1)
        copies.append("\n".join(edited))
    texts = [*copies, *[f"{sentence(100 + k, 60)}\nShared line" for k in range(80)]]
    result = {r.doc_id: r.text for r in without_boilerplate(table(texts)).collect()}
    assert [result[k] for k in range(200)] == [text.removesuffix("\nShared line") for text in texts]


@pytest.mark.parametrize(("menu", "own"), [(60, 20), (20, 60)])
def test_pages_lose_a_menu_that_is_most_of_their_text(table, menu, own):
    frame = "\n".join(sentence(k, 6) for k in range(menu // 6))
    texts = [sentence(100 + k, own) for k in range(200)]
    result = {r.doc_id: r.text for r in without_boilerplate(table([f"{frame}\n{text}" for text in texts])).collect()}
    assert [result[k] for k in range(200)] == texts


def test_near_copies_with_edits_in_many_lines_stay_whole(table):
    rng, lines, copies = random.Random(3), [sentence(k, 15) for k in range(12)], []
    for k in range(100):
        edited = [line.split() for line in lines]
        for row in rng.sample(range(12), 1 + k % 5):
            edited[row][rng.randrange(15)] = f"word{k}"
        copies.append("\n".join(" ".join(words) for words in edited))
    texts = [*copies, *[sentence(100 + k, 60) for k in range(50)]]
    result = {r.doc_id: r.text for r in without_boilerplate(table(texts)).collect()}
    assert [result[k] for k in range(150)] == texts


def test_benchmark_items_are_found_whole_and_edited(spark, table, odd_texts):
    items = [sentence(500 + k, 35) for k in range(12)]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "the")], "item_id long, text string")
    edited = " ".join("changed" if k == 9 else word for k, word in enumerate(items[3].upper().split()))
    texts = [f"{sentence(1, 50)}\n{items[2]} {sentence(2, 9)}", f"{sentence(3, 5)} {edited}", sentence(4, 300), *odd_texts]
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_passages(table(texts), benchmark).collect()}
    assert set(found) == {(0, 2), (1, 3)} and found[0, 2] == 0 and 0 < found[1, 3] < 12


def test_items_are_found_with_edits_anywhere(spark, table):
    rng = random.Random(6)
    items = [sentence(700 + k, 12 + k % 50) for k in range(200)]
    scattered, reworded = [], []
    for item in items:
        letters = list(item)
        for at in rng.sample(range(len(item)), len(item) // 10):
            letters[at] = rng.choice("qrstuvwxyz")
        scattered.append("".join(letters))
        reworded.append("z" * (len(item) // 8) + item[len(item) // 8 :])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{sentence(k, 40)} {text} {sentence(k + 1, 9)}" for k, text in enumerate([*scattered, *reworded])]
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(table(texts), benchmark).collect()}
    assert all(doc % 200 == item for doc, item in found)
    assert sum(doc < 200 for doc, _ in found) >= 196 and sum(doc >= 200 for doc, _ in found) == 200


def test_short_items_are_found_unchanged(spark, table):
    benchmark = spark.createDataFrame([(1, "Who wrote it?"), (2, "a cat")], "item_id long, text string")
    texts = ['He asked: "who  wrote it?"', "who wrote its?", "a category", "see a\ncat", "a", "cat"]
    found = {(r.doc_id, r.item_id, r.edits) for r in benchmark_passages(table(texts), benchmark).collect()}
    assert found == {(0, 1, 0), (3, 2, 0)}


def test_edit_distance_matches_the_table_method():
    rng = random.Random(8)
    for _ in range(60):
        item, text = ("".join(rng.choice("ab c") for _ in range(rng.randint(1, 12))).encode() for _ in range(2))
        row = list(range(len(item) + 1))
        best = row[-1]
        for letter in text:
            row, before = [0], row
            for k, own in enumerate(item, 1):
                row.append(min(before[k] + 1, row[-1] + 1, before[k - 1] + (own != letter)))
            best = min(best, row[-1])
        assert nearest(item, text)[0] == best


def test_languages_of_held_out_texts(table, odd_texts):
    rng = random.Random(2)
    words = {"x": ["alba", "canto", "dora", "elena"], "y": ["wruk", "shtek", "gron", "zwimp"]}
    texts = [(" ".join(rng.choices(words[x], k=12)), x) for x in "xy" * 60]
    models = language_id.train(pa.array([t for t, _ in texts[:80]]), [x for _, x in texts[:80]])
    found = models.languages(pa.array([t for t, _ in texts[80:]]))
    assert found.language.tolist() == [x for _, x in texts[80:]]
    rows = {r.doc_id: r.language_id for r in language_id.identify_languages(table(odd_texts), models).collect()}
    assert [rows[k].language == "und" for k in range(9)] == [True, True, True, False, False, False, True, False, False]


def test_toxicity_of_held_out_texts(table, odd_texts):
    # The marked word is made up for the test.
    texts = [sentence(k, 40) + (" blorgface!" if k % 4 == 0 else "") for k in range(600)]
    labels = np.array([k % 4 == 0 for k in range(600)], dtype=int)
    network = toxicity.train(pa.array(texts[:400]), labels[:400], ["en"] * 400)
    assert ((network.scores(pa.array(texts[400:])) >= 0.5) == labels[400:]).mean() > 0.97
    rows = toxicity.toxicity(table(odd_texts), network).collect()
    assert len(rows) == len(odd_texts) and all(0 <= r.toxicity_score <= 1 and not r.toxic for r in rows)


def test_toxicity_learns_from_every_labelled_document(table, spark):
    # The marked words are made up for the test. Each is in a few documents only, so a part of them would miss some.
    marks = [f"blorg{chr(97 + k)}face" for k in range(20)]
    texts = [sentence(k, 30) + (f" {marks[k // 4 % 20]}" if k % 4 == 0 else "") for k in range(800)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(800)], "doc_id long, toxic int")
    network = toxicity.fit_toxicity(table(texts), labels, documents=200)
    scores = network.scores(pa.array([f"{sentence(900 + k, 30)} {mark}" for k, mark in enumerate(marks)]))
    assert (scores >= 0.5).all() and set(network.thresholds) == {None, "en"}
    assert (network.scores(pa.array([sentence(k, 30) for k in range(1000, 1200)])) < 0.5).mean() > 0.97


def test_toxicity_moves_labelled_texts_once(table, spark, monkeypatch):
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 800, 2)], "doc_id long, toxic int")
    plans, one_pass = [], toxicity._pass_over_all

    def noted(network, dealt, *settings):
        plans.append(dealt._jdf.queryExecution().optimizedPlan().toString())
        counts = dealt.groupBy(F.spark_partition_id()).count().collect()
        assert len(counts) == 2 and sum(r["count"] for r in counts) < 400
        return one_pass(network, dealt, *settings)

    monkeypatch.setattr(toxicity, "_pass_over_all", noted)
    monkeypatch.setattr(toxicity, "STEPS", 400)
    toxicity.fit_toxicity(table([sentence(k, 30) for k in range(800)]), labels, documents=200)
    assert len(plans) > 1 and all("InMemoryRelation" in plan.splitlines()[1] for plan in plans), plans


def test_likelihood_prefers_the_usual_word_order(table, odd_texts):
    line = "the cat sat on a mat while one dog ran over that hill".split()
    texts = [" ".join(line * 20) for _ in range(40)]
    shuffled = line * 20
    random.Random(1).shuffle(shuffled)
    model = train(table(texts))
    scored = {r.doc_id: r.likelihood for r in pseudo_likelihood(table([texts[0], " ".join(shuffled), *odd_texts]), model).collect()}
    assert scored[0].per_word > scored[1].per_word + 1
    assert (scored[2].words, scored[2].log_likelihood, scored[2].per_word) == (0, 0.0, None)


@pytest.mark.parametrize("share", [1e-5, 0.01, 1.0])
def test_likelihood_ranks_rare_and_unknown_words_below_usual_ones(table, monkeypatch, share):
    """Words that share a class are told apart, whether they are looked up in the task or by a join."""
    monkeypatch.setattr(likelihood, "FREQUENT", share)
    of_class = {}
    for k in range(100_000):
        word = f"word{k}"
        same = of_class.setdefault(int(likelihood.classes(word_hashes(pa.array([word]))[0])[0]), [])
        same.append(word)
        if len(same) == 3:
            break
    usual, rare, unknown = same
    frame = "the cat sat on {} while one dog ran"
    docs = table([*[frame.format(usual)] * 200, frame.format(rare)])
    rows = table([frame.format(word) for word in (usual, rare, unknown)])
    found = pseudo_likelihood(rows.union(rows), train(docs)).orderBy("doc_id").collect()
    scores = [r.likelihood.log_likelihood for r in found]
    assert scores[::2] == pytest.approx(scores[1::2])
    assert scores[0] - scores[2] == pytest.approx(np.log(200), abs=0.01)
    assert scores[2] - scores[4] == pytest.approx(np.log(2), abs=0.01)


def test_empty_tables(table, spark):
    none = table(["x"]).where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        similar_documents(none),
        interleaved_shards(none),
        packed(none, ranks_path()),
        without_boilerplate(none),
        benchmark_passages(none, benchmark),
        pseudo_likelihood(none, train(none)),
        language_id.identify_languages(none, language_id.fit_languages(none)),
        toxicity.toxicity(none, toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))),
    ):
        assert result.count() == 0
