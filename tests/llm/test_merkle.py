"""The dataset manifest against a tree built by hand in Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from daybook.llm.merkle import digest, merkle_manifest, verified
from llm.conftest import SCHEMA


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    told = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return sha(*told)


def top_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0]


def rows_of(texts) -> list[tuple]:
    langs = [None, "de", "en", "en", "en", "é"]
    return [(k, text, langs[k % 6], "site", len(text or "")) for k, text in enumerate(texts)]


def test_manifest_matches_tree_by_hand(spark, odd_texts):
    rows = rows_of(odd_texts + [f"page {k}" for k in range(200)])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    # Columns of the caller that share a name with the operator's own.
    docs = docs.withColumns({c: F.lit(0) for c in ("tree", "node", "place", "size", "siblings", "root")})
    found = {r.doc_id: r for r in verified(merkle_manifest(docs), F.col("leaf")).collect()}
    leaves = {r[0]: leaf_of((r[0], r[3], r[2], r[4], r[1])) for r in rows}
    tops = {lang: top_of([leaves[r[0]] for r in rows if r[2] == lang]) for lang in (None, "de", "en", "é")}
    root = top_of([tops[lang] for lang in (None, "de", "en", "é")])
    assert {k: (r.leaf, r.subroot, r.root, r.verified) for k, r in found.items()} == {
        r[0]: (leaves[r[0]], tops[r[2]], root, True) for r in rows
    }


def test_changed_row_does_not_lead_to_the_root(spark, table):
    docs = table([f"text {k}" for k in range(30)])
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    docs = docs.withColumn("now", digest(*fields, F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))))
    checked = verified(merkle_manifest(docs, keep=("now",)), F.col("now")).collect()
    assert {r.doc_id for r in checked if not r.verified} == {7}


def test_repeated_single_and_missing_rows(spark, table):
    twice = table(["a", "b"]).unionByName(table(["a"]))
    found = verified(merkle_manifest(twice), F.col("leaf")).collect()
    assert len(found) == 3 and all(r.verified for r in found) and len({r.leaf for r in found}) == 2
    single = merkle_manifest(table([None])).head()
    assert single.leaf == single.subroot == single.root and single.siblings == []
    assert merkle_manifest(table(["a"]).where("false")).count() == 0
    lost = spark.createDataFrame([(None, None, None, None, None), (None, "x", None, None, None)], SCHEMA)
    assert all(r.verified for r in verified(merkle_manifest(lost), F.col("leaf")).collect())
