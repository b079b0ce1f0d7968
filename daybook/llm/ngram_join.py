"""Similarity join of documents on their sets of five-word shingles.

Two documents link when their sets' Jaccard similarity reaches a threshold. The join is
size-aware. Small (light) sets that link share a subset as large as the overlap that their two
sizes ask for, so their subsets of exactly that size are enumerated: whoever meets in one is
linked, without any further check. For larger (heavy) sets that would be too many subsets; their
inverted lists are scanned and pairs are checked on the whole sets. A cost measured on the table
itself decides up to which size sets are light.

Nothing lists all pairs of a group of near copies. Members of a list are first compared with one
pivot, the text that most others resemble. For those that no chain of links has joined by then, the
shingles that a text has for itself are counted: they show for most that nothing can link with them.
Only the pairs left are compared one by one, if their common shingles leave room for a link.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import connected_components, saved
from daybook.llm.id_filter import id_filter, passing
from daybook.llm.word_hashes import mixed, shingle_hashes, shingle_sets, text_slices, word_hashes

#: Sets above this size are always heavy.
LIGHT_LIMIT = 12
#: Shingles known as frequent to every task. They only set the order in which shingles are
#: listed, rare ones first; any order gives the same links.
FREQUENT_SHINGLES = 100_000
#: A shingle is reported as frequent from so many times in one run of texts.
FREQUENT_IN_RUN = 3
#: Listed shingles that a pair must share to be compared; each set lists as many more for it.
SHARED = 4
#: Eighths of all possible shingles that are looked at to see how many a text has for itself. Most
#: texts show in the first that they cannot link; the whole sets of the others follow.
LOOKED_AT = (3, 8)
#: Texts are turned into sets in runs of so many bytes, whose arrays take many times as much memory.
_SLICE_BYTES = 1 << 21
#: Rounds in which members of a list are compared with one pivot, another one each time.
PIVOT_ROUNDS = 2


def overlap_needed(a: int, b: int, percent: int) -> int:
    """How many shingles sets of two sizes must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int) -> range:
    """Sizes of the sets that a set of this size can link with."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingle hashes of the table, the most frequent last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, upto in text_slices(batch["text"]):
                run = batch["text"].slice(at, upto - at)
                parts = [run.slice(a, b - a) for a, b in text_slices(run, _SLICE_BYTES)]
                hashes = np.sort(np.concatenate([shingle_hashes(*word_hashes(part))[0] for part in parts]))
                first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else hashes
                counts = np.diff(first.astype(np.int64), append=len(hashes))
                often = counts >= FREQUENT_IN_RUN
                found = hashes[first[often].astype(np.int64)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[often])], ["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").toArrow()
    return top["shingle"].to_numpy()[::-1].astype(np.int64).view(np.uint64)


def _listed(found: np.ndarray, order: np.ndarray, ranks: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The set's first shingles, rare ones first, and how many rare ones the whole set has.

    A set lists all but as many shingles as a link needs to share, and SHARED more. So linked sets
    have at least SHARED listed shingles in common, or all that they share if that is fewer.
    """
    length = len(found) - -(-percent * len(found) // 100) + SHARED
    if not len(order):
        return found[:length], len(found)
    place = np.minimum(np.searchsorted(order, found), len(order) - 1)
    often = order[place] == found
    rare = found[~often]
    if len(rare) >= length:
        return rare[:length], len(rare)
    common = found[often]
    return np.concatenate([rare, common[np.argsort(ranks[place[often]])]])[:length], len(rare)


def shingled(docs: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """Size, digest and listed shingles of every document's set; a light set is listed whole."""
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = shared.value
        for batch in batches:
            for at, upto in text_slices(batch["text"], _SLICE_BYTES):
                found = shingle_sets(batch["text"].slice(at, upto - at))
                listed, rare = zip(*[_listed(x, known, ranks, percent) for x in found], strict=True)
                places = np.concatenate([[0], np.cumsum([len(x) for x in listed])]).astype(np.int32)
                flat = np.concatenate(listed).view(np.int64)
                digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in found]
                small = [x.view(np.int64) if len(x) <= LIGHT_LIMIT else None for x in found]
                columns = [
                    *[batch["doc_id"].slice(at, upto - at), pa.array([len(x) for x in found], pa.int64())],
                    *[pa.array(digests, pa.binary()), pa.ListArray.from_arrays(places, flat)],
                    *[pa.array(small, pa.list_(pa.int64())), pa.array(rare, pa.int64())],
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "listed", "small", "rare"])

    schema = "doc_id long, n_shingles long, digest binary, listed array<long>, small array<long>, rare long"
    return docs.select("doc_id", "text").mapInArrow(sets, schema)


def light_boundary(sets: DataFrame, percent: int) -> int:
    """The size up to which enumerating subsets costs less than scanning inverted lists.

    The cost of a subset is one row; that of a listed shingle is the length of its list, as every
    member is compared. ``sets`` are all those of up to LIGHT_LIMIT shingles.
    """
    listed = sets.select("n_shingles", F.explode("listed").alias("shingle"))
    by_size = listed.groupBy("shingle", "n_shingles").agg(F.count("*").alias("n"))
    lengths = by_size.groupBy("shingle").agg(F.sum("n").alias("length"))
    scans = by_size.join(lengths, "shingle").groupBy("n_shingles").agg(F.sum(F.col("n") * F.col("length")).alias("cost"))
    scan = {row.n_shingles: row.cost for row in scans.collect()}
    many = {row.n_shingles: row.n for row in sets.groupBy("n_shingles").agg(F.count("*").alias("n")).collect()}
    saving, best, boundary = 0, 0, 0
    for size in range(1, LIGHT_LIMIT + 1):
        subsets = sum(
            len(list(itertools.combinations(range(size), overlap_needed(size, b, percent))))
            for b in partner_sizes(size, percent)
        )
        saving += scan.get(size, 0) - many.get(size, 0) * subsets
        if saving > best:
            best, boundary = saving, size
    return boundary


def light_links(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links among light sets: those of two sizes that share a subset of the size needed."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, found in zip(batch["doc_id"].to_pylist(), batch["small"].to_pylist(), strict=True):
                values, size = mixed(np.array(found, dtype=np.int64).view(np.uint64)), len(found)
                for other in partner_sizes(size, percent):
                    if other <= boundary:
                        chosen = itertools.combinations(range(size), overlap_needed(size, other, percent))
                        keys = mixed(values[np.array(list(chosen), dtype=np.int64)].sum(axis=1, dtype=np.uint64))
                        rows += [(doc, size, min(size, other), max(size, other), key) for key in keys.view(np.int64).tolist()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "n", "low", "high", "subset"])

    light = sets.where(f"n_shingles between 1 and {boundary}").select("doc_id", "small")
    keyed = light.mapInArrow(subsets, "doc long, n long, low long, high long, subset long")
    keys = ["subset", "low", "high"]
    least = keyed.groupBy(keys).agg(
        F.min(F.when(F.col("n") == F.col("low"), F.col("doc"))).alias("of_low"),
        F.min(F.when(F.col("n") == F.col("high"), F.col("doc"))).alias("of_high"),
    )
    other = F.when(F.col("n") == F.col("low"), F.col("of_high")).otherwise(F.col("of_low"))
    return keyed.join(least.where("of_low != of_high or low = high"), keys).select(F.col("doc").alias("a"), other.alias("b")).where("a != b")


def inverted_lists(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Members of every shingle's list that has two or more, with the shingle's place in their order."""
    least = percent * boundary // 100
    postings = sets.where(f"n_shingles > {least}").select(
        F.posexplode("listed").alias("place", "shingle"), F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "rare"
    )
    shared = postings.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1")
    return postings.join(shared, "shingle")


def checked(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough.

    Hardly any text but those of documents that occur in a pair is turned into a set and moved.
    """
    asked = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "asked")
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(asked))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(passing(wanted.value, batch["doc_id"]))
            for at, upto in text_slices(batch["text"], _SLICE_BYTES):
                found = [x.tobytes() for x in shingle_sets(batch["text"].slice(at, upto - at))]
                columns = [batch["doc_id"].slice(at, upto - at), pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles"])

    sets = docs.mapInArrow(contents, "doc_id long, shingles binary")
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["of_a"], batch["of_b"], strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(first, "a").join(second, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def own_shingles(docs: DataFrame, members: DataFrame, eighths: int) -> DataFrame:
    """How many of its shingles a member has for itself at least, as (doc, own); without any, it has no row.

    So many ``eighths`` of all possible shingles are looked at. Few other documents are counted as
    well. What they share with a member is not taken as its own.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(members))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(passing(wanted.value, batch["doc_id"]))
            for at, upto in text_slices(batch["text"], _SLICE_BYTES):
                found = shingle_sets(batch["text"].slice(at, upto - at))
                owners = np.repeat(batch["doc_id"].slice(at, upto - at).to_numpy(), [len(x) for x in found])
                found = np.concatenate(found)
                looked = (found >> np.uint64(61)) < eighths
                shingles, first, times = np.unique(found[looked], return_index=True, return_counts=True)
                owners = owners[looked]
                columns = [pa.array(shingles.view(np.int64)), pa.array(owners[first]), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "doc", "n"])

    shingles = docs.mapInArrow(counted, "shingle long, doc long, n long").groupBy("shingle")
    single = shingles.agg(F.sum("n").alias("n"), F.min("doc").alias("doc")).where("n = 1")
    return single.groupBy("doc").agg(F.count("*").alias("own"))


def often_listed(lists: DataFrame, percent: int) -> DataFrame:
    """The lists without members that are in too few of them to link with any other.

    A link takes SHARED common listed shingles, or all that the smallest possible partner has to
    share if that is fewer. Whoever is in fewer lists needs no look at its text.
    """
    places = lists.groupBy("doc").agg(F.count("*").alias("lists"), F.min("n").alias("least"))
    return lists.join(places.where(f"lists >= least({SHARED}, ceil({percent} * least / 100))").select("doc"), "doc", "left_semi")


def open_lists(lists: DataFrame, labels: DataFrame, docs: DataFrame, versions: DataFrame, percent: int) -> DataFrame:
    """The lists whose members are not all joined, without members that cannot link with any other.

    Sets that link and are not joined yet meet in such a list. So what no other member of these lists
    has, no possible partner has, and ``common`` is how many shingles a set can share at most. An id
    with several texts (``versions``) keeps its size as that bound.
    """
    component = F.coalesce("component", "doc")
    placed = lists.join(labels.withColumnRenamed("id", "doc"), "doc", "left")
    apart = placed.groupBy("shingle").agg(F.min(component).alias("low"), F.max(component).alias("high")).where("low < high")
    left = saved(often_listed(lists.join(apart, "shingle", "left_semi"), percent), "open-lists")
    for eighths in LOOKED_AT:
        own = own_shingles(docs, left.select("doc").distinct(), eighths)
        own = own.join(versions.select(F.col("doc_id").alias("doc")), "doc", "left_anti")
        bound = left.drop("common").join(own, "doc", "left").withColumn("common", F.expr("n - coalesce(own, 0)")).drop("own")
        left = saved(bound.where(f"100 * common >= {percent} * n"), "open-members")
    return left


def early_enough(percent: int, shared: int) -> Column:
    """Whether two members of a list have it among the first ``shared`` that sets must share to link.

    Two sets that need to share ``needed`` shingles have the first of these in common before only
    needed - shared are left in either order. Shingles at later places do not count.
    """
    needed = f"ceil({percent} * (n + other_n) / {100 + percent})"
    return F.expr(
        f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)"
        f" and place < n - {needed} + {shared} and other_place < other_n - {needed} + {shared}"
        f" and {needed} <= least(common, other_common)"
    )


def meeting(members: DataFrame, percent: int, shared: int) -> DataFrame:
    """Pairs (a, b) of list members that have ``shared`` early shingles in common, or all they need if that is fewer."""
    pair = [F.least("doc", "other_doc").alias("a"), F.greatest("doc", "other_doc").alias("b")]
    needed = F.min(F.expr(f"least({shared}, ceil({percent} * (n + other_n) / {100 + percent}))"))
    met = members.where(early_enough(percent, shared)).groupBy(*pair).agg(F.count("*").alias("shared"), needed.alias("needed"))
    return met.where("shared >= needed").select("a", "b")


def heavy_components(lists: DataFrame, docs: DataFrame, links: DataFrame, versions: DataFrame, percent: int) -> DataFrame:
    """Joins ``links`` with those that the inverted lists lead to; every linked id's component.

    Members are compared with pivots first. Whoever is left meets the others by the first shingle they
    have in common. Near copies differ in their rare shingles, which come first, so few pairs of them
    meet that way; several shingles would bring nearly all pairs of a group together.
    """
    labels = connected_components(links)
    members = ["doc", "n", "common", "place", "component"]
    lists = lists.withColumn("common", F.col("n"))
    compared = None
    for turn in range(PIVOT_ROUNDS + 1):
        if turn == 1:
            lists = open_lists(lists.drop("common"), labels, docs, versions, percent)
        placed = lists.join(labels.withColumnRenamed("id", "doc"), "doc", "left").withColumn(
            "component", F.coalesce("component", "doc")
        )
        # A text with few rare shingles of its own is the one that its copies were made from.
        first = F.col("rare") / F.col("n") if turn == 0 else F.lit(0.0)
        ends = placed.groupBy("shingle").agg(
            F.min(F.struct(first.alias("own"), F.xxhash64(F.lit(turn), "doc").alias("h"), *members)).alias("pivot"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        pivots = ends.where("low < high").select("shingle", *[F.col(f"pivot.{c}").alias(f"other_{c}") for c in members])
        apart = placed.join(pivots, "shingle").where("component != other_component")
        if turn == PIVOT_ROUNDS:
            # Whoever is still outside the pivot's component meets all members outside its own; two
            # that are both outside meet once.
            others = placed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in members])
            outside = apart.select(*placed.columns, F.col("other_component").alias("pivot_component"))
            apart = outside.join(others, "shingle").where(
                "component != other_component and (other_component = pivot_component or doc < other_doc)"
            )
        pairs = meeting(apart, percent, SHARED if turn < PIVOT_ROUNDS else 1)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = saved(pairs, "pairs")
        if pairs.isEmpty():
            continue
        compared = pairs if compared is None else compared.unionByName(pairs)
        found = saved(checked(pairs, docs, percent), "found")
        if not found.isEmpty():
            tied = found.unionByName(labels.select(F.col("id").alias("a"), F.col("component").alias("b")))
            labels = connected_components(tied)
    return labels


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles (the set's size) and component_id, the smallest doc_id that links
    lead to, the document's own included. A null or empty text has an empty set and stays alone.
    Rows that repeat a doc_id count as versions of one document, linked with one another. A row
    without doc_id keeps its size and has no component. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = saved(shingled(docs, frequent_shingles(docs), percent), "shingled")
    # Equal sets are one from here on, under the smallest of their ids.
    filled = sets.where("doc_id is not null and n_shingles > 0")
    smallest = F.min(F.struct("doc_id", "n_shingles", "rare", "listed", "small"))
    single = saved(filled.groupBy("digest").agg(smallest.alias("of")).select("digest", "of.*"), "distinct")
    first = single.select("digest", F.col("doc_id").alias("first"))
    light = single.where(f"n_shingles <= {LIGHT_LIMIT}")
    boundary = light_boundary(light, percent)
    links = light_links(light, boundary, percent)
    lists = saved(inverted_lists(single, boundary, percent), "lists")
    repeated = filled.groupBy("doc_id").agg(F.count_distinct("digest").alias("n")).where("n > 1").select("doc_id")
    repeated = saved(repeated, "versions")
    versions = filled.select("doc_id", "digest").join(repeated, "doc_id", "left_semi").join(first, "digest")
    links = links.unionByName(versions.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    labels = heavy_components(lists, docs, links, repeated, percent)
    return (
        sets.select("doc_id", "n_shingles", "digest")
        .join(first, "digest", "left")
        .join(labels.withColumnRenamed("id", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )
