"""Lines that a site repeats over many of its pages, and pages without them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from daybook.llm.components import saved
from daybook.llm.word_hashes import SHINGLE_WORDS, hashed_spans, shingle_hashes, text_bytes, text_slices, word_spans

#: Hashes that may be sent to every executor; beyond that, pages and sites are joined by shuffle.
MOST_BROADCAST_HASHES = 500_000
#: Word shingles that stand for a line: those with the smallest hashes, so that edited copies share some.
LINE_SHINGLES = 8
#: Text whose shingles are taken at a time; the arrays made on the way take about 30 times as much memory.
SLICE_BYTES = 1 << 22


def _line_hash(line: Column) -> Column:
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_shingles(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """For every text, the number of words of each line, and the sampled shingles that reach into it.

    Shingles run on over the ends of lines, so that short lines have some as well.
    """
    data, places = text_bytes(texts)
    begins, ends = word_spans(data, places)
    words = np.searchsorted(begins, places)
    breaks = np.flatnonzero(data == 0x0A)
    # Every text has one line more than it has line breaks.
    firsts = np.searchsorted(breaks, places) + np.arange(len(places))
    owner = np.repeat(np.arange(len(places) - 1), np.diff(words))
    line = np.searchsorted(breaks, begins) + owner
    counts = np.bincount(line, minlength=firsts[-1])

    hashes, at = shingle_hashes(hashed_spans(data, begins, ends), words)
    first = np.arange(len(hashes)) + np.repeat(words[:-1] - at[:-1], np.diff(at))
    last = np.repeat(words[1:], np.diff(at))
    reached, found = [], []
    for step in range(SHINGLE_WORDS):
        inside = np.flatnonzero(first + step < last)
        here = line[first[inside] + step]
        new = here != line[first[inside] + step - 1] if step else np.ones(len(here), dtype=bool)
        reached.append(here[new])
        found.append(hashes[inside[new]])
    reached, found = np.concatenate(reached), np.concatenate(found)
    order = np.lexsort((found, reached))
    reached, found = reached[order], found[order]
    rank = np.arange(len(reached)) - np.searchsorted(reached, reached)
    reached, found = reached[rank < LINE_SHINGLES], found[rank < LINE_SHINGLES]
    bounds = np.searchsorted(reached, np.arange(firsts[-1] + 1)).astype(np.int32)
    shingles = pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.view(np.int64)))
    firsts = pa.array(firsts.astype(np.int32))
    return pa.ListArray.from_arrays(firsts, pa.array(counts.astype(np.int32))), pa.ListArray.from_arrays(firsts, shingles)


def _distinct_pages(docs: DataFrame, site: str) -> DataFrame:
    """Every distinct text of a site once: site, text_hash, and for each line its hash, words and shingles."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    pages = docs.select(
        *[F.col(site).alias("site"), F.xxhash64(text).alias("text_hash")],
        *[F.transform(_lines(text), _line_hash).alias("lines"), text.alias("text")],
    )
    schema = pages.drop("text").schema.add("words", ArrayType(IntegerType())).add("shingles", ArrayType(ArrayType(LongType())))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, upto in text_slices(batch["text"], SLICE_BYTES):
                part = batch.slice(at, upto - at)
                columns = [part["site"], part["text_hash"], part["lines"], *line_shingles(part["text"])]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return pages.mapInArrow(sample, schema).dropDuplicates(["site", "text_hash"])


def _frequent(pages: DataFrame, hashes: str, ratio: float, least_pages: int) -> DataFrame:
    """Per site, the hashes on more than ``ratio`` of its pages and on ``least_pages`` or, if it has fewer, on all."""
    counts = pages.select("site", F.explode(hashes).alias("hash")).groupBy("site", "hash").agg(F.count("*").alias("n"))
    totals = saved(pages.groupBy(F.col("site").alias("of_site")).agg(F.count("*").alias("pages")), "site-pages")
    if totals.count() <= MOST_BROADCAST_HASHES:
        totals = F.broadcast(totals)
    often = counts.where("n > 1").join(totals, F.col("site").eqNullSafe(F.col("of_site")))
    often = often.where((F.col("n") > ratio * F.col("pages")) & (F.col("n") >= F.least(F.lit(least_pages), F.col("pages"))))
    return often.groupBy("site").agg(F.sort_array(F.collect_list("hash")).alias("frequent"))


def _with_frequent(rows: DataFrame, site: str, found: DataFrame, name: str) -> DataFrame:
    """Adds each row's site's frequent hashes as ``name``; null for a site without any."""
    found = saved(found, "frequent").select(F.col("site").alias("_frequent_site"), F.col("frequent").alias(name))
    total = found.agg(F.sum(F.size(name) + 1)).head()[0] or 0
    if total <= MOST_BROADCAST_HASHES:
        found = F.broadcast(found)
    return rows.join(found, F.col(site).eqNullSafe(F.col("_frequent_site")), "left").drop("_frequent_site")


def boilerplate_lines(docs: DataFrame, ratio: float = 0.001, least_pages: int = 3, site: str = "source") -> DataFrame:
    """Each site's boilerplate: lines on more than ``ratio`` of its pages and on ``least_pages`` or more.

    Returns one row per site: site and frequent, an array of line hashes. In a site with fewer than
    ``least_pages`` pages, a line must be on all of them, and on two at least. A line counts once a
    page, without the white space around it; blank lines are never boilerplate.

    Repetition shows only between pages that differ otherwise. So each distinct text of a site
    counts once, and near copies of one document do not count. To tell them from pages with a
    large common frame, the lines in question are taken out first: near copies then have less than
    a seventh of their words left (what sets of shingles may differ by at a similarity of 0.75), or
    what is left is an edited form of lines that stand on other pages. A page that consists of its
    frame but for less than a seventh is therefore no evidence either.

    Pages hold a limited number of lines on average, so a site has at most that number divided by
    ``ratio``.
    """
    pages = saved(_distinct_pages(docs, site), "pages")
    lines = pages.select("site", F.array_distinct(F.array_compact("lines")).alias("lines"))
    pages = _with_frequent(pages, "site", _frequent(lines, "lines", ratio, least_pages), "repeated")
    # Half the ratio, as edits break some of the shingles that near copies share.
    shingles = pages.where("repeated is not null").select("site", F.array_distinct(F.flatten("shingles")).alias("shingles"))
    pages = _with_frequent(pages, "site", _frequent(shingles, "shingles", ratio / 2, 2), "recurring")

    def of_own_lines(values: str) -> Column:
        own = F.transform("lines", lambda line: ~F.coalesce(F.array_contains("repeated", line), F.lit(False)))
        return F.transform(F.filter(F.arrays_zip(own.alias("own"), F.col(values)), lambda x: x["own"]), lambda x: x[values])

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    left = F.array_distinct(F.flatten(of_own_lines("shingles")))
    known = F.size(F.array_intersect(left, F.coalesce("recurring", F.array().cast("array<long>"))))
    differs = (7 * total(of_own_lines("words")) > total(F.col("words"))) & (4 * known < F.size(left))
    framed = F.coalesce(F.arrays_overlap("repeated", F.array_compact("lines")), F.lit(False))
    evidence = pages.where(~framed | differs)
    return _frequent(evidence.select("site", F.array_distinct(F.array_compact("lines")).alias("lines")), "lines", ratio, least_pages)


def without_boilerplate(docs: DataFrame, ratio: float = 0.001, least_pages: int = 3, site: str = "source") -> DataFrame:
    """Drops every site's boilerplate lines from its pages and adds ``lines_dropped``.

    All rows and their other columns stay. A null text stays null, a page made of boilerplate alone
    becomes empty, and pages without a site count as one site. An existing column of the name
    lines_dropped is replaced.
    """
    found = boilerplate_lines(docs, ratio, least_pages, site)
    lines = _lines(F.col("text").cast("string"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_boilerplate", _line_hash(line)), F.lit(False)))
    return (
        _with_frequent(docs.drop("lines_dropped"), site, found, "_boilerplate")
        .withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
        .withColumn("lines_dropped", F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)))
        .withColumn("text", F.when(F.col("lines_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .drop("_boilerplate", "_kept")
    )
