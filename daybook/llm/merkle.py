"""A Merkle manifest of a dataset: one digest for the whole table, and a proof for every row.

Every row is hashed into a leaf. The leaves of one group (a language, for instance) stand in order,
and every eight neighbours are hashed into their parent until one node is left, the group's
subroot. The subroots are hashed up to the root in the same way. Whoever keeps the root can tell
later, from one row and its siblings on the way up, whether that row is still what it was.

A level's nodes carry their place. Neighbours are found by lag and lead at fixed offsets, of which
the node's slot in its run and the length of the level hide those that belong to another run, and
the first child of a run hashes the parent. Windows span blocks of whole runs, so a group with a
large share of all rows is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.components import saved
from daybook.llm.running_totals import buckets_for, with_running_total

#: Nodes that share a parent.
FANOUT = 8
#: Nodes that one window works on, whole runs of siblings.
BLOCK = FANOUT**4
#: More partitions than a table is ever dealt into.
_MOST_PARTS = 1 << 20


def digest(*values: Column) -> Column:
    """SHA-256 of the values in a row: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    told = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*told), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s.left, node, s.right), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings on the way up, from left to right and level by level."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s.left, s.right)), ""), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's place in its tree, from 0, and the tree's size.

    Rows are dealt by ranges of the order, so places come from counts of whole ranges and a window
    inside each. The ranges are written, as another run might draw them differently.
    """
    ranged = nodes.repartitionByRange(buckets_for(nodes.count()), "tree", *order)
    ranged = saved(ranged.withColumn("_part", F.spark_partition_id()), "ranges")
    share = (F.col("_part") + 0.5) / _MOST_PARTS
    placed = with_running_total(ranged, F.lit(1), share, _MOST_PARTS, order, ["tree"])
    return placed.drop("_part").withColumnsRenamed({"before": "place", "total": "size"})


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds the hashes left and right of each node in its run."""
    window = Window.partitionBy("tree", F.expr(f"place div {BLOCK}")).orderBy("place")
    slot = F.col("place") % FANOUT
    left = [F.when(slot >= k, F.lag("node", k).over(window)) for k in range(FANOUT - 1, 0, -1)]
    right = [
        F.when((slot + k < FANOUT) & (F.col("place") + k < F.col("size")), F.lead("node", k).over(window))
        for k in range(1, FANOUT)
    ]
    return nodes.withColumn("siblings", F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right")))


def _trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hashes placed nodes up to one per tree.

    Returns the given rows with their ``siblings`` up to there as an array, and (tree, top).
    """
    levels = [saved(_with_siblings(nodes), "leaves")]
    size = levels[0].agg(F.max("size")).head()[0] or 0
    keys = ["tree", "place", "size", "node"]
    tops = levels[0].where("size = 1").select("tree", F.col("node").alias("top"))
    while size > 1:
        parents = levels[-1].where(f"size > 1 and place % {FANOUT} = 0").select(
            "tree",
            F.expr(f"place div {FANOUT}").alias("place"),
            F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"),
            F.sha2(F.concat("node", "siblings.right"), 256).alias("node"),
        )
        size = -(-size // FANOUT)
        levels.append(saved(_with_siblings(parents).select(*keys, "siblings"), "nodes"))
        tops = tops.unionByName(levels[-1].where("size = 1").select("tree", F.col("node").alias("top")))
    # A tree's last node has no run of its own.
    own = F.when(F.col("size") > 1, F.array("siblings")).otherwise(F.expr("array()"))
    paths = levels[-1].withColumn("siblings", own)
    for level in reversed(levels[:-1]):
        above = paths.select("tree", F.col("place").alias("_run"), F.col("siblings").alias("_above"))
        run = F.when(F.col("size") > 1, F.expr(f"place div {FANOUT}"))
        below = level.withColumn("siblings", own).withColumn("_run", run)
        joined = below.join(above, ["tree", "_run"], "left").drop("_run")
        paths = joined.withColumn("siblings", F.concat("siblings", F.coalesce("_above", F.expr("array()")))).drop("_above")
    return paths.drop("place", "size"), tops


def merkle_manifest(
    docs: DataFrame,
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "lang",
    order: str = "doc_id",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per row of ``docs``: ``order``, the columns to ``keep``, leaf, siblings, subroot and root.

    ``fields`` are what a leaf vouches for. ``siblings`` holds one struct of left and right for each
    level, the hashes beside the row's own node as one text; :func:`folded` leads from a leaf and
    these to the root. Rows without a group are one group, the first; groups are ordered by their
    bytes. Rows that repeat a value of ``order`` stand by their leaf, and equal rows have equal
    leaves but places of their own. An empty table gives no rows. Other columns play no part.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(
        F.col(order).alias("_order"),
        *[F.col(c).alias(f"_keep_{c}") for c in keep],
        tree.alias("tree"),
        digest(*[F.col(c) for c in fields]).alias("node"),
    )
    rows, subroots = _trees(_placed(saved(leaves, "hashed"), ["_order", "node"]))
    groups = saved(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("node")), "subroots")
    above, roots = _trees(_placed(groups, ["group"]))
    above = above.join(roots, "tree").select(
        *[F.col("group").alias("tree"), F.col("node").alias("subroot")],
        *[F.col("siblings").alias("_above"), F.col("top").alias("root")],
    )
    return rows.join(above, "tree").select(
        F.col("_order").alias(order),
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
        F.col("node").alias("leaf"),
        F.concat("siblings", "_above").alias("siblings"),
        *["subroot", "root"],
    )


def verified(manifest: DataFrame, present: Column) -> DataFrame:
    """Adds ``folded_root``, where a row's ``present`` leaf leads, and ``verified``: it is still the root."""
    return manifest.withColumn("folded_root", folded(present, F.col("siblings"))).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
