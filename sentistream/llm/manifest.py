"""Merkle manifest of a dataset: one digest for all of it, and a proof for each document.

Every source has a tree over its documents, and the sources' roots have a tree
of their own. A level is built by pivoting: the children of a node are spread
over one column per slot by conditional aggregates. All slot columns in a row
give the node's digest; all but a child's own one give that child's siblings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentistream.session import materialize

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes in front, and ``-`` for a null."""
    text = lambda name: F.col(name).cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(f)).cast("string"), F.lit(":"), text(f)), F.lit("-")) for f in fields)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, a row's place in its ``tree`` in the given order from 0, and ``n``, the size of the tree.

    Rows are sorted over all partitions by tree and order, so a large tree
    spans many of them. Only the row counts of each partition's trees are summed up.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = materialize(dealt.withColumn("part", F.spark_partition_id()).withColumn("id", F.monotonically_increasing_id()), "sorted-leaves")
    runs = placed.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return placed.join(shifts, ["tree", "part"]).withColumn("at", F.col("id") + F.col("shift")).drop("part", "id", "shift")


def slots(fanout: int) -> list[str]:
    return [f"slot_{i}" for i in range(fanout)]


def parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level of all trees that still have several nodes: tree, at, n, digest and the children's digests in slots."""
    spread = [F.max(F.when(F.col("at") % fanout == i, F.col("digest"))).alias(s) for i, s in enumerate(slots(fanout))]
    rows = nodes.where("n > 1").groupBy("tree", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("n") / fanout).alias("n")).agg(*spread)
    return rows.withColumn("digest", F.sha2(F.concat_ws("", *slots(fanout)), 256))


def grow(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of the trees over numbered leaves, from the leaves up."""
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(materialize(parents(levels[-1], fanout), "tree-level"))
        most = -(-most // fanout)
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """The digest at the top of each tree: tree, digest."""
    tops = [level.where("n = 1").select("tree", "digest") for level in levels]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def with_paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves with their ``path``: for each node up to the root, what is hashed left and right of it.

    ``above`` holds the path from each tree's root on and goes down unchanged with all its columns.
    """
    extra = [c for c in above.columns if c not in ("tree", "path")]
    slot = (F.col("at") % fanout).cast("int")
    own = F.struct(F.concat_ws("", F.slice("family", 1, slot)).alias("left"), F.concat_ws("", F.slice("family", slot + 2, fanout)).alias("right"))
    upper = None
    for level in reversed(levels):
        known = level.where("n = 1").join(above, "tree")
        if upper is not None:
            # a family's digests travel once, not once for each child
            families = upper.select("tree", F.col("at").alias("parent"), F.array(*slots(fanout)).alias("family"), F.col("path").alias("rest"), *extra)
            children = level.where("n > 1").withColumn("parent", F.floor(F.col("at") / fanout)).join(families, ["tree", "parent"])
            known = known.unionByName(children.withColumn("path", F.concat(F.array(own), "rest")).drop("parent", "family", "rest"))
        upper = known
    return upper


class Manifest(NamedTuple):
    """Trees of a dataset: ``leaves`` (doc_id, digest and place), the levels over them, and each source's path to the root."""

    leaves: DataFrame
    levels: list[DataFrame]
    above: DataFrame
    fanout: int


def build_manifest(docs: DataFrame, fanout: int = FANOUT) -> Manifest:
    """Build the trees over all documents.

    A source's documents are leaves in the order of ``doc_id``, null first and
    equal ids by digest; repeated rows are leaves of their own. Null is a source
    like any other and comes first. Columns other than ``FIELDS`` are ignored.
    """
    # a prefix tells a null source from an empty one and keeps the order of bytes
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    digests = materialize(docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest")), "leaves")
    leaves = materialize(numbered(digests, "doc_id", "digest"), "leaves")
    levels = grow(leaves, fanout)
    sources = materialize(roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest"), "subroots")
    top = grow(numbered(sources, "source_tree"), fanout)
    whole = roots(top).select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = with_paths(top, whole, fanout).select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return Manifest(leaves, levels[1:], materialize(above, "subroots"), fanout)


def proofs(manifest: Manifest) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, path.

    ``subroot`` is the root of the source's tree, ``root`` that of the tree over
    all sources. A manifest of an empty table has no rows.
    """
    paths = with_paths([manifest.leaves, *manifest.levels], manifest.above, manifest.fanout)
    return paths.withColumnRenamed("digest", "leaf").drop("tree", "at", "n")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check a copy of the documents against the manifest: the columns of ``proofs``, folded_root and verified.

    Every entry is folded from the digest that the copy's row of the same
    ``doc_id`` has now. Where an id repeats, a row with the entry's own digest
    counts, or else the one with the smallest. A missing row isn't verified and
    has no ``folded_root``. Rows that the manifest lacks are not reported.
    """
    now = materialize(docs.select(F.col("doc_id").alias("id"), leaf_digest().alias("now")).distinct(), "leaves")
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    leaves = manifest.leaves.join(now.groupBy("id").agg(F.min("now").alias("least")), same_id, "left").drop("id")
    leaves = leaves.join(now, same_id & (F.col("digest") == F.col("now")), "left").drop("id")
    # digests are joined before the paths, which are long
    found = proofs(manifest._replace(leaves=leaves.withColumn("now", F.coalesce("now", "least")).drop("least")))
    folded = found.withColumn("folded_root", fold(F.col("now"), F.col("path"))).drop("now")
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
