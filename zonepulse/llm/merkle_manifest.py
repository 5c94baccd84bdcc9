"""Dataset manifest: Merkle trees whose nodes carry the range of leaf ranks they cover.

Every group of rows (for example a source) has a tree over its rows, and one more
tree lies over the roots of the groups. A node covers the leaves ``lo <= rank < hi``.
So its parent is the node of the next level whose range contains its own, and its
siblings are the parts of the parent's range outside it. Both come from joins on the
level's bucket of ranks, so no task holds more than a few nodes of one parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table, fold, staged

RUN = 3


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of one row: each value with its length in UTF-8 bytes, or ``-`` where it is null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add the range ``lo``, ``hi`` of each leaf's rank in its tree, and the tree's number of ``leaves``.

    The rows are sorted in ranges over all tasks, so one large tree is spread like many small ones.
    """
    by = ["tree", *order, "digest"]
    rows = staged(leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()),
                  "sorted-leaves").withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(F.col("tree").alias("t"), F.col("part").alias("p"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("leaves"))
    lo = F.col("at") + F.col("shift")
    found = rows.join(parts, (F.col("part") == F.col("p")) & F.col("tree").eqNullSafe(F.col("t")))
    return staged(found.withColumns({"lo": lo, "hi": lo + 1}).drop("at", "part", "t", "p", "shift"), "leaves")


def build_levels(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """Nodes of all trees by level, leaves first.

    ``leaves`` has ``tree`` (may be null), ``digest``, the columns of ``order`` and
    any others, which stay with the leaves. Rows that are equal in tree and order
    go by digest. A level has tree, lo, hi, leaves, digest and, above the leaves,
    children (lo, hi, digest). The node that covers all leaves of a tree is its
    root. An empty table has one empty level.
    """
    levels = [_ranked(leaves, order)]
    most = levels[0].agg(F.max("leaves")).first()[0] or 1
    while RUN ** (len(levels) - 1) < most:
        runs = levels[-1].where("hi - lo < leaves").groupBy("tree", "leaves", F.expr(f"lo div {RUN ** len(levels)}").alias("bucket"))
        nodes = runs.agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        levels.append(staged(nodes.select(
            "tree", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"), "leaves",
            digest(F.array_join("children.digest", "")).alias("digest"), "children"), "nodes"))
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """Rows (tree, digest): the root of every tree."""
    return reduce(DataFrame.union, [nodes.where("hi - lo = leaves").select("tree", "digest") for nodes in levels])


def attach_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``path``: for each level upwards, the digests of the siblings before and after.

    ``above`` has one row per tree: ``tree``, the ``path`` from its root on, and
    any columns that all leaves of the tree shall get.
    """
    heights = {0} | {r[0] for r in levels[0].select(F.size(F.filter(
        F.array(*[F.lit(RUN ** k) for k in range(len(levels))]), lambda p: p < F.col("leaves")))).distinct().collect()}
    extra = [c for c in above.columns if c not in ("tree", "path")]
    tops = above.withColumnRenamed("tree", "t")
    known = None
    for height in reversed(range(len(levels))):
        nodes, found = levels[height], []
        if height in heights:
            top = nodes.where("hi - lo = leaves").join(tops, F.col("tree").eqNullSafe(F.col("t")))
            found.append(top.select(*nodes.columns, "path", *extra))
        if known is not None:
            width = RUN ** (height + 1)
            parent = known.select(F.col("tree").alias("t"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                                  F.col("children").alias("run"), F.col("path").alias("rest"), *extra)
            inside = (F.col("tree").eqNullSafe(F.col("t")) & (F.expr(f"lo div {width}") == F.expr(f"from div {width}"))
                      & (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to")))
            side = lambda outside: F.array_join(F.transform(F.filter("run", outside), lambda c: c["digest"]), "")
            step = F.struct(side(lambda c: c["hi"] <= F.col("lo")).alias("before"), side(lambda c: c["lo"] >= F.col("hi")).alias("after"))
            found.append(nodes.where("hi - lo < leaves").join(parent, inside)
                         .select(*nodes.columns, F.concat(F.array(step), "rest").alias("path"), *extra))
        known = reduce(DataFrame.union, found)
    return known


def folded(leaf: Column, path: Column) -> Column:
    """Root that a leaf digest leads to along its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def prove_rows(leaves: DataFrame, order: list[str]) -> DataFrame:
    """All leaves with ``subroot`` (root of their tree), ``root`` (of the dataset) and ``path`` to that root.

    Trees are ordered by name, null first. See ``build_levels`` for ``leaves``.
    """
    levels = build_levels(leaves, order)
    trees = build_levels(roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    top = roots(trees).select("tree", F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"),
                              F.col("digest").alias("root"))
    above = staged(attach_paths(trees, top).select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "trees")
    return attach_paths(levels, above)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document, and whether it still holds after a change.

    The change deletes the line feeds of every second text (by checksum of the
    id). Null values, repeated rows and an empty table are fine; rows without a
    source have a tree of their own.
    """
    docs = corpus_table(spark, data_dir, "documents")
    row = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = staged(docs.select("doc_id", F.col("source").alias("tree"), row(F.col("text")).alias("digest"), row(changed).alias("found")), "digests")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return prove_rows(leaves, ["doc_id"]).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"),
        folded(F.col("found"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
