"""Links between documents that share three quarters of their word shingles.

Shingles have one global order, rare ones first. Two sets can only be similar
if they share a shingle among the first quarter of each, so only these are
matched. The order is cut into fragments; the overlap of a candidate pair is
counted for each fragment on its own and summed per pair.

Documents with equal sets are one node. Shingles that the same nodes share,
such as those of one passage, make one list. In a long list, each node is
compared with a few fixed members first. Lists that still hold several
components are then compared across them, with more members at each step, so
large groups of near copies never turn into all their pairs, and no component
is missed.

A sketch of each set says how much two sets differ at least. Pairs that differ
too much are dropped by it, so few texts are read again to count overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.llm.components import connected_components
from zonepulse.llm.tables import corpus_table, release_shuffles, staged
from zonepulse.llm.words import shingle_sets

SHINGLE = 5
BUCKET_BITS = 18
FRAGMENTS = 4
PIVOTS = 6
SKETCH_WORDS = 16
#: Ranks after which a list's members are compared across components in a further step.
SLICES = [0, 100]


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for at in range(0, len(batch), 1000):
        part = batch.slice(at, 1000)
        yield part, shingle_sets(part.column("text"), SHINGLE)


def _node(shingles: np.ndarray) -> int:
    """Signed 64-bit signature of a set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _sketches(sets: list[np.ndarray]) -> pa.Array:
    """For each set, whether an odd number of its shingles falls on each of 1,024 places, as 16 integers.

    A shingle that only one of two sets has changes one place, so sets differ
    by at least as many shingles as their sketches differ by places.
    """
    bits = 64 * SKETCH_WORDS
    places = (np.concatenate([*sets, np.zeros(0, np.uint64)]) % np.uint64(bits)).astype(np.int64)
    counts = np.bincount(np.repeat(np.arange(len(sets)) * bits, list(map(len, sets))) + places, minlength=len(sets) * bits)
    words = np.packbits((counts & 1).astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * SKETCH_WORDS, pa.int32()), pa.array(words))


def _profile(rows: DataFrame) -> DataFrame:
    """Each document's text key, set size, node and sketch, and how many shingles fall into each hash bucket.

    One pass gives both kinds of rows; those of documents have no bucket.
    """
    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**BUCKET_BITS, np.int64)

        def out(ids, keys, sizes, nodes, buckets, n, sketches) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [*[pa.array(x, pa.int64()) for x in (ids, keys, sizes, nodes, buckets, n)], sketches],
                names=["id", "key", "size", "node", "bucket", "n", "sketch"])

        for batch in batches:
            for part, sets in _sets(batch):
                flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                counts += np.bincount((flat >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
                none = [None] * len(part)
                yield out(part.column("id").to_pylist(), part.column("key").to_pylist(), list(map(len, sets)), list(map(_node, sets)), none, none, _sketches(sets))
        full = np.flatnonzero(counts)
        yield out(*[[None] * len(full)] * 4, full, counts[full], pa.nulls(len(full), pa.list_(pa.int64())))

    return staged(rows.mapInArrow(
        profiled, "id long, key long, size long, node long, bucket long, n long, sketch array<bigint>"), "shingle-profile")


class ShingleOrder:
    """Global order of shingles: by how full their hash bucket is, then by hash."""

    def __init__(self, buckets: np.ndarray, counts: np.ndarray):
        full = np.zeros(2**BUCKET_BITS, np.int64)
        full[buckets] = counts
        self.classes = np.minimum(255, np.round(8 * np.log2(1 + full / max(1.0, np.median(full))))).astype(np.uint64)
        edges = np.cumsum(np.bincount(self.classes.astype(np.int64), full, 256)) / max(1, full.sum())
        self.cuts = []
        for share in np.arange(1, FRAGMENTS) / FRAGMENTS if full.any() else []:
            c = int(np.searchsorted(edges, share))
            low = edges[c - 1] if c else 0.0
            self.cuts.append((c << 56) + int((share - low) / (edges[c] - low) * (2**56 - 1)))

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        return self.classes[(shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)] << np.uint64(56) | shingles >> np.uint64(8)

    def fragment(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.array(self.cuts, np.uint64), keys, side="right")


def _first_shingles(rows: DataFrame, order) -> DataFrame:
    """Rows (shingle, node, size, place) of the part of each set that a similar set must meet.

    Each task gives an equal set once, however many documents have it.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, sets in _sets(batch):
                shingles, nodes, sizes = [], [], []
                new = {node: s for node, s in ((_node(s), s) for s in sets if len(s)) if node not in seen}
                seen.update(new)
                for node, s in new.items():
                    n = len(s) - (3 * len(s) + 3) // 4 + 1
                    shingles.append(s[np.argsort(order.value.keys(s), kind="stable")[:n]])
                    nodes.append(node)
                    sizes.append(len(s))
                if nodes:
                    n = np.array(list(map(len, shingles)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.repeat(nodes, n)),
                         pa.array(np.repeat(sizes, n).astype(np.int32)),
                         pa.array(np.concatenate([np.arange(x) for x in n]).astype(np.int32))],
                        names=["shingle", "node", "size", "place"])

    return rows.mapInArrow(first, "shingle long, node long, size int, place int")


def _may_link(a: Column, b: Column) -> Column:
    """Whether two sets that share a shingle can reach the threshold, by their sizes and its places."""
    rest = F.least(a["size"] - a["place"], b["size"] - b["place"])
    return ((a["node"] != b["node"]) & (4 * F.least(a["size"], b["size"]) >= 3 * F.greatest(a["size"], b["size"]))
            & (7 * rest >= 3 * (a["size"] + b["size"])))


def _close(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose sketches don't differ by more than sets at the threshold can."""
    apart = reduce(add, [F.bit_count(F.col("left")[i].bitwiseXOR(F.col("right")[i])) for i in range(SKETCH_WORDS)])
    sketch = lambda node, name: nodes.select(F.col("node").alias(node), F.col("sketch").alias(name))
    return pairs.join(sketch("a", "left"), "a").join(sketch("b", "right"), "b").where(7 * apart <= F.col("sizes")).select("a", "b", "sizes")


def _lists(first: DataFrame) -> DataFrame:
    """Rows (list, length, rank, x) of the nodes that share shingles; ``x`` has what ``_may_link`` compares.

    Shingles with the same nodes are one list, where each node has its lowest place.
    """
    by_shingle = Window.partitionBy("shingle").orderBy("node")
    whole = by_shingle.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One shuffle and one sort serve both steps. Most shingles have one row and go in the first, as do equal sets.
    shared = first.withColumns({"previous": F.lag("node").over(by_shingle), "rows": F.count("*").over(whole)}).where(
        "rows > 1 AND NOT node <=> previous")
    members = shared.select("node", "size", "place", F.count("*").over(whole).alias("length"),
                            F.bit_xor(F.xxhash64("node")).over(whole).alias("nodes")).where("length > 1")
    merged = members.groupBy(F.xxhash64("nodes", "length").alias("list"), "length", "node", "size").agg(F.min("place").alias("place"))
    return merged.select("list", "length", F.row_number().over(Window.partitionBy("list").orderBy("node")).alias("rank"),
                         F.struct("node", "size", "place").alias("x"))


def _pairs(found: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with the sizes of both sets, smaller node first."""
    swap = F.col("x.node") > F.col("y.node")
    pick = lambda yes, no, field: F.when(swap, F.col(f"{yes}.{field}")).otherwise(F.col(f"{no}.{field}"))
    return found.select(pick("y", "x", "node").alias("a"), pick("x", "y", "node").alias("b"),
                        (F.col("x.size") + F.col("y.size")).alias("sizes")).distinct()


def _linked(pairs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The pairs whose overlaps, counted by fragment and summed, reach the threshold.

    One fragment is compared at a time, rare shingles first. Pairs that can't
    reach the threshold with what is left are dropped, and only the shingles of
    that fragment are on their way at once.
    """
    counts = pairs.withColumn("n", F.lit(0))
    for fragment in range(FRAGMENTS):
        part = pieces.where(F.col("fragment") == fragment)
        left = part.select(F.col("node").alias("a"), F.col("shingles").alias("left"), F.col("rest").alias("left_rest"))
        right = part.select(F.col("node").alias("b"), F.col("shingles").alias("right"), F.col("rest").alias("right_rest"))
        overlap = F.size(F.array_intersect("left", "right"))
        found = counts.join(left, "a").join(right, "b").select(
            "a", "b", "sizes", (F.col("n") + overlap).alias("n"), F.least("left_rest", "right_rest").alias("most"))
        counts = staged(found.where(7 * (F.col("n") + F.col("most")) >= 3 * F.col("sizes")).drop("most"), "pair-overlaps")
        release_shuffles(pairs.sparkSession)
    return counts.select("a", "b")


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Documents link when 100 * intersection >= 75 * union of their sets of
    5-word shingles; ``component_id`` is the smallest id reachable by links.
    Whole texts count. A text without words has no shingle and links with
    nothing. Rows with equal or null ids stay and link by their texts;
    ``component_id`` is null only where no row of a group has an id. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("key"))
    profile = _profile(rows)
    buckets = profile.where("bucket IS NOT NULL").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    members = profile.where("bucket IS NULL").select("id", "key", "size", "node", "sketch")
    order = docs.sparkSession.sparkContext.broadcast(ShingleOrder(buckets["bucket"].to_numpy(), buckets["n"].to_numpy()))

    nodes = staged(members.groupBy("node").agg(F.min("key").alias("key"), F.first("sketch").alias("sketch")), "nodes")
    keys = nodes.select("node", "key")
    lists = staged(_lists(_first_shingles(rows, order)), "shared-shingles")
    release_shuffles(docs.sparkSession)
    pivots = lists.where(F.col("rank") <= PIVOTS).select("list", F.col("x").alias("y"), F.col("rank").alias("pivot"))
    tried = staged(_pairs(lists.join(pivots, "list").where((F.col("pivot") < F.col("rank")) & _may_link(F.col("x"), F.col("y")))),
                   "candidate-pairs")
    close = staged(_close(tried, nodes), "close-pairs")

    long_lists = lists.where(F.col("length") > PIVOTS + 1)
    links = staged(_linked(close, _pieces(rows, keys, close, order)), "similar-pairs")
    release_shuffles(docs.sparkSession)
    groups = staged(connected_components(links), "components")

    # Most members that the first few didn't link soon meet one that does. Only the others go on to the rest of their lists.
    for low, high in zip(SLICES, [*SLICES[1:], 2**31 - 1]):
        placed = long_lists.join(groups, F.col("x.node") == F.col("node"), "left").select(
            "list", "x", F.coalesce("component", "x.node").alias("component"), "rank")
        main = placed.where("rank = 1").select("list", F.col("component").alias("main"))
        apart = placed.join(main, "list").where("component != main").select(
            "list", F.col("x").alias("y"), F.col("component").alias("other"))
        across = apart.join(placed.where((F.col("rank") > low) & (F.col("rank") <= high)), "list").where(
            (F.col("component") != F.col("other")) & _may_link(F.col("x"), F.col("y")))
        left_over = staged(_pairs(across).join(tried, ["a", "b"], "left_anti"), "candidate-pairs")
        if not left_over.isEmpty():
            tried = tried.union(left_over)
            close = staged(_close(left_over, nodes), "close-pairs")
            links = links.union(staged(_linked(close, _pieces(rows, keys, close, order)), "similar-pairs"))
            groups = staged(connected_components(links), "components")
        release_shuffles(docs.sparkSession)

    placed = members.drop("sketch").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.where("size > 0").groupBy("component").agg(F.min("id").alias("lowest"))
    return placed.join(lowest, "component", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"))


def _pieces(rows: DataFrame, keys: DataFrame, pairs: DataFrame, order, most: int = 2_000_000) -> DataFrame:
    """The shingles of each set in ``pairs`` by fragment of the global order, once however many rows have the set.

    ``rest`` is the number of the set's shingles in later fragments.

    ``keys`` has the key of one text for each node. Up to ``most`` keys go to
    the texts; more keys and the texts are joined by shuffles.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch):
                out = []
                for node, s in zip(map(_node, sets), sets):
                    fragment = order.value.fragment(order.value.keys(s))
                    out += [(node, f, s[fragment == f].view(np.int64), (fragment > f).sum()) for f in range(FRAGMENTS)]
                if out:
                    nodes, fragments, shingles, rest = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(nodes, pa.int64()), pa.array(fragments, pa.int32()), pa.array(shingles, pa.list_(pa.int64())), pa.array(rest, pa.int32())],
                        names=["node", "fragment", "shingles", "rest"])

    wanted = staged(keys.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("key"), "keys")
    texts = rows.join(F.broadcast(wanted) if wanted.count() <= most else wanted, "key", "left_semi")
    pieces = staged(texts.select("key", "text").dropDuplicates(["key"]).mapInArrow(
        cut, "node long, fragment int, shingles array<bigint>, rest int"), "shingle-pieces")
    release_shuffles(rows.sparkSession)
    return pieces


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar_groups(corpus_table(spark, data_dir, "documents"))
