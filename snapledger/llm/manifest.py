"""A Merkle manifest of a dataset, with proofs of many documents at once.

Every document is a leaf.  The leaves of a group form a tree in which every
``FANOUT`` consecutive nodes have one parent; the roots of the groups form one
more tree, whose root stands for the whole dataset.  All digests are sha256 as
lowercase hex text, and a parent is the digest of its children's text.

Proofs are made for whole blocks of leaves together.  A block first works out
which nodes it lacks: the siblings on the way up that it can't derive from its
own leaves, each once however many leaves need it.  These are fetched in one
join, and the block then derives the rest and writes out a proof per leaf.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapledger.llm.common import saved
from snapledger.session import checked_broadcast

FANOUT = 8
# A task holds subtrees of this many levels at a time, so of 4,096 nodes.
BLOCK_LEVELS = 4
DIGEST = 64  # characters
NODES = "tree string, level int, idx long, digest string"
PATH = T.ArrayType(T.StructType([
    T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest_of(*values: Column) -> Column:
    """sha256 of the values: ``-`` for null, else the UTF-8 byte count, ``:`` and the text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(
        F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered_leaves(leaves: DataFrame, order_by: list[str]) -> DataFrame:
    """``leaves`` (tree, ...) with ``idx``, their place in the tree, from 0.

    The rows are dealt out by range, so one tree may hold most of them; each
    part numbers its own and adds what earlier parts have of the same tree.
    """
    dealt = saved(leaves.repartitionByRange("tree", *order_by)
                  .withColumn("part", F.spark_partition_id()), "dealt_leaves")
    within = Window.partitionBy("tree", "part").orderBy(*order_by)
    sizes = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    # A row per part and a further one per tree.
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return dealt.withColumn("place", F.row_number().over(within)).join(
        checked_broadcast(offsets), ["tree", "part"]).withColumn(
            "idx", F.col("before") + F.col("place") - 1).drop("part", "place", "before")


def _parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i:i + FANOUT]).encode()).hexdigest()
            for i in range(0, len(digests), FANOUT)]


def _grow(block: pa.Table, levels: int) -> pa.Table:
    """All nodes above the nodes of one block, up to ``levels`` levels."""
    block = block.sort_by("idx")
    tree, level, single = (block.column(c)[0].as_py() for c in ("tree", "level", "single"))
    first, digests = block.column("idx")[0].as_py(), block.column("digest").to_pylist()
    rows = []
    for step in range(1, levels + 1):
        if single and len(digests) == 1:
            break  # the root
        digests, first = _parents(digests), first // FANOUT
        rows += [(tree, level + step, first + i, d) for i, d in enumerate(digests)]
    types = [pa.string(), pa.int32(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [()] * 4
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)],
                    ["tree", "level", "idx", "digest"])


def build_trees(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every node of the trees over ``leaves`` (tree, idx, digest): tree, level, idx, digest.

    Leaves have level 0.  Each round builds four levels in blocks of 4,096
    nodes, so a tree of 10 billion leaves takes three rounds.
    """
    size = FANOUT ** block_levels
    top = leaves.select("tree", F.lit(0).alias("level"), F.col("idx").cast("long"), "digest")
    nodes = [top]
    while True:
        sizes = top.groupBy("tree").agg((F.count(F.lit(1)) <= size).alias("single"),
                                        (F.count(F.lit(1)) > 1).alias("open"))
        if not sizes.where("open").limit(1).count():
            break
        grown = saved(
            top.join(checked_broadcast(sizes.where("open").drop("open")), "tree")
            .groupBy("tree", F.expr(f"idx div {size}").alias("block"))
            .applyInArrow(lambda block: _grow(block, block_levels), NODES), "tree_nodes")
        nodes.append(grown)
        highest = grown.groupBy("tree").agg(F.max("level").alias("level"))
        top = grown.join(checked_broadcast(highest), ["tree", "level"]).select(*top.columns)
    out = nodes[0]
    for more in nodes[1:]:
        out = out.unionByName(more)
    return out


def tree_sizes(leaves: DataFrame) -> DataFrame:
    return leaves.groupBy("tree").agg((F.max("idx") + 1).alias("n_leaves"))


def _runs(known: set[int], size: int) -> tuple[set[int], list[int]]:
    """Parents of the ``known`` nodes of a level, and the children these lack."""
    parents = {i // FANOUT for i in known}
    lacking = [i for p in parents for i in range(p * FANOUT, min((p + 1) * FANOUT, size))
               if i not in known]
    return parents, lacking


def _lacking(block: pa.Table) -> pa.Table:
    """Coordinates of the nodes that the leaves of a block need and can't derive."""
    tree, number, size = (block.column(c)[0].as_py() for c in ("tree", "block", "n_leaves"))
    known, level, rows = set(block.column("idx").to_pylist()), 0, []
    while size > 1:
        parents, lacking = _runs(known, size)
        rows += [(level, i) for i in lacking]
        known, level, size = parents, level + 1, -(-size // FANOUT)
    return pa.table({
        "tree": pa.array([tree] * len(rows), pa.string()),
        "block": pa.array([number] * len(rows), pa.int64()),
        "level": pa.array([r[0] for r in rows], pa.int32()),
        "idx": pa.array([r[1] for r in rows], pa.int64())})


def _expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proof of every leaf of a block, from its leaves and the fetched nodes."""
    places = block.column("idx").to_pylist()
    known = dict(zip(places, block.column("digest").to_pylist())) if places else {}
    size = block.column("n_leaves")[0].as_py() if places else 0
    levels: dict[int, dict[int, str]] = {}
    for level, i, digest in zip(*(fetched.column(c).to_pylist() for c in ("level", "idx", "digest"))):
        levels.setdefault(level, {})[i] = digest
    paths: list[list[dict]] = []
    texts: list[dict[int, str]] = []
    while size > 1:
        nodes = known | levels.get(len(texts), {})
        runs = {p: "".join(nodes[i] for i in range(p * FANOUT, min((p + 1) * FANOUT, size)))
                for p in {i // FANOUT for i in known}}
        known = {p: sha256(text.encode()).hexdigest() for p, text in runs.items()}
        texts.append(runs)
        size = -(-size // FANOUT)
    for place in places:
        path = []
        for runs in texts:
            text, at = runs[place // FANOUT], place % FANOUT * DIGEST
            path.append({"left": text[:at], "right": text[at + DIGEST:]})
            place //= FANOUT
        paths.append(path)
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return block.append_column("path", pa.array(paths, kind))


def prove(wanted: DataFrame, nodes: DataFrame, sizes: DataFrame,
          block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """A proof for each of the ``wanted`` leaves (tree, idx, digest, ...): they, with ``path``.

    ``path`` has an entry per level, from the leaf up: the joined digests of
    the siblings left and right of the own node.  ``nodes`` come from
    ``build_trees`` and ``sizes`` from ``tree_sizes``; any subset of leaves may
    be wanted.
    """
    placed = wanted.join(checked_broadcast(sizes), "tree").withColumn(
        "block", F.expr(f"idx div {FANOUT ** block_levels}"))
    lacking = saved(placed.select("tree", "block", "idx", "n_leaves").groupBy("tree", "block").applyInArrow(
        _lacking, "tree string, block long, level int, idx long"), "lacking_nodes")
    # Blocks that hold all their leaves only lack nodes high up, so few levels are read.
    lowest = lacking.agg(F.min("level")).first()[0] or 0
    fetched = nodes.where(F.col("level") >= lowest).join(
        checked_broadcast(lacking), ["tree", "level", "idx"]).select(
            *[F.col(c).alias(c) for c in ("tree", "block", "level", "idx", "digest")])
    with_path = T.StructType([*placed.schema.fields, T.StructField("path", PATH)])
    return placed.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        _expand, with_path).drop("n_leaves", "block")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's ``digest`` and its ``path`` lead to."""
    return F.aggregate(path, digest, lambda own, step: F.sha2(F.concat(
        step["left"], own, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof, joined, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def dataset_manifest(docs: DataFrame, group_column: str = "lang",
                     keep: tuple[str, ...] = (), block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf, subroot, root and proof of every row of ``docs`` (doc_id, source, lang, n_chars, text).

    Rows are leaves in order of doc_id within their group; null is a group and
    comes first.  Rows with one doc_id follow each other by digest, so repeated
    rows are leaves of their own.  Null fields are hashed as such and an empty
    table gives no rows.  Of extra columns, only those named in ``keep`` ride
    along.  Columns: doc_id, digest, subroot, root, path (through the subroot
    up to the root) and the kept ones.
    """
    # Null first, then the groups by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column)), F.lit(""))
    # The texts are read once; dealing out the leaves looks at their digests twice.
    digests = saved(docs.select(
        tree.alias("tree"), "doc_id", digest_of(*[F.col(c) for c in LEAF_COLUMNS]).alias("digest"),
        F.struct(F.lit(0), *keep).alias("kept")), "digests")
    leaves = saved(numbered_leaves(digests, ["doc_id", "digest"]), "leaves")
    nodes, sizes = build_trees(leaves, block_levels), tree_sizes(leaves)
    tops = nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    subroots = saved(numbered_leaves(tops.select(
        F.lit("root").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"]), "subroots")
    upper = build_trees(subroots)
    root = upper.groupBy("tree").agg(F.max_by("digest", "level").alias("root"))
    groups = saved(prove(subroots, upper, tree_sizes(subroots)).join(root, "tree").select(
        F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root",
        F.col("path").alias("above")), "groups")
    return prove(leaves, nodes, sizes, block_levels).join(checked_broadcast(groups), "tree").select(
        "doc_id", "digest", "subroot", "root", F.concat("path", "above").alias("path"),
        *[F.col("kept")[c].alias(c) for c in keep])
