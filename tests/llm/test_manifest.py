"""Trees and proofs equal a plain recursive version; proofs notice any change."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from snapledger.llm.manifest import (build_trees, dataset_manifest, digest_of, folded, prove,
                                     siblings, tree_sizes)
from tests.llm.rows import frame, odd_rows, with_clashing_columns


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}"
                     for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(digests: list[str]) -> tuple[str, list[str]]:
    """Root of a tree and, per leaf, its siblings' digests joined from the leaf up."""
    level, at = digests, list(range(len(digests)))
    proofs = [""] * len(digests)
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for i, place in enumerate(at):
            run = runs[place // 8]
            proofs[i] += "".join(run[:place % 8] + run[place % 8 + 1:])
        level, at = [h("".join(run)) for run in runs], [place // 8 for place in at]
    return level[0], proofs


def check(rows, out):
    groups: dict[bytes, list] = {}
    for row in rows:
        groups.setdefault(b"" if row[2] is None else b"=" + row[2].encode(), []).append(row)
    trees = []
    for key in sorted(groups):
        members = sorted(groups[key], key=lambda r: (r[0] is not None, r[0], leaf(r)))
        trees.append(([r[0] for r in members], [leaf(r) for r in members]))
    subroots = [plain_tree(leaves) for _, leaves in trees]
    root, above = plain_tree([s[0] for s in subroots])
    expected = sorted(
        ((i, d, subroot, root, proof + up) for (ids, leaves), (subroot, proofs), up
         in zip(trees, subroots, above) for i, d, proof in zip(ids, leaves, proofs)), key=str)
    got = out.select("doc_id", "digest", "subroot", "root", siblings(F.col("path")).alias("s"),
                     (folded(F.col("digest"), F.col("path")) == F.col("root")).alias("ok")).collect()
    assert all(r.ok for r in got)
    assert sorted((tuple(r)[:5] for r in got), key=str) == expected


# Blocks of 8 leaves, so that a small tree needs several rounds and fetches nodes.
SMALL = {"block_levels": 1}


def test_odd_rows_in_one_block(spark):
    rows = odd_rows()
    check(rows, dataset_manifest(with_clashing_columns(frame(spark, rows))))
    assert dataset_manifest(frame(spark, [])).count() == 0


def test_trees_of_many_blocks(spark):
    rows = [(i * 3, f"text {i}", "en" if i % 7 else None, "s", i) for i in range(300)]
    rows += [(5000, "alone", "xx", None, None)]
    check(rows, dataset_manifest(frame(spark, rows), **SMALL))


def test_some_leaves_fetch_only_what_they_lack(spark):
    digests = [h(str(i)) for i in range(200)]
    leaves = spark.createDataFrame([("t", i, d) for i, d in enumerate(digests)],
                                   "tree string, idx long, digest string")
    nodes, sizes = build_trees(leaves, **SMALL), tree_sizes(leaves)
    some = prove(leaves.where("idx in (0, 1, 77, 199)"), nodes, sizes, **SMALL)
    root, proofs = plain_tree(digests)
    got = {r.idx: (r.s, r.root) for r in some.select(
        "idx", siblings(F.col("path")).alias("s"), folded(F.col("digest"), F.col("path")).alias("root"))
        .collect()}
    assert got == {i: (proofs[i], root) for i in (0, 1, 77, 199)}
    changed = some.select(folded(F.sha2(F.lit("x"), 256), F.col("path")).alias("root")).collect()
    assert all(r.root != root for r in changed)


def test_digests_count_bytes(spark):
    row = spark.createDataFrame([(7, "é", None)], "a long, b string, c string").select(
        digest_of(F.col("a"), F.col("b"), F.col("c")).alias("d")).first()
    assert row.d == h("1:72:é-")
