"""Ranked search of a corpus, term at a time with a limited set of accumulators.

One pass reduces every document to the terms that any query asks for.  Then
each task ranks its documents for every query: it takes the query's terms from
the rarest to the commonest and adds their scores up per document.  As soon as
the terms still to come can't lift a new document above the k-th best partial
score, no new accumulators are opened; those that exist are still completed
exactly.  The tasks' short lists are merged per query.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.llm.common import read_corpus_table, saved

# A term is a run of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
# In UTF-8 every byte of a character beyond ASCII is 0x80 or more, so bytes tell terms apart.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))
# Queries ranked in one pass; more are ranked in further passes.
QUERIES_A_PASS = 5000
# A task ranks its documents in blocks of about this many postings.
BLOCK_POSTINGS = 2_000_000


def terms_of(text: bytes) -> list[bytes]:
    """The terms of UTF-8 ``text`` in order, with repeats."""
    return text.translate(TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]
                 ) -> Iterator[pa.RecordBatch]:
    """Per document: its number of terms, and how often it has each known term."""
    for batch in batches:
        n_terms, offsets, terms, counts = [], [0], [], []
        for text in batch.column("text").cast(pa.large_binary()):
            found = terms_of(text.as_py() or b"")
            n_terms.append(len(found))
            if found:
                for term, count in Counter(found).items():
                    if (number := numbers.get(term)) is not None:
                        terms.append(number)
                        counts.append(count)
            offsets.append(len(terms))
        ends = pa.array(offsets, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_terms, pa.int64()),
             pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
             pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
            ["doc_id", "n_terms", "terms", "counts"])


class _Block:
    """Postings of some documents: per term, which of them hold it and what it scores there."""

    def __init__(self, batches: list[pa.RecordBatch], weights: np.ndarray, n_docs: int, total: int):
        table = pa.Table.from_batches(batches)
        self.ids = table.column("doc_id").to_numpy()
        lengths = table.column("n_terms").to_numpy()
        held = pa.compute.list_value_length(table.column("terms")).to_numpy()
        docs = np.repeat(np.arange(len(self.ids)), held)
        terms = pa.compute.list_flatten(table.column("terms")).to_numpy()
        counts = pa.compute.list_flatten(table.column("counts")).to_numpy()
        # 64-bit integers throughout; every division rounds down.
        m = 25 + 75 * lengths * n_docs // total
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * m[docs]))
        order = np.lexsort((docs, terms))
        self.docs, self.scores = docs[order], scores[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.docs[part], self.scores[part]


def rank_block(block: _Block, query: list[tuple[int, int]], k: int, least: int,
               totals: np.ndarray, opened: np.ndarray) -> list[tuple[int, int]]:
    """(score, doc_id) of the ``k`` best documents of a block that score ``least`` or more.

    ``query`` holds (term, repeats) from the rarest term to the commonest.
    ``totals`` and ``opened`` are all zero, one entry per document, and are
    left so.
    """
    lists = [(*block.postings(term), repeats) for term, repeats in query]
    lists = [(docs, scores * repeats) for docs, scores, repeats in lists if len(docs)]
    # What all terms from here on can add to one document at most.
    bounds = np.cumsum([scores.max() for _, scores in lists][::-1])[::-1] if lists else []
    touched: list[np.ndarray] = []
    open_for_new, threshold = True, least
    for (docs, scores), bound in zip(lists, bounds):
        if open_for_new and touched and bound >= threshold:
            own = totals[np.concatenate(touched)]
            if len(own) >= k:
                threshold = max(threshold, int(np.partition(own, -k)[-k]))
        # A new document could only tie or exceed the k-th best with the bound in full.
        open_for_new = open_for_new and bound >= threshold
        if open_for_new:
            new = docs[~opened[docs]]
            opened[new] = True
            touched.append(new)
        else:
            kept = opened[docs]
            docs, scores = docs[kept], scores[kept]
        totals[docs] += scores
    if not touched:
        return []
    survivors = np.concatenate(touched)
    final = totals[survivors]
    totals[survivors], opened[survivors] = 0, False
    good = final >= max(least, 1)
    survivors, final = survivors[good], final[good]
    best = np.lexsort((block.ids[survivors], -final))[:k]
    return [(int(final[i]), int(block.ids[survivors[i]])) for i in best]


def _rank(batches: Iterator[pa.RecordBatch], queries: list[tuple[int, list[tuple[int, int]]]],
          weights: np.ndarray, n_docs: int, total: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of this task's documents for every query; blocks share what they found."""
    best: list[list[tuple[int, int]]] = [[] for _ in queries]

    def rank(rows: list[pa.RecordBatch]) -> None:
        block = _Block(rows, weights, n_docs, total)
        totals = np.zeros(len(block.ids), np.int64)
        opened = np.zeros(len(block.ids), bool)
        for i, (_, query) in enumerate(queries):
            least = best[i][-1][0] if len(best[i]) == k else 1
            found = rank_block(block, query, k, least, totals, opened)
            if found:
                best[i] = sorted(best[i] + found, key=lambda x: (-x[0], x[1]))[:k]

    waiting, size = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += len(batch.column("terms").flatten()) + batch.num_rows
        if size >= BLOCK_POSTINGS:
            rank(waiting)
            waiting, size = [], 0
    if waiting:
        rank(waiting)
    rows = [(query, doc, score) for (query, _), found in zip(queries, best) for score, doc in found]
    columns = zip(*rows) if rows else [()] * 3
    yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns],
                                     ["query", "doc_id", "score"])


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    A term found in df of N documents weighs floor(1000 ln((2N+2)/(2df+1))) and
    counts as often as the query repeats it; long documents need more
    occurrences for the same score.  Only scores above 0 count, and ties go to
    the smaller doc_id.  Null and empty texts have no terms.  A repeated row is
    a document of its own, a repeated query row gets its answers again.  Rows
    without a doc_id are counted but never found.  Extra columns are ignored.
    Columns: item_id, rank, doc_id, score.
    """
    n_passes = max(1, -(-queries.count() // QUERIES_A_PASS))
    out = None
    for number in range(n_passes):
        rows = queries.where(F.expr(f"pmod(xxhash64(item_id, text), {n_passes})") == number)
        found = _search(docs, [tuple(r) for r in rows.select("item_id", "text").collect()], k,
                        queries.schema["item_id"].dataType.simpleString())
        out = found if out is None else out.unionByName(found)
    return out


def _search(docs: DataFrame, queries: list[tuple], k: int, id_type: str) -> DataFrame:
    """``search`` for the (item_id, text) of one pass."""
    spark = docs.sparkSession
    counted = [Counter(terms_of((text or "").encode())) for _, text in queries]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    reduced = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _count_terms(batches, numbers),
        "doc_id long, n_terms long, terms array<int>, counts array<long>"), "term_counts")
    n_docs, total = reduced.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    # One row per term of the queries.
    frequency = dict(reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    df = np.array([frequency.get(i, 0) for i in range(len(numbers))], dtype=np.int64)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    rarest_first = [(i, sorted(((numbers[t], n) for t, n in terms.items()),
                               key=lambda x: (df[x[0]], x[0]))) for i, terms in enumerate(counted)]
    found = reduced.where("doc_id is not null and size(terms) > 0").mapInArrow(
        lambda batches: _rank(batches, rarest_first, weights, n_docs, total or 1, k),
        "query long, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)],
                                  f"query long, item_id {id_type}")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents of the ``documents`` table that match each benchmark item best."""
    return search(read_corpus_table(spark, root, "documents"),
                  read_corpus_table(spark, root, "benchmark"))
