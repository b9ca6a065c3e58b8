"""Ranked search equals scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from snapledger.llm.ranked_search import _Block, rank_block, search, terms_of
from tests.llm.rows import frame, odd_rows, prose, with_clashing_columns

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k=10):
    counted = [(doc_id, Counter(terms(text)), len(terms(text))) for doc_id, text in docs]
    n_docs = sum(n > 0 for _, _, n in counted)
    total = sum(n for _, _, n in counted)
    out = []
    for item, text in queries:
        scored = []
        for doc_id, held, n in counted:
            score = 0
            for term, repeats in Counter(terms(text)).items():
                if held[term]:
                    df = sum(term in h for _, h, _ in counted)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    m = 25 + 75 * n * n_docs // total
                    score += repeats * weight * (
                        1_000_000_000 * held[term] // (1000 * held[term] + 8 * m))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scored)[:k], start=1)]
    return sorted(out)


def test_odd_rows(spark):
    rows = odd_rows()
    queries = [(1, "the MIT License, mit"), (2, None), (3, "été \U0001F600 spam SPAM"), (4, "É"),
               (5, prose(1, 20)), (6, "no-such-word"), (7, "token secret line x a b")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    out = search(with_clashing_columns(frame(spark, rows)), with_clashing_columns(items))
    assert sorted(tuple(r) for r in out.collect()) == brute_force([r[:2] for r in rows], queries)
    assert search(frame(spark, []), items).count() == 0
    assert search(frame(spark, rows), items.limit(0)).count() == 0


def test_many_documents_and_ties(spark):
    docs = [(i, prose(i // 2, 5 + i % 40)) for i in range(600)]
    queries = [(i, prose(1000 + i, 30)) for i in range(20)]
    out = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                 spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert sorted(tuple(r) for r in out.collect()) == brute_force(docs, queries, k=7)


class WatchedFlags(np.ndarray):
    """Flags that remember how many of them were ever set."""

    n_set = 0

    def __setitem__(self, key, value):
        if value is True:
            WatchedFlags.n_set += len(key)
        super().__setitem__(key, value)


def test_a_common_term_opens_no_accumulators_once_it_can_not_win():
    held = [[0, 1] if i < 5 else [1] for i in range(1000)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(1000)), pa.array([10] * 1000), pa.array(held, pa.list_(pa.int32())),
         pa.array([[1] * len(h) for h in held], pa.list_(pa.int64()))],
        ["doc_id", "n_terms", "terms", "counts"])
    block = _Block([batch], np.array([5000, 1]), 1000, 10_000)
    totals, opened = np.zeros(1000, np.int64), np.zeros(1000, bool).view(WatchedFlags)
    found = rank_block(block, [(0, 1), (1, 1)], 3, 1, totals, opened)
    both = int(block.postings(0)[1][0] + block.postings(1)[1][0])
    assert found == [(both, 0), (both, 1), (both, 2)]
    assert WatchedFlags.n_set == 5
    assert not totals.any() and not opened.any()


def test_terms_are_bytes_of_letters():
    assert terms_of("Ab-9é\x85 ÉX_y".encode()) == [t.encode() for t in ("ab", "9é\x85", "Éx", "y")]
