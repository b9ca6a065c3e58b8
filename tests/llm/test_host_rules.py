"""Document measures against a direct version, and host verdicts."""

from __future__ import annotations

import re
from collections import Counter

from snapledger.llm.host_rules import judge_documents
from tests.llm.rows import frame, odd_rows, prose, with_clashing_columns


def expected(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside), failed)


def test_measures_equal_a_direct_version(spark):
    out = judge_documents(with_clashing_columns(frame(spark)))
    got = [tuple(r)[:1] + tuple(r)[1:7] for r in out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed").collect()]
    assert sorted(got, key=str) == sorted((expected(r[0], r[1]) for r in odd_rows()), key=str)
    assert not [r for r in out.collect() if r["base_failed"] and r["kept"]]


def test_a_host_that_mostly_fails_is_rejected_as_a_whole(spark):
    rows = [(i, "too short" if i % 10 else prose(i, 60), None, "bad", None) for i in range(200)]
    rows += [(1000 + i, prose(i, 60), None, f"good{i % 5}", None) for i in range(200)]
    rows += [(2000, "short", None, "tiny", None), (2001, prose(1, 60), None, "tiny", None)]
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(frame(spark, rows)).collect()}
    assert not any(kept[i] for i in range(200))
    assert all(kept[1000 + i] for i in range(200))


def test_empty_table(spark):
    assert judge_documents(frame(spark, [])).count() == 0
