"""Secret spans against Python's regular expressions, entropy, and redaction.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import string
import time
from collections import Counter

from pyspark.sql import functions as F

from snapledger.llm.secret_scan import KINDS, redact_secrets, scan_secrets, window_entropy
from tests.llm.rows import FAKE_TOKEN, frame, odd_rows, with_clashing_columns

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")


def expected(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans)


def test_known_shapes_equal_a_direct_version(spark):
    out = scan_secrets(with_clashing_columns(frame(spark))).select("doc_id", "secrets.known")
    got = [(r[0], [(s["start"], s["kind"], s["end"]) for s in r[1]]) for r in out.collect()]
    assert sorted(got, key=str) == sorted(((r[0], expected(r[1])) for r in odd_rows()), key=str)


def test_window_entropy_equals_a_direct_version(spark):
    values = ["", "abc", "a" * 30, FAKE_TOKEN, "aB3" * 10, "Zx81kQ0pLm27VbNs93TrYw5u" * 2]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", window_entropy(F.col("v"))).collect()
    for value, entropy in got:
        windows = [value[i:i + 20] for i in range(len(value) - 19)]
        best = max((-sum(n / 20 * math.log2(n / 20) for n in Counter(w).values())
                    for w in windows), default=0)
        assert abs(entropy - best) < 1e-9, value


def test_random_strings_are_added_and_allowed_ones_are_not(spark):
    rows = [(1, "key Zx81kQ0pLm27VbNs93TrYw5u end", None, None, None),
            (2, "see example_Zx81kQ0pLm27VbNs93 and 123e4567-E89b-12d3-a456-426614174000",
             None, None, None),
            (3, "incomprehensibilities/antidisestablishmentarianism", None, None, None)]
    got = {r[0]: r[1] for r in scan_secrets(frame(spark, rows)).select(
        "doc_id", "secrets.added").collect()}
    assert [(s["start"], s["end"], KINDS[s["kind"]]) for s in got[1]] == [(4, 28, "entropy")]
    assert got[2] == got[3] == []


def test_short_random_keys_are_found_and_words_with_numbers_are_not(spark):
    draw, low = random.Random(5), string.ascii_lowercase + string.digits
    classes = ["0123456789ABCDEF", low, low.upper(), string.ascii_letters + string.digits]
    keys = [(c, "".join(draw.choices(letters, k=20)))
            for c, letters in enumerate(classes) for _ in range(1000)]
    keys = [(c, key) for c, key in keys if not key.isalpha() and not key.isdigit()]
    words = ["release_notes_2024/chapter12", "/2015/03/12/The-quick-brown-fox-jumps"]
    rows = [(c, f"see {key} end", None, None, None) for c, key in keys]
    rows += [(9, f"see {word} end", None, None, None) for word in words]
    found = Counter(r[0] for r in scan_secrets(frame(spark, rows)).where(
        (F.size("secrets.known") > 0) | (F.size("secrets.added") > 0)).select("doc_id").collect())
    for c, n in Counter(c for c, _ in keys).items():
        assert found[c] >= 0.98 * n, classes[c]
    assert found[9] == 0


def test_a_known_span_does_not_hide_the_rest_of_a_random_string(spark):
    secret = "Zx81kQ0pLm27VbNs93TrYw5uHc64JdGa0oRe18Xi"
    rows = [(1, f"a 1234567890123456789-{secret} b", None, None, None),
            (2, f"a token={secret} b", None, None, None),
            (3, f"a {FAKE_TOKEN} b", None, None, None)]
    docs = frame(spark, rows)
    added = {r[0]: [(s["start"], s["end"]) for s in r[1]] for r in scan_secrets(docs).select(
        "doc_id", "secrets.added").collect()}
    assert added == {1: [(2, 62)], 2: [], 3: []}
    assert {r["text"] for r in redact_secrets(docs).collect()} == {"a [SECRET] b"}


def test_redaction_keeps_rows_columns_and_the_other_text(spark):
    docs = frame(spark)
    out = redact_secrets(docs, length_column="n_chars")
    assert out.schema.names == docs.schema.names and out.count() == docs.count()
    got = {r["doc_id"]: r for r in out.collect() if r["doc_id"] in (0, 6, 12)}
    before = {r[0]: r[1] for r in odd_rows()}
    assert got[0]["text"] is None and got[6]["text"] == before[6]
    spans, text = expected(before[12]), before[12]
    first, last = spans[0], spans[-1]
    assert got[12]["text"].startswith(text[:first[0]] + "[SECRET]") and len(spans) == 3
    assert got[12]["text"].endswith(text[spans[1][2]:last[0]] + "[SECRET]" + text[last[2]:])
    assert got[12]["n_chars"] == len(got[12]["text"])
    assert redact_secrets(with_clashing_columns(docs)).count() == docs.count()


def test_a_list_of_100000_checksums_takes_seconds(spark):
    draw = random.Random(3)
    sums = [f"{draw.getrandbits(160):040x}" for _ in range(100_000)]
    text = "\n".join(f"{s}  \U0001F600 file{i}" for i, s in enumerate(sums))
    docs = frame(spark, [(1, text, None, None, None)])
    began = time.monotonic()
    row = scan_secrets(docs).select(F.size("secrets.known"), F.size("secrets.added")).first()
    clean = redact_secrets(docs).first()["text"]
    assert time.monotonic() - began < 60  # hours, if it grew with the square
    assert tuple(row) == (100_000, 0)
    assert clean == "\n".join(f"[SECRET]  \U0001F600 file{i}" for i in range(100_000))


def test_empty_table(spark):
    assert scan_secrets(frame(spark, [])).count() == 0
