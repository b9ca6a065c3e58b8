"""Fitted rates reach the target shares; held-out texts go to the right domain."""

from __future__ import annotations

from snapledger.llm.mixing import copies_at_rate, fit_mixture, repeat_to_targets
from pyspark.sql import functions as F
from tests.llm.rows import frame, prose, with_clashing_columns

TARGETS = {"en": 0.5, "de": 0.3, "mix": 0.2}
PARTS = {"en": "th er on an the ing", "de": "sch ü ung ei keit ch", "mix": "wo kya yi jo xa"}


def corpus():
    rows = []
    for i in range(300):
        lang = "en" if i % 10 < 7 else "de" if i % 10 < 9 else "mix"
        label = lang if i % 3 else None
        rows.append((i, prose(i, 40 + i % 50, PARTS[lang]), label, lang, None))
    return rows


def test_expected_tokens_match_the_targets(spark):
    out = fit_mixture(with_clashing_columns(frame(spark, corpus())), TARGETS)
    rows = out.collect()
    total = sum(r["tokens"] for r in rows)
    for domain, share in TARGETS.items():
        got = sum(r["rate"] * r["tokens"] * r[f"p_{domain}"] for r in rows) / total
        assert abs(got - share) < 0.002, domain
    truth = {r[0]: r[3] for r in corpus() if r[2] is None}
    right = [r[f"p_{truth[r['doc_id']]}"] > 0.5 for r in rows if r["doc_id"] in truth]
    assert sum(right) > 0.95 * len(right)


def test_odd_rows_and_empty_table(spark):
    out = fit_mixture(frame(spark), TARGETS).collect()
    assert len(out) == frame(spark).count() and all(r["rate"] >= 0 for r in out)
    assert fit_mixture(frame(spark, []), TARGETS).count() == 0


def test_copies_average_the_rate(spark):
    copies = spark.range(20_000).select(copies_at_rate(F.lit(1.3), F.col("id")).alias("c"))
    row = copies.agg(F.avg("c"), F.min("c"), F.max("c")).first()
    assert abs(row[0] - 1.3) < 0.02 and (row[1], row[2]) == (1, 2)


def test_repeats_reach_the_targets_and_drop_nothing(spark):
    docs = with_clashing_columns(frame(spark, corpus()))
    out = repeat_to_targets(docs, TARGETS)
    assert out.columns == docs.columns
    assert out.select("doc_id").distinct().count() == docs.count()
    total = fit_mixture(out, TARGETS).agg(F.sum("tokens")).first()[0]
    for domain, share in TARGETS.items():
        own = fit_mixture(out, TARGETS).agg(F.sum(F.col("tokens") * F.col(f"p_{domain}"))).first()
        assert abs(own[0] / total - share) < 0.03, domain
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_a_tiny_domain_is_repeated_up_to_the_limit_and_reported(spark, caplog):
    rows = [(i, prose(i, 60, PARTS["en"]), "en", "s", None) for i in range(300)]
    rows.append((900, prose(900, 60, PARTS["de"]), "de", "s", None))
    out = repeat_to_targets(frame(spark, rows), {"en": 0.5, "de": 0.5}, most_copies=7)
    assert out.where("doc_id = 900").count() == 7
    assert "domain de reaches" in caplog.text


def test_repeating_odd_rows(spark):
    docs = frame(spark)
    out = repeat_to_targets(docs, TARGETS)
    assert docs.exceptAll(out).count() == 0
    assert repeat_to_targets(frame(spark, []), TARGETS).count() == 0
