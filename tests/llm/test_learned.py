"""Quality and toxicity: accuracy on made-up documents that did not teach the models."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapledger.llm.quality import accepted_documents, score_quality
from snapledger.llm.toxicity import learn_toxicity, score_toxicity
from tests.llm.rows import frame, prose, with_clashing_columns


def junk(seed):
    return " ".join(w + "$$$" for w in prose(seed, 60).split())


def test_quality_keeps_prose_and_rejects_junk(spark):
    rows = [(i, junk(i) if i % 4 == 0 else prose(i, 60), "en", f"s{i % 3}", None)
            for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)],
                                   "doc_id long, quality int")
    docs = with_clashing_columns(frame(spark, rows))
    kept = accepted_documents(docs, labels)
    assert kept.schema.names == docs.schema.names
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(400) if i % 4}
    odd = score_quality(frame(spark), labels)
    assert odd.count() == frame(spark).count()
    assert not odd.where("accepted").where("trim(coalesce(row.text, '')) = ''").count()
    assert score_quality(frame(spark, []), labels).count() == 0
    assert accepted_documents(frame(spark, rows[:8]), labels.where("false")).count() == 8


def test_a_bad_section_lowers_doubtful_documents(spark):
    rows = [(i, junk(i) if i % 10 else prose(i, 60), "en", "bad", None) for i in range(200)]
    rows += [(200 + i, prose(i, 60), "en", "good", None) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0 or i >= 200)) for i in range(0, 400, 3)],
                                   "doc_id long, quality int")
    shift = {r[0]: r[1] for r in score_quality(frame(spark, rows), labels).select(
        "row.source", "shift").distinct().collect()}
    assert shift["bad"] < 0 < shift["good"]


def test_toxicity_of_held_out_documents(spark):
    # "zorgle" and words that begin with "blart" stand for insults here.
    def text(i):
        bad = ["zorgle", f"blart{'xyz'[i % 3]}o", f"blartu{i % 7}"][i % 3]
        return f"{prose(i, 80)} {bad if i % 5 == 0 else ''} {prose(i + 9999, 40)}"
    rows = [(i, text(i), None, None, None) for i in range(600)]
    sample = frame(spark, rows[:400]).select("text", (F.col("doc_id") % 5 == 0).cast(
        "double").alias("label"))
    model = learn_toxicity(sample)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(
        with_clashing_columns(frame(spark, rows[400:])), *model).collect()}
    right = [(scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)]
    assert sum(right) >= 195
    odd = score_toxicity(frame(spark), *model).collect()
    assert len(odd) == frame(spark).count() and all(0 <= r["score"] <= 1 for r in odd)
    assert score_toxicity(frame(spark, []), *learn_toxicity(sample.where("false"))).count() == 0
