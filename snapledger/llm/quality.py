"""Document quality by hierarchical empirical Bayes.

A classifier judges each document by its own text.  Pages of one section of a
site tend to be alike, so the mean quality of the section and of its host
shift the verdict.  Means of sparse sections are shrunk towards their host,
and those of sparse hosts towards the whole corpus.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.common import bind, read_corpus_table, saved, split_words, text_or_empty
from snapledger.llm.logistic import fit_logistic, labelled_sample
from snapledger.session import checked_broadcast

# Labelled documents that teach the classifier, at most.
FIT_ROWS = 20_000
# Documents below this probability of being good are rejected.
MIN_QUALITY = 0.3
# How many documents the prior of a host or section counts as, at least and at most.
PRIOR_STRENGTH = (5.0, 1000.0)


def text_features(text: Column) -> Column:
    """What tells junk from prose, as an array of doubles between 0 and about 3."""
    def features(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1)).cast("double")
        return F.array(
            F.least(F.lit(3.0), F.regexp_count(text, F.lit(r"[#*$%&|<>!{}\\^~]")) / n),
            F.least(F.lit(3.0), F.regexp_count(text, F.lit(r"\p{Lu}")) / n),
            F.size(F.array_distinct(words)) / n,
            F.log10(n + 1) / 2)
    return bind(split_words(text), features)


def learn_quality(docs: DataFrame, labels: DataFrame, text_column: str = "text") -> list[float]:
    """Weights of the document classifier, from at most ``FIT_ROWS`` labelled documents."""
    sample = labelled_sample(docs.select("doc_id", text_column), labels.select(
        "doc_id", "quality"), "quality", FIT_ROWS)
    rows = sample.select("label", text_features(text_or_empty(text_column))).collect()
    if not rows:
        return [0.0]
    x = np.array([r[1] for r in rows], dtype=float).reshape(len(rows), -1)
    return fit_logistic(x, np.array([r[0] for r in rows])).tolist()


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, prior: float) -> float:
    """How many documents a group's prior counts for: many when the groups hardly differ."""
    mean = F.col("good") / F.col("n")
    row = groups.agg(F.avg((mean - prior) ** 2).alias("spread"),
                     F.avg(1 / F.col("n")).alias("noise")).first()
    between = (row["spread"] or 0.0) - prior * (1 - prior) * (row["noise"] or 0.0)
    low, high = PRIOR_STRENGTH
    return high if between <= 0 else min(high, max(low, prior * (1 - prior) / between - 1))


def section_evidence(scored: DataFrame) -> DataFrame:
    """Per (host, section): how far its shrunk mean quality shifts a document's log odds.

    ``scored`` has host, section and p.  Only counts and sums are grouped, so
    a host with a third of all documents is one row per task.
    """
    sections = saved(scored.groupBy("host", "section").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("good")), "section_quality")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n"), F.sum("good")).first()
    prior = min(0.999, max(0.001, total[1] / total[0])) if total[0] else 0.5
    host_k, section_k = _strength(hosts, prior), _strength(sections, prior)
    host_mean = (F.col("good") + host_k * prior) / (F.col("n") + host_k)
    shrunk = sections.join(hosts.select(
        F.col("host").alias("of"), host_mean.alias("host_mean")),
        F.col("host").eqNullSafe(F.col("of")))
    mean = (F.col("good") + section_k * F.col("host_mean")) / (F.col("n") + section_k)
    bounded = F.greatest(F.lit(0.001), F.least(F.lit(0.999), mean))
    return shrunk.select("of", F.col("section").alias("of_section"),
                         (_logit(bounded) - math.log(prior / (1 - prior))).alias("shift"))


def score_quality(docs: DataFrame, labels: DataFrame, text_column: str = "text",
                  host_column: str = "source", section_column: str = "lang") -> DataFrame:
    """(row, quality, shift, accepted) per document; ``row`` holds all its columns.

    ``quality`` is the probability that the document is good.  Null and empty
    texts are never accepted.  Documents without host or section form groups
    of their own.  Without any label all texts get even odds and are accepted.
    """
    weights = learn_quality(docs, labels, text_column)

    def evidence(f: Column) -> Column:
        return sum((F.get(f, F.lit(i)) * w for i, w in enumerate(weights[1:])), F.lit(weights[0]))

    text = text_or_empty(text_column)
    logit = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), bind(text_features(text), evidence)))
    scored = docs.select(F.struct("*").alias("row"), text.alias("text"),
                         F.col(host_column).alias("host"), F.col(section_column).alias("section"),
                         logit.alias("logit"))
    shifts = section_evidence(scored.select(
        "host", "section", (1 / (1 + F.exp(-F.col("logit")))).alias("p")))
    joined = scored.join(
        checked_broadcast(shifts), F.col("host").eqNullSafe(F.col("of"))
        & F.col("section").eqNullSafe(F.col("of_section")), "left")
    quality = 1 / (1 + F.exp(-(F.col("logit") + F.col("shift"))))
    return joined.select("row", quality.alias("quality"), "shift", (
        F.col("text").rlike(r"\S") & (quality >= MIN_QUALITY)).alias("accepted"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are good enough, with their columns."""
    return score_quality(docs, labels).where("accepted").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of the ``documents`` table."""
    docs = read_corpus_table(spark, root, "documents")
    scored = score_quality(docs, read_corpus_table(spark, root, "labels"))
    return scored.select("row.doc_id", "quality", "shift", F.col("accepted").alias("kept"))
