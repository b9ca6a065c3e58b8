"""Toxicity by weak supervision.

Words and word beginnings that are commoner in toxic documents become voters.
A generative label model estimates how often each voter fires on toxic and on
other documents, discounts voters that fire together, and turns the votes of
a document into a probability.  A linear classifier learns from these.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.common import read_corpus_table, text_or_empty
from snapledger.llm.logistic import fit_logistic, labelled_sample

# Labelled documents that teach the model, at most; and voters, at most.
FIT_ROWS = 20_000
VOTERS = 400
PREFIXES = (4, 5, 6, 7, 8)
WORD = re.compile(r"\w+")


def word_features(word: str) -> list[str]:
    """The lexicon entry of a word and the patterns ("begins with ...") that it meets."""
    return [word] + [word[:n] + "*" for n in PREFIXES if len(word) > n]


def _text_features(text: str) -> set[str]:
    return {f for word in set(WORD.findall(text.lower())) for f in word_features(word)}


def choose_voters(sample: DataFrame) -> list[str]:
    """The features that speak most clearly for toxicity in ``sample`` (text, label)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label > 0.5)].update(_text_features(text))
            names = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"feature": names, "toxic": [seen[1][f] for f in names],
                                "other": [seen[0][f] for f in names]})

    sizes = sample.groupBy((F.col("label") > 0.5).alias("toxic")).count().collect()
    n = {r["toxic"]: r["count"] for r in sizes}
    counts = sample.select("text", "label").mapInPandas(
        count, "feature string, toxic long, other long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Log odds over their standard error.
    odds = F.log((F.col("toxic") + 0.5) * (n.get(False, 0) + 1.0)
                 / ((F.col("other") + 0.5) * (n.get(True, 0) + 1.0)))
    clear = odds / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    rows = (counts.where((F.col("toxic") >= 3) & (odds > 1.5)).withColumn("clear", clear)
            .where("clear > 2.5").orderBy(F.desc("clear"), "feature").limit(VOTERS).collect())
    return [r["feature"] for r in rows]


def label_model(votes: np.ndarray, labels: np.ndarray, steps: int = 20) -> np.ndarray:
    """Probability that each document is toxic, given its votes and its uncertain label.

    Expectation maximisation of a model in which every voter fires at one rate
    on toxic documents and at another on the rest.  The label counts as a
    further voter of fixed accuracy.  Voters correlate, as "idio*" fires with
    "idiot": a vote counts less the more other votes it is correlated with.
    """
    spread = votes - votes.mean(axis=0)
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    correlation = np.abs((spread / scale).T @ (spread / scale))
    share = 1 / np.maximum(1, np.where(correlation > 0.2, correlation, 0).sum(axis=0))
    own = np.where(labels > 0.5, np.log(0.95 / 0.02), np.log(0.05 / 0.98))
    belief = np.where(labels > 0.5, 0.95, 0.02)
    for _ in range(steps):
        fires = (belief @ votes + 0.1) / (belief.sum() + 1)
        false = ((1 - belief) @ votes + 0.1) / ((1 - belief).sum() + 1)
        evidence = votes @ (share * np.log(fires / false)) + (1 - votes) @ (
            share * np.log((1 - fires) / (1 - false)))
        rate = belief.mean()
        belief = 1 / (1 + np.exp(-np.clip(evidence + own + np.log(rate / (1 - rate)), -30, 30)))
    return belief


def learn_toxicity(sample: DataFrame) -> tuple[float, dict[str, float]]:
    """Constant and feature weights of the classifier, from ``sample`` (text, label)."""
    voters = choose_voters(sample)
    place = {v: i for i, v in enumerate(voters)}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "hits": [
                sorted(place[f] for f in _text_features(t) if f in place) for t in batch["text"]]})

    rows = sample.select("text", "label").mapInPandas(vote, "label double, hits array<int>"
                                                      ).collect()
    if not rows:
        return -3.0, {}
    votes = np.zeros((len(rows), len(voters)))
    for i, row in enumerate(rows):
        votes[i, row["hits"]] = 1
    belief = label_model(votes, np.array([r["label"] for r in rows]))
    weights = fit_logistic(votes, belief, penalty=0.3)
    return float(weights[0]), {v: float(w) for v, w in zip(voters, weights[1:])}


def score_toxicity(docs: DataFrame, constant: float, weights: dict[str, float],
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) of every document; null texts count as empty."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            scores = []
            for text in batch["text"]:
                hits: set[str] = set()
                for word in set(WORD.findall(text.lower())):
                    found = known.get(word)
                    if found is None:
                        found = tuple(f for f in word_features(word) if f in weights)
                        if len(known) < 500_000:  # only bounds the memory of the lookup
                            known[word] = found
                    if found:
                        hits.update(found)
                total = constant + sum(weights[f] for f in sorted(hits))
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    rows = docs.select(F.col(id_column).cast("string").alias("doc_id"),
                       text_or_empty(text_column).alias("text"))
    scored = rows.mapInPandas(score, "doc_id string, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType))


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that never teaches the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learned outside the held-out fifth."""
    docs = read_corpus_table(spark, root, "documents")
    labels = read_corpus_table(spark, root, "labels").where(~held_out()).select("doc_id", "toxic")
    sample = labelled_sample(docs.select("doc_id", text_or_empty("text").alias("text")),
                             labels, "toxic", FIT_ROWS)
    scored = score_toxicity(docs, *learn_toxicity(sample))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
