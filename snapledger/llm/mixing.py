"""Mixing a corpus to target domain weights.

Documents belong to domains softly: a classifier learned from labelled rows
gives each one a posterior over the domains.  Nonnegative document rates are
then fitted by projected gradient descent, so that the expected tokens of
every domain match its target share.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.common import bind, read_corpus_table, saved, text_or_empty

# Groups of characters whose frequencies tell the domains apart, as patterns; all
# other characters form one more group.
LETTER_GROUPS = ["[äöüßÄÖÜ]", "[éèêçàùœÉÈÊÇÀ]", "[ñíóúáÑÍÓÚÁ¿¡]", "[wW]", "[yY]", "[kK]"]
# Characters of evidence that a document may bring; a longer one is no more certain.
EVIDENCE = 100.0
# Posteriors are rounded to multiples of 1/GRID, so that equal ones can be fitted together.
GRID = 32
STEPS = 30
TOLERANCE = 1e-4
# Shares of the languages in the mixed corpus.
TARGETS = {"en": 0.55, "fr": 0.17, "de": 0.17, "es": 0.11}
# A document is repeated at most this often; a domain too small for its share stays below it.
MOST_COPIES = 16

log = logging.getLogger(__name__)


def letter_counts(text: Column) -> Column:
    """How many characters of ``text`` fall into each of ``LETTER_GROUPS``, then all others."""
    counts = F.array(*[F.regexp_count(text, F.lit(group)) for group in LETTER_GROUPS])
    return bind(counts, lambda c: F.array_append(
        c, F.length(text) - F.aggregate(c, F.lit(0), lambda a, x: a + x)))


def token_count(text: Column) -> Column:
    """Tokens of ``text``: one more than its blanks and line ends, none for an empty text."""
    blanks = 2 * F.length(text) - sum(
        F.length(F.replace(text, F.lit(c), F.lit(""))) for c in (" ", "\n"))
    return F.when(text == "", 0).otherwise(blanks + 1).cast("long")


def learn_domains(measured: DataFrame, domains: list[str]) -> dict[str, list[float]]:
    """Log frequencies of the letter groups per domain, preceded by the log prior.

    One aggregation over all labelled rows; a row per domain reaches the driver.
    """
    sums = [F.sum(F.get("letters", F.lit(i))).alias(f"s{i}") for i in range(len(LETTER_GROUPS) + 1)]
    rows = (measured.where(F.col("label").isin(*domains)).groupBy("label")
            .agg(F.count(F.lit(1)).alias("n"), *sums).collect())
    seen = {r["label"]: r for r in rows}
    n_docs = sum(r["n"] for r in rows)
    model = {}
    for domain in domains:
        row = seen.get(domain)
        counts = [(row[f"s{i}"] if row else 0) + 1.0 for i in range(len(LETTER_GROUPS) + 1)]
        prior = ((row["n"] if row else 0) + 1.0) / (n_docs + len(domains))
        model[domain] = [math.log(prior)] + [math.log(c / sum(counts)) for c in counts]
    return model


def domain_posteriors(letters: Column, model: dict[str, list[float]]) -> Column:
    """Posterior over the model's domains, in its order, rounded to 1/GRID and summing to 1."""
    def score(weights: list[float], scale: Column) -> Column:
        evidence = F.lit(0.0)
        for i, w in enumerate(weights[1:]):
            evidence = evidence + F.get(letters, F.lit(i)) * F.lit(w)
        return F.lit(weights[0]) + evidence * scale

    total = F.greatest(F.aggregate(letters, F.lit(0), lambda a, x: a + x), F.lit(1))
    scores = bind(F.least(F.lit(1.0), EVIDENCE / total), lambda scale: F.array(
        *[score(w, scale) for w in model.values()]))
    odds = bind(scores, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
    def total_of(a: Column) -> Column:
        return F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    rounded = bind(odds, lambda o: F.transform(o, lambda x: F.round(x / total_of(o) * GRID)))
    return bind(rounded, lambda r: F.transform(r, lambda x: x / total_of(r)))


def fit_rates(cells: DataFrame, targets: list[float]) -> DataFrame:
    """Add ``rate`` to ``cells`` (posterior, tokens) by projected gradient descent.

    Minimises the squared difference between the expected tokens of every
    domain and its target, over rates >= 0 that start at 1.  A step moves the
    rate of a posterior along the domains' gaps, scaled by how the tokens of
    the domains overlap, and projects it back to 0 where it turns negative.
    Every step is one aggregation of the cells; only sums per pair of domains
    reach the driver, and the steps so far are an expression of the posterior.
    """
    domains = range(len(targets))
    p = [F.get("posterior", F.lit(d)) for d in domains]
    tokens = cells.agg(F.sum("tokens")).first()[0] or 0
    wanted = np.array(targets) / sum(targets)
    moves: list[list[float]] = []

    def rate() -> Column:
        if not moves:
            return F.lit(1.0)
        history = F.array(*[F.array(*[F.lit(x) for x in move]) for move in moves])
        return F.aggregate(history, F.lit(1.0), lambda r, move: F.greatest(
            F.lit(0.0), r - sum((F.get(move, F.lit(d)) * p[d] for d in domains), F.lit(0.0))))

    for _ in range(STEPS if tokens else 0):
        weighted = cells.select(
            (F.col("tokens") / F.lit(float(tokens))).alias("w"), rate().alias("r"),
            *[p[d].alias(f"p{d}") for d in domains])
        free = F.when(F.col("r") > 0, F.col("w")).otherwise(0.0)
        sums = weighted.agg(
            *[F.sum(F.col("w") * F.col("r") * F.col(f"p{d}")) for d in domains],
            *[F.sum(free * F.col(f"p{a}") * F.col(f"p{b}")) for a in domains for b in domains]
        ).first()
        gaps = np.array(sums[:len(targets)]) - wanted
        if np.abs(gaps).max() < TOLERANCE:
            break
        overlap = np.array(sums[len(targets):]).reshape(len(targets), -1)
        # The ridge keeps the step short for a domain that hardly any document can supply.
        step = np.linalg.solve(overlap + 1e-4 * np.eye(len(targets)), gaps)
        moves.append(step.tolist())
    return cells.withColumn("rate", rate())


def _fitted(docs: DataFrame, targets: dict[str, float], id_column: str, text_column: str,
            label_column: str) -> tuple[DataFrame, dict[str, list[float]], DataFrame]:
    """Posteriors of all documents, the classifier, and (posterior, tokens, rate) cells."""
    text = text_or_empty(text_column)
    measured = saved(docs.select(
        F.col(id_column).alias("doc_id"), F.col(label_column).cast("string").alias("label"),
        F.xxhash64(text).alias("text_hash"),
        token_count(text).alias("tokens"),
        letter_counts(text).alias("letters")), "letter_counts")
    model = learn_domains(measured, list(targets))
    soft = saved(measured.select("doc_id", "text_hash", "tokens", domain_posteriors(
        F.col("letters"), model).alias("posterior")), "domain_posteriors")
    cells = saved(soft.groupBy("posterior").agg(F.sum("tokens").alias("tokens")).coalesce(1),
                  "posterior_cells")
    return soft, model, fit_rates(cells, list(targets.values()))


def fit_mixture(docs: DataFrame, targets: dict[str, float], id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "lang") -> DataFrame:
    """Domain posteriors and sampling rate of every document (one row out per row in).

    Rows whose ``label_column`` names a target domain teach the classifier;
    every row is then classified by its text.  Null and empty texts get the
    prior and no tokens.  The corpus times the rates has the target shares.
    A target domain that no document can supply stays below its share.
    """
    soft, _, cells = _fitted(docs, targets, id_column, text_column, label_column)
    # At most one cell per point of the posterior grid, so the table is bounded.
    return soft.join(F.broadcast(cells.select("posterior", "rate")), "posterior").select(
        "doc_id", "text_hash", "tokens",
        *[F.get("posterior", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(targets)], "rate")


def expected_shares(cells: DataFrame, rate: Column, domains: list[str]) -> dict[str, float]:
    """Share of every domain in the tokens of ``cells`` (posterior, tokens) taken at ``rate``."""
    mass = F.col("tokens") * rate
    sums = cells.agg(*[F.sum(mass * F.get("posterior", F.lit(i))) for i in range(len(domains))])
    values = [x or 0.0 for x in sums.first()]
    return {d: v / (sum(values) or 1.0) for d, v in zip(domains, values)}


def repeat_to_targets(docs: DataFrame, targets: dict[str, float], id_column: str = "doc_id",
                      text_column: str = "text", label_column: str = "lang",
                      most_copies: int = MOST_COPIES) -> DataFrame:
    """``docs`` with documents repeated so that the domains get their target shares.

    No document is dropped: the fitted rates are scaled so that the least one
    is 1.  No document appears more than ``most_copies`` times; shares that are
    missed by over 0.01 for that reason are logged as a warning.  Every row looks
    up its rate by the posterior of its own text, so no text is shuffled.
    Repeated input rows are repeated alike, an empty table stays empty, and
    extra columns ride along.
    """
    _, model, cells = _fitted(docs, targets, id_column, text_column, label_column)
    least = cells.where("rate > 0").agg(F.min("rate")).first()[0] or 1.0
    scaled = F.least(F.greatest(F.round(F.col("rate") / least, 9), F.lit(1.0)),
                     F.lit(float(most_copies)))
    total = sum(targets.values())
    for domain, share in expected_shares(cells, scaled, list(targets)).items():
        if share < targets[domain] / total - 0.01:
            log.warning("domain %s reaches %.3f of the tokens; its target is %.3f",
                        domain, share, targets[domain] / total)
    # At most one cell per point of the posterior grid, so the table is bounded.
    rates = F.broadcast(cells.select("posterior", scaled.alias("rate")))
    text = text_or_empty(text_column)
    placed = docs.select(
        F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text).alias("hash"),
        domain_posteriors(letter_counts(text), model).alias("posterior"))
    copies = copies_at_rate(F.coalesce("rate", F.lit(1.0)), F.col("id"), F.col("hash"))
    return placed.join(rates, "posterior", "left").select(
        "row", F.explode(F.sequence(F.lit(1), copies)).alias("copy")).select("row.*")


def copies_at_rate(rate: Column, *key: Column, seed: int = 0) -> Column:
    """A whole number of copies that is ``rate`` on average, fixed by ``key`` and ``seed``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mixture_rates(spark: SparkSession, root: str) -> DataFrame:
    """Fit rates that mix the ``documents`` table to the language shares of ``TARGETS``."""
    mixed = fit_mixture(read_corpus_table(spark, root, "documents"), TARGETS)
    return mixed.withColumn("copies", copies_at_rate(
        F.col("rate"), F.col("doc_id"), F.col("text_hash"))).drop("text_hash")
