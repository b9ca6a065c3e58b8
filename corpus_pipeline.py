"""Prepare the documents of a folder for training: judge, deduplicate, redact, mix, encode.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and
returns a DataFrame; all but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from snapledger.llm.common import read_corpus_table, saved
from snapledger.llm.mixing import TARGETS, repeat_to_targets
from snapledger.llm.near_duplicates import keep_one_per_class
from snapledger.llm.quality import accepted_documents
from snapledger.llm.secret_scan import redact_secrets
from snapledger.llm.subwords import MODEL_FILE, encode_documents


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return accepted_documents(docs, read_corpus_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every class of near-duplicates."""
    return keep_one_per_class(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redact_secrets(docs, length_column="n_chars")


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that the languages get their target shares; none is dropped."""
    return repeat_to_targets(docs, TARGETS)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn the texts into piece ids."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result but the last is written once."""
    docs = read_corpus_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), f"stage_{name}")
    return STAGES[-1][1](spark, docs, root)
