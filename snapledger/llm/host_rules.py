"""Quality rules judged per document and per host.

Every document is measured against a few rules.  Hosts (sites, feeds, sources)
whose documents fail too often are rejected as a whole: the share of failing
documents is aggregated per host, shrunk towards the corpus with a beta prior
fitted to all hosts, and the verdict is joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.common import bind, read_corpus_table, saved, split_words, text_or_empty
from snapledger.session import checked_broadcast

SYMBOLS = "[#*$%&|<>]"
# A host is rejected when its shrunk failure rate exceeds this share.
MAX_HOST_FAILURE_RATE = 0.5
# Prior strength (in documents) is kept between these bounds.
PRIOR_STRENGTH = (2.0, 1000.0)
# Word positions take this many bits, enough for texts of 16 million words.
POSITION_BITS = 24


def repeated_window_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more in ``words``.

    Every window becomes one number: 40 bits of its hash above 24 bits of
    its position.  Sorting these numbers makes equal windows neighbours, so the work is linear
    in the text apart from the sort.  Neighbours with equal hashes are
    compared word for word.
    """
    packed = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.shiftleft(
            F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), POSITION_BITS
        ).bitwiseOR(i))

    def position(x: Column) -> Column:
        return x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")

    def same_words(a: Column, b: Column) -> Column:
        return F.slice(words, a + 1, F.lit(3)) == F.slice(words, b + 1, F.lit(3))

    def repeated_positions(ordered: Column) -> Column:
        pairs = F.transform(ordered, lambda x, i: F.when(
            F.shiftright(x, POSITION_BITS)
            == F.shiftright(F.get(ordered, i + 1), POSITION_BITS),
            F.array(position(x), position(F.get(ordered, i + 1)))))
        equal = F.filter(F.array_compact(pairs), lambda pair: same_words(
            F.get(pair, F.lit(0)), F.get(pair, F.lit(1))))
        return F.sort_array(F.array_distinct(F.flatten(equal)))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda p, i: F.least(
                F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    return bind(bind(F.sort_array(packed), repeated_positions), covered)


def duplicate_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def measure(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """The rule measures of every document, and ``failed`` where any rule fails.

    A document fails when it is short (under 50 words), repetitive (more than
    half of its words lie in repeated 3-word windows), when symbols outnumber
    a fifth of its words, or when repeated lines outnumber 30.
    """
    text = text_or_empty(text_column)
    words = bind(split_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).cast("long").alias("n_repeat_words")))
    measured = docs.select(
        F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"),
        words.alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        duplicate_lines(text).cast("long").alias("n_dup_lines"))
    base_failed = ((F.col("w.n_words") < 50)
                   | (100 * F.col("w.n_repeat_words") > 50 * F.col("w.n_words")))
    return measured.select(
        "doc_id", "host", F.col("w.n_words").alias("n_words"),
        F.col("w.word_chars").alias("word_chars"), "n_symbols", "n_dup_lines",
        F.col("w.n_repeat_words").alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (base_failed | (5 * F.col("n_symbols") > F.col("w.n_words"))
         | (F.col("n_dup_lines") > 30)).alias("failed"))


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the corpus failure rate; its strength comes from how
    much the hosts' own rates differ (method of moments).  Only these few
    sums reach the driver.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("host_docs"),
        F.sum(F.col("failed").cast("long")).alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    total = hosts.agg(
        F.sum("host_docs").alias("docs"), F.sum("host_failures").alias("failures"),
        F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance"),
        F.avg(1 / F.col("host_docs")).alias("inverse_size")).first()
    prior = total["failures"] / total["docs"] if total["docs"] else 0.0
    low, high = PRIOR_STRENGTH
    # The variance of observed rates holds sampling noise, which is taken off first.
    noise = prior * (1 - prior) * (total["inverse_size"] or 0.0)
    between = (total["variance"] or 0.0) - noise
    strength = high if between <= 0 else min(high, max(low, prior * (1 - prior) / between - 1))
    shrunk = (F.col("host_failures") + prior * strength) / (F.col("host_docs") + strength)
    return hosts.withColumn("host_failure_rate", shrunk)


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    host_column: str = "source") -> DataFrame:
    """Rule measures and verdict of every document (one row out per row in).

    ``kept`` is false when the document itself fails a rule or its host is
    rejected.  Null texts count as empty; documents without a host form one
    group that is measured but never rejected as a host; repeated ids are
    judged row by row.
    Other columns of ``docs`` are ignored.
    """
    measured = saved(measure(docs, id_column, text_column, host_column), "document_measures")
    hosts = host_failure_rates(measured).where(F.col("host").isNotNull())
    judged = measured.join(
        checked_broadcast(hosts.select("host", "host_failure_rate")), "host", "left")
    rejected = F.coalesce(F.col("host_failure_rate") > MAX_HOST_FAILURE_RATE, F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("failed") & ~rejected).alias("kept"),
        "host_failure_rate", rejected.alias("host_rejected"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return judge_documents(read_corpus_table(spark, root, "documents"))
