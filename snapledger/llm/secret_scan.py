"""Secret scanning: known credential shapes, and random-looking strings by entropy.

Known shapes are found by pattern.  Other candidates are long runs of code
characters; a window slides over each one and the Shannon entropy of its
characters is kept up to date from running counts.  A candidate whose best
window is as random as its character class allows is reported unless an
allow-list pattern explains it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.common import bind, read_corpus_table, running, text_or_empty

# Kinds in report order, with the pattern of each.
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "entropy"]
MIN_VALUE = 12  # characters an assigned value must have

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Least entropy (bits a character) of the best window, per character class: 99% of the random
# windows over 16, 36 and 62 characters reach it.
ENTROPY_BY_CLASS = [(r"^[0-9a-fA-F]+$", 2.9), (r"^[0-9A-Z+/_=-]+$|^[0-9a-z+/_=-]+$", 3.4),
                    (r"^.+$", 3.64)]
# Strings that look random but are no secrets: numbers, plain words, identifiers
# joined from words, paths of words and short numbers, UUIDs, and placeholders.
ALLOWED = (r"^[0-9+/_=-]+$|^[A-Za-z+/_=-]+$|^([A-Za-z]+[0-9]{0,4}[/_=-]+)+[A-Za-z]*[0-9]{0,4}$"
           r"|^[/_=-]*(([A-Z]?[a-z]+[0-9]{0,4}|[0-9]{1,4})([/_=-]+|$))+$"
           r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           r"|(?i:example|sample|placeholder|dummy|xxxx)")
REPLACEMENT = "[SECRET]"
SPAN = "struct<start:int,kind:int,end:int,value:string>"
PIECE = 1000


def _places(text: Column, pattern: str, kind: int, value_group: int = 0,
            min_value: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``: start, end, kind, value.

    Splitting on the pattern gives the text between the matches; the lengths
    of both add up to the positions (in code points).
    """
    def located(parts: Column) -> Column:
        def step(at: Column, pair: Column) -> tuple[Column, Column]:
            begin = at + F.length(pair["gaps"])
            end = begin + F.length(pair["hits"])
            return end, F.struct(begin.alias("start"), F.lit(kind).alias("kind"),
                                 end.alias("end"), pair["values"].alias("value"))

        pairs = F.arrays_zip(parts["gaps"], parts["hits"], parts["values"])
        spans = running(F.filter(pairs, lambda pair: pair["hits"].isNotNull()),
                        F.lit(0), step, SPAN)
        return F.filter(spans, lambda hit: F.length(hit["value"]) >= min_value)

    parts = F.struct(
        F.split(text, pattern).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("values"))
    return F.when(text.rlike(pattern), bind(parts, located)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def window_entropy(value: Column) -> Column:
    """Largest Shannon entropy, in bits a character, of any ``WINDOW`` characters of ``value``.

    ``weight`` is the sum of n*log2(n) over the counts n of the characters in
    the window.  Each step adds one character and drops one, so only two
    counts change.  Values shorter than the window give 0.
    """
    def bump(counts: Column, code: Column, by: int) -> Column:
        return F.concat(F.slice(counts, F.lit(1), code),
                        F.array(F.get(counts, code) + by),
                        F.slice(counts, code + 2, F.lit(128)))

    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def slide(codes: Column) -> Column:
        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"),
                         F.lit(0.0).alias("weight"), F.lit(0).alias("i"),
                         F.lit(0.0).alias("best"))

        def enter(state: Column, code: Column) -> Column:
            n = F.get(state["counts"], code)
            return F.struct(bump(state["counts"], code, 1).alias("counts"),
                            (state["weight"] - weight(n) + weight(n + 1)).alias("weight"))

        def leave(state: Column, code: Column) -> Column:
            n = F.get(state["counts"], code)
            return F.when(code.isNull(), state).otherwise(F.struct(
                bump(state["counts"], code, -1).alias("counts"),
                (state["weight"] - weight(n) + weight(n - 1)).alias("weight")))

        def step(state: Column, code: Column) -> Column:
            moved = bind(enter(state, code), lambda grown: leave(
                grown, F.get(codes, state["i"] - WINDOW)))
            return bind(moved, lambda now: F.struct(
                now["counts"].alias("counts"), now["weight"].alias("weight"),
                (state["i"] + 1).alias("i"),
                F.when(state["i"] + 1 >= WINDOW, F.greatest(
                    state["best"], math.log2(WINDOW) - now["weight"] / WINDOW))
                .otherwise(state["best"]).alias("best")))

        return F.aggregate(codes, start, step, lambda state: state["best"])

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    return bind(F.filter(codes, lambda c: c > 0), slide)


def _is_random(hit: Column) -> Column:
    """Whether the entropy of a candidate is high for its character class."""
    least = F.when(F.lit(False), 0.0)
    for pattern, bits in ENTROPY_BY_CLASS:
        least = least.when(hit["value"].rlike(pattern), bits)
    return window_entropy(hit["value"]) >= least


def secret_spans(text: Column) -> tuple[Column, Column]:
    """Spans of the known shapes, and of the candidates that no allow-list pattern explains."""
    known = F.concat(
        _places(text, ASSIGN, KINDS.index("assign"), value_group=2, min_value=MIN_VALUE),
        _places(text, ACCESS, KINDS.index("access")), _places(text, HEX, KINDS.index("hex")))
    return known, F.filter(_places(text, CANDIDATE, KINDS.index("entropy")),
                           lambda hit: ~hit["value"].rlike(ALLOWED))


def _uncovered(candidates: Column, known: Column) -> Column:
    """The ``candidates`` that ``known`` ones, touching or overlapping, don't hold entirely.

    One pass over both: known spans count from their start, and a candidate
    is judged at its end, when all that can cover it have been joined up.
    """
    def event(at: str) -> Callable[[Column], Column]:
        return lambda span: F.struct(span[at].alias("at"), span["kind"].alias("kind"),
                                     span.alias("span"))

    def step(run: Column, event: Column) -> tuple[Column, Column]:
        span = event["span"]
        is_candidate = event["kind"] == KINDS.index("entropy")
        joined = F.struct(
            F.when(span["start"] <= run["end"], run["start"]).otherwise(span["start"])
            .alias("start"),
            F.when(span["start"] <= run["end"], F.greatest(run["end"], span["end"]))
            .otherwise(span["end"]).alias("end"))
        covered = (run["start"] <= span["start"]) & (span["end"] <= run["end"])
        return F.when(is_candidate, run).otherwise(joined), F.when(is_candidate & ~covered, span)

    events = F.sort_array(F.concat(F.transform(known, event("start")),
                                   F.transform(candidates, event("end"))))
    nothing = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"))
    left = F.filter(running(events, nothing, step, SPAN), lambda span: span.isNotNull())
    return F.when((F.size(candidates) > 0) & (F.size(known) > 0), left).otherwise(candidates)


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with one more column ``secrets``, replacing any column of that name.

    ``secrets.known`` and ``secrets.added`` are arrays of (start, kind, end,
    value), in order of start and kind; positions count code points and ends
    are exclusive.  A random string is added unless known spans cover all of it,
    so the two can overlap.  Null and empty texts have none.
    """
    known, candidates = secret_spans(text_or_empty(text_column))
    found = bind(F.struct(F.sort_array(known).alias("known"), candidates.alias("candidates")),
                 lambda s: F.struct(s["known"].alias("known"), F.filter(
                     _uncovered(s["candidates"], s["known"]), _is_random).alias("added")))
    return docs.withColumn("secrets", found)


def _as_text(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans``, in order of start, replaced; overlapping ones together.

    The text is cut from pieces of ``PIECE`` characters, as finding a place in
    a whole text means reading all that is before it.
    """
    def cut(pieces: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
        head, tail = start % PIECE + 1, end % PIECE
        between = F.when(last > first + 1, F.array_join(F.transform(
            F.sequence(first + 1, last - 1), lambda i: F.get(pieces, i)), "")).otherwise("")
        return F.when(first == last, F.substring(F.get(pieces, first), head, end - start)
                      ).otherwise(F.concat(
                          F.substring(F.get(pieces, first), head, F.lit(PIECE)), between,
                          F.coalesce(F.substring(F.get(pieces, last), F.lit(1), tail), F.lit(""))))

    def joined(pieces: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            return F.greatest(at, span["end"]), F.when(
                span["start"] >= at,
                F.concat(cut(pieces, at, span["start"]), F.lit(REPLACEMENT))).otherwise("")

        end = F.array_max(F.transform(spans, lambda span: span["end"]))
        return F.concat(F.array_join(running(spans, F.lit(0), step, "string"), ""),
                        F.coalesce(cut(pieces, end, F.length(text)), F.lit("")))

    return bind(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), joined)


def redact_secrets(docs: DataFrame, text_column: str = "text",
                   length_column: str | None = None) -> DataFrame:
    """``docs`` with every secret replaced by ``[SECRET]``; all rows and columns stay.

    Overlapping secrets are replaced together.  ``length_column``, if given,
    is set to the new length of changed texts.  Texts without secrets, null ones included,
    stay as they are.
    """
    text = F.col(text_column)
    redacted = bind(F.sort_array(F.concat("secrets.known", "secrets.added")),
                    lambda spans: _redacted(text, spans))
    has_any = F.size("secrets.known") + F.size("secrets.added") > 0
    out = scan_secrets(docs.select(F.struct("*").alias("row"), F.col(text_column)), text_column)
    out = out.select("row", F.when(has_any, redacted).otherwise(text).alias("clean"),
                     has_any.alias("has_any"))
    columns = []
    for c in docs.columns:
        value = F.col("row")[c]
        if c == text_column:
            value = F.col("clean")
        elif c == length_column:
            value = F.when(F.col("has_any"), F.length("clean").cast(docs.schema[c].dataType)
                           ).otherwise(value)
        columns.append(value.alias(c))
    return out.select(*columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document of the ``documents`` table, as counts and span lists."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    found = scan_secrets(docs).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets.known", lambda s: s["kind"] == KINDS.index(kind))
                      ).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_as_text(F.col("secrets.known")), 256).alias("base_sha256"),
        _as_text(F.sort_array(F.concat("secrets.known", "secrets.added"))).alias("spans"))
