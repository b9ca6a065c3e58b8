"""License scanning by diagonal voting.

All rolling 3-word hashes of a text are joined to the positions where license
templates hold them.  Hits of one passage share the offset between text and
template, so they are counted per offset ("diagonal").  Neighbouring diagonals
are merged, which bridges inserted and missing words, and a span counts when
enough of its template was matched and the words that tell its license from
similar ones stand in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.llm.common import bind, read_corpus_table, text_or_empty
from snapledger.session import checked_broadcast

# Anything but digits, letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short phrases that name a license; each must stand in the text word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices of common licenses, matched approximately.
NOTICES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software "
        "without restriction",
    ],
    "apache-2": [
        "licensed under the apache license version 2 0 the license you may not use this file "
        "except in compliance with the license",
        "licensed under the apache license version 2 0",
    ],
    "gpl-3": [
        "this program is free software you can redistribute it and or modify it under the terms "
        "of the gnu general public license as published by the free software foundation either "
        "version 3 of the license or at your option any later version",
        "licensed under the gnu general public license version 3",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
    ],
    "cc-by-nc": [
        "this work is licensed under a creative commons attribution noncommercial 4 0 "
        "international license",
    ],
}
# Where a notice stands, one of these words must stand too, as other licenses share the rest.
DECIDING = {
    "apache-2": ["2", "v2"],
    "gpl-3": ["3", "v3"],
    "cc-by-nc": ["noncommercial", "commercial", "nc"],
}
# Words that make a notice that of another license.
FOREIGN = {"gpl-3": ["lesser", "affero"]}
GRAM = 3
# Diagonals up to this many words apart belong to one passage of a notice.
BAND = 4
# Share of a notice's grams that a passage must match.
MIN_COVERAGE = 0.6


def _gram_hashes(words: Column) -> Column:
    """Hash of every run of ``GRAM`` words."""
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (GRAM - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(words, i + j) for j in range(1, GRAM)]))


def _telling_words(words: Column) -> Column:
    """Place and text of the words that ``DECIDING`` and ``FOREIGN`` list."""
    listed = sorted({w for table in (DECIDING, FOREIGN) for found in table.values() for w in found})
    placed = F.transform(words, lambda word, i: F.when(
        word.isin(listed), F.struct(i.alias("at"), word.alias("word"))))
    return F.when(F.arrays_overlap(words, F.array(*map(F.lit, listed))),
                  F.filter(placed, lambda p: p.isNotNull()))


def _is_decided(span: Column, telling: Column) -> Column:
    """Whether the words where the notice of ``span`` stands are those of its license."""
    def stands(words: list[str]) -> Column:
        return F.coalesce(F.exists(telling, lambda t: (
            (t["at"] >= span["begin"]) & (t["at"] < span["end"]) & t["word"].isin(words))),
            F.lit(False))

    decided = F.lit(True)
    for label, words in DECIDING.items():
        decided &= (span["label"] != label) | stands(words)
    for label, words in FOREIGN.items():
        decided &= (span["label"] != label) | ~stands(words)
    return span["exact"] | decided


def template_grams(spark: SparkSession) -> DataFrame:
    """Position of every gram in every template: template, label, exact, size, tpos, gram."""
    rows = [(text, label, True) for text, label in PHRASES.items()]
    rows += [(text, label, False) for label, texts in NOTICES.items() for text in texts]
    table = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "template int, content string, label string, exact boolean")
    return (
        table.select("template", "label", "exact",
                     (F.size(F.split("content", " ")) - (GRAM - 1)).alias("size"),
                     F.posexplode(_gram_hashes(F.split("content", " "))).alias("tpos", "gram")))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """License evidence of every document (one row out per row in).

    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and
    ``last_word`` are their smallest and largest start; ``labels`` adds the
    notices; ``spans`` lists (label, first, last, coverage) of every verified
    passage and ``score`` is the best coverage.  Null and empty texts have no
    words.  Rows that repeat both id and text are scanned together and given
    back as often as they came.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    text = F.lower(text_or_empty(text_column))
    # Each document also sends one marker row first (position -1, template -1), so
    # that documents without any hit stay in the result.
    # It also carries the telling words, which are then not copied to every gram.
    scanned = docs.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("h1"),
        F.xxhash64(F.lit("second"), text).alias("h2"),
        bind(F.array_remove(F.split(text, SEPARATORS), ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.concat(
                F.array(F.struct(F.lit(0).cast("long").alias("gram"),
                                 _telling_words(words).alias("telling"))),
                F.transform(_gram_hashes(words), lambda gram: F.struct(
                    gram.alias("gram"), F.lit(None).cast(
                        "array<struct<at:int,word:string>>").alias("telling")))
            ).alias("grams"))).alias("w"))
    key = ["doc_id", "h1", "h2", "n_words"]
    # The array has a column of its own, so that it isn't copied to every row made from it.
    flat = scanned.select("doc_id", "h1", "h2", F.col("w.n_words").alias("n_words"),
                          F.col("w.grams").alias("grams"))
    grams = flat.select(*key, F.posexplode("grams").alias("at", "item")).select(
        *key, (F.col("at") - 1).alias("pos"), "item.gram", "item.telling")
    templates = template_grams(spark).unionByName(spark.range(1).select(
        F.lit(-1).alias("template"), F.lit("").alias("label"), F.lit(False).alias("exact"),
        F.lit(0).alias("size"), F.lit(-1).alias("tpos"), F.lit(0).cast("long").alias("gram")))
    hits = (
        grams.join(checked_broadcast(templates), "gram")
        .where((F.col("pos") < 0) == (F.col("template") < 0)))
    diagonals = (
        hits.groupBy(*key, "template", "label", "exact", "size",
                     (F.col("pos") - F.col("tpos")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.collect_set("tpos").alias("matched"),
             F.min("pos").alias("first"), F.max("pos").alias("last"),
             F.first("telling", ignorenulls=True).alias("telling")))
    # Diagonals of an exact phrase stay apart; those of a notice within BAND merge.
    along = Window.partitionBy(*key, "template").orderBy("diagonal")
    starts = F.when(F.col("exact"), F.lit(1)).otherwise(F.coalesce(
        (F.col("diagonal") - F.lag("diagonal").over(along) > BAND).cast("int"), F.lit(1)))
    passages = (
        diagonals.withColumn("starts", starts)
        .withColumn("passage", F.sum("starts").over(along))
        .groupBy(*key, "template", "label", "exact", "size", "passage")
        .agg(F.max("n_rows").alias("n_rows"), F.min("first").alias("first"),
             (F.max("last") + (GRAM - 1)).alias("last"),
             # Where the whole notice would stand, unmatched ends included.
             F.min("diagonal").alias("begin"),
             (F.max("diagonal") + F.col("size") + (GRAM - 1)).alias("end"),
             F.first("telling", ignorenulls=True).alias("telling"),
             F.size(F.array_distinct(F.flatten(F.collect_list("matched")))).alias("n_matched"))
        .withColumn("coverage", F.when(F.col("template") >= 0,
                                       F.col("n_matched") / F.col("size")))
        .where((F.col("template") < 0)
               | (F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(MIN_COVERAGE))))
    base = F.col("exact")
    verified = F.col("template") >= 0
    found = passages.groupBy(*key).agg(
        F.max(F.when(~verified, F.col("n_rows"))).alias("n_copies"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"),
        F.first("telling", ignorenulls=True).alias("telling"),
        F.collect_list(F.when(verified, F.struct(
            "first", "last", "label", "coverage", "exact", "begin", "end"))).alias("matched"))
    decided = found.withColumn("spans", F.transform(
        F.filter("matched", lambda span: _is_decided(span, F.col("telling"))),
        lambda span: F.struct(*[span[c].alias(c) for c in ("first", "last", "label", "coverage")])))
    return decided.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.sort_array("base_labels"), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct("spans.label")), ",").alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
        F.sort_array("spans").alias("spans"),
        F.explode(F.sequence(F.lit(1), F.col("n_copies").cast("int"))).alias("copy")).drop("copy")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Scan every document of the ``documents`` table for licenses."""
    return scan_licenses(read_corpus_table(spark, root, "documents"))
