"""Fingerprints of snapshots: what they held, without a copy of their rows.

Every row is hashed twice, and the hashes are added up per snapshot and range
of road segments.  A sum doesn't depend on the order of the rows, and copies
count.  Two ranges with equal sums hold the same rows, but for a chance of
about one in 2^128.  So later runs can tell whether a snapshot was rewritten,
and a comparison only has to look at the ranges that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.operators.comparison import (PAIR, classify_snapshots, compared_output_columns)
from snapledger.operators.snapshots import scan_snapshots
from snapledger.profiles import SnapshotProfile
from snapledger.session import checked_broadcast

# Ranges of segments that each snapshot is cut into.
RANGES = 64
PRINT = ["n_rows", "sum_a", "sum_b"]


def segment_range(segment: Column) -> Column:
    return F.pmod(F.xxhash64(segment), F.lit(RANGES)).cast("int")


def row_hash(columns: list[tuple[str, str]], seed: int) -> Column:
    """64-bit hash of a row's (name, type) columns.

    Hashing skips nulls, so every value is hashed with its column's name
    first: values in other columns differ, and a column without any value
    changes nothing.  Lists are hashed as JSON text, which shows their nulls.
    """
    parts = []
    for name, kind in columns:
        value = F.col(name)
        if "<" in kind:
            value = F.to_json(value, {"ignoreNullFields": "false"})
        parts.append(F.when(F.col(name).isNotNull(), F.xxhash64(F.lit(f"{seed}:{name}"), value)))
    return F.xxhash64(*parts)


def fingerprint_snapshots(rows: DataFrame, catalog: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """Per snapshot and range: number of rows and two sums of hashes of the compared columns.

    The sums are kept per task before anything is sent, so a few numbers per
    snapshot are all that is shuffled.  Ranges without rows are left out.
    """
    names = set(compared_output_columns(profile))
    columns = [(profile.output_name(c), kind) for c, kind in profile.data_columns
               if profile.output_name(c) in names]
    scanned = scan_snapshots(rows, catalog, profile)
    sums = [F.sum(row_hash(columns, seed).cast("decimal(20,0)")).cast("decimal(38,0)").alias(name)
            for seed, name in enumerate(("sum_a", "sum_b"))]
    return scanned.groupBy(*PAIR, segment_range(F.col("tmc")).alias("range")).agg(
        F.count(F.lit(1)).alias("n_rows"), *sums)


def differing_ranges(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (``keys``, range) whose fingerprints differ between the two, or that one lacks."""
    both = before.select(*keys, "range", *PRINT, F.lit(0).alias("side")).unionByName(
        after.select(*keys, "range", *PRINT, F.lit(1).alias("side")))
    return both.groupBy(*keys, "range").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*PRINT)).alias("n_prints")).where(
            "n = 1 or n_prints > 1").select(*keys, "range")


def classify_by_fingerprint(rows: DataFrame, catalog: DataFrame, profile: SnapshotProfile,
                            prints: DataFrame) -> DataFrame:
    """The labels of ``classify_snapshots``, comparing only ranges that changed within their chain.

    A range in which all comparable snapshots of a chain equal their
    predecessors neither gains nor loses a row, so it is left out of the whole
    chain, which changes no label and no count.
    """
    pairs = catalog.where("comparable").select(*PAIR, "prev_token")
    current = prints.join(checked_broadcast(pairs.select(*PAIR)), PAIR, "left_semi")
    previous = prints.withColumnRenamed("token", "prev_token").join(
        checked_broadcast(pairs), ["state", "year", "prev_token"])
    changed = differing_ranges(previous, current, PAIR).select("state", "year", "range").distinct()
    tables = catalog.select("year", F.col("state").alias("table_schema"), "table_name")
    wanted = changed.withColumnRenamed("state", "table_schema").join(
        checked_broadcast(tables), ["table_schema", "year"]).select(
            "table_schema", "table_name", F.col("range").alias("in_range"))
    narrowed = rows.withColumn("in_range", segment_range(F.col("tmc"))).join(
        checked_broadcast(wanted), ["table_schema", "table_name", "in_range"], "left_semi")
    return classify_snapshots(narrowed.drop("in_range"), catalog, profile)
