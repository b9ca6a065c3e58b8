"""Finding snapshot tables in the lake listing.

A snapshot table lives in a schema of exactly two lower-case letters and has a
name matching ``^<prefix>_[0-9]{4}_v``.  The pattern has no end anchor, so a
copy such as ``<name>_bak`` also matches; the year and token are cut out of
the name at fixed positions, and candidates with equal (state, year, token)
collapse onto one snapshot whose rebuilt name may or may not exist itself.

All of this is one filter and one aggregation over the (small) listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.profiles import SnapshotProfile
from snapledger.sources.lake import lake_tables

# Java's "$" also matches before a final line break, so the end of the schema
# name is anchored with "\z" instead.
STATE_PATTERN = r"^[a-z]{2}\z"


def snapshot_table_name(profile: SnapshotProfile, year: F.Column, token: F.Column) -> F.Column:
    """The table name discovery rebuilds from a year and a token."""
    return F.concat(F.lit(f"{profile.prefix}_"), F.lpad(year.cast("string"), 4, "0"),
                    F.lit("_v"), token)


def snapshot_candidates(lake_files: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """Listing rows that discovery considers, with year and token cut out.

    One row per listed file; callers aggregate, so repeated files of a table
    need no separate distinct (and no extra shuffle).
    """
    return (
        lake_files
        .where(F.col("table_schema").rlike(STATE_PATTERN)
               & F.col("table_name").rlike(profile.name_pattern))
        .select(
            F.col("table_schema").alias("state"),
            F.col("table_name").alias("listed_name"),
            F.substring("table_name", profile.year_start, 4).cast("smallint").alias("year"),
            F.substring("table_name", profile.token_start, profile.token_length).alias("token"),
        )
    )


def discover_snapshots(lake_files: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """One row per (state, year, token): ``state, year, token, table_name, table_exists``.

    ``table_exists`` tells whether the rebuilt name is itself a listed table of
    that state.  The rebuilt name always matches the profile pattern, so if it
    is listed it is one of the candidates of the same group.
    """
    rebuilt = snapshot_table_name(profile, F.col("year"), F.col("token"))
    return (
        snapshot_candidates(lake_files, profile)
        .groupBy("state", "year", "token")
        .agg(F.bool_or(F.col("listed_name") == rebuilt).alias("table_exists"))
        .select("state", "year", "token", rebuilt.alias("table_name"), "table_exists")
    )


def undiscovered_snapshot_like_tables(lake_files: DataFrame,
                                      profiles: list[SnapshotProfile]) -> DataFrame:
    """Tables that look like snapshots but are skipped or merged by discovery.

    A table looks like a snapshot when its name starts with a profile prefix.
    The reason is the first that applies: ``schema`` (schema is not two
    lower-case letters), ``name`` (the name does not match the profile
    pattern), ``collapsed`` (discovered, but under another rebuilt name).
    """
    tables = lake_tables(lake_files)
    parts = []
    for profile in profiles:
        year = F.substring("table_name", profile.year_start, 4).cast("smallint")
        token = F.substring("table_name", profile.token_start, profile.token_length)
        rebuilt = snapshot_table_name(profile, year, token)
        reason = (
            F.when(~F.col("table_schema").rlike(STATE_PATTERN), F.lit("schema"))
            .when(~F.col("table_name").rlike(profile.name_pattern), F.lit("name"))
            .when(F.col("table_name") != rebuilt, F.lit("collapsed"))
        )
        parts.append(
            tables.where(F.col("table_name").startswith(f"{profile.prefix}_"))
            .select("table_schema", "table_name", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_snapshot_arrivals(lake_files: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """Existing snapshots that landed after a newer version of their chain.

    ``arrived_at`` is the first landing time of the snapshot's own files.  A
    snapshot is late when a greater token of the same (state, year) arrived
    strictly earlier; ``overtaken_by`` is the smallest such token.  The window
    is one version chain (the downloads of one state and year, a short list
    that grows with the listing, not with the data); each snapshot sees the
    (token, arrival) pairs of the greater tokens of its chain.
    """
    snaps = discover_snapshots(lake_files, profile).where("table_exists")
    arrivals = (
        lake_files.groupBy(F.col("table_schema").alias("state"), "table_name")
        .agg(F.min("modified_at").cast("timestamp_ntz").alias("arrived_at"))
    )
    timed = snaps.join(arrivals, ["state", "table_name"], "inner")
    later = (Window.partitionBy("state", "year").orderBy(F.col("token").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    with_later = timed.withColumn(
        "later_versions",
        F.collect_list(F.struct("token", "arrived_at")).over(later))
    overtaken = F.array_min(F.transform(
        F.filter("later_versions", lambda v: v["arrived_at"] < F.col("arrived_at")),
        lambda v: v["token"]))
    return (
        with_later.select("state", "year", "token", "arrived_at",
                          overtaken.alias("overtaken_by"))
        .where(F.col("overtaken_by").isNotNull())
    )
