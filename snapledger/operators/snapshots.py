"""The snapshot catalogue and the snapshot scan.

``snapshot_catalog`` joins discovery, version pairing and the declared column
lists into one small frame with a row per snapshot.  It only ever holds one
row per snapshot table, so it grows with the lake listing and not with the
data; joins against the stacked rows broadcast it behind a row-count check.

``scan_snapshots`` reads the stacked rows of every discovered, existing
snapshot and tags them with state, year and token.  Columns that the
catalogue does not list for a snapshot are not part of it and read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.discovery import discover_snapshots
from snapledger.operators.versions import chain_window, pair_versions
from snapledger.profiles import SnapshotProfile
from snapledger.session import checked_broadcast


def has_flag(column: str) -> str:
    """Name of the catalogue flag telling whether a snapshot lists ``column``."""
    return f"has__{column}"


def listed_flags(catalog: DataFrame, profile: SnapshotProfile) -> list[F.Column]:
    """The flags of all data columns; those the catalogue wasn't built with come from its lists."""
    return [F.col(has_flag(c)) if has_flag(c) in catalog.columns else
            F.array_contains("column_names", c).alias(has_flag(c)) for c in profile.column_names]


def declared_columns(lake_columns: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """Per table: sorted column names, NOT NULL names and a flag per data column."""
    name = F.col("column_name")
    flags = [F.bool_or(name == c).alias(has_flag(c)) for c in profile.column_names]
    return (
        lake_columns.groupBy("table_schema", "table_name")
        .agg(
            F.array_sort(F.collect_set(name)).alias("column_names"),
            F.array_sort(F.collect_set(F.when(F.col("column_not_null"), name)))
            .alias("not_null_columns"),
            *flags,
        )
    )


def snapshot_catalog(lake_files: DataFrame, lake_columns: DataFrame,
                     profile: SnapshotProfile) -> DataFrame:
    """One row per discovered snapshot with its chain neighbours and columns.

    Columns: state, year, token, table_name, table_exists, prev_token,
    next_token, column_names, not_null_columns, prev_column_names,
    schema_changed, comparable, as_current, as_previous and one ``has__<col>``
    flag per data column of the profile.

    ``comparable`` is true when the snapshot has a predecessor with the same
    set of column names (exact, case-sensitive, ignored columns included).
    ``as_current`` / ``as_previous`` name the pair (by its current token) in
    which the snapshot's rows take part on each side of a row comparison.
    """
    snaps = pair_versions(discover_snapshots(lake_files, profile))
    declared = declared_columns(lake_columns, profile)
    with_cols = snaps.join(
        declared.withColumnRenamed("table_schema", "state"),
        ["state", "table_name"], "left")
    empty = F.array().cast("array<string>")
    with_cols = (
        with_cols
        .withColumn("column_names", F.coalesce("column_names", empty))
        .withColumn("not_null_columns", F.coalesce("not_null_columns", empty))
    )
    for c in profile.column_names:
        with_cols = with_cols.withColumn(has_flag(c), F.coalesce(F.col(has_flag(c)), F.lit(False)))
    prev_names = F.lag("column_names").over(chain_window())
    names_differ = (
        (F.size(F.array_except("column_names", "prev_column_names")) > 0)
        | (F.size(F.array_except("prev_column_names", "column_names")) > 0))
    schema_changed = F.when(F.col("prev_token").isNotNull(), names_differ)
    out = (
        with_cols
        .withColumn("next_token", F.lead("token").over(chain_window()))
        .withColumn("prev_column_names", prev_names)
        .withColumn("schema_changed", schema_changed)
        .withColumn("comparable", F.col("prev_token").isNotNull() & ~F.col("schema_changed"))
    )
    next_comparable = F.lead("comparable").over(chain_window())
    return (
        out.withColumn("as_current", F.when(F.col("comparable"), F.col("token")))
        .withColumn("as_previous", F.when(next_comparable, F.col("next_token")))
    )


def require_existing_tables(catalog: DataFrame) -> None:
    """Fail when discovery found a snapshot whose rebuilt table is not listed."""
    missing = catalog.where(~F.col("table_exists")).select("state", "table_name").limit(5).collect()
    if missing:
        names = ", ".join(f'"{r.state}".{r.table_name}' for r in missing)
        raise ValueError(f"discovered snapshot tables do not exist: {names}")


def scan_snapshots(rows: DataFrame, catalog: DataFrame, profile: SnapshotProfile,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of every existing snapshot, tagged ``state, year, token``.

    Data columns come in the profile's order under their published names (the
    identification column ``state`` is published as ``state_abbr``).  A
    column the catalogue does not list for the snapshot is null.  Extra
    catalogue columns named in ``keep`` ride along, for later steps.

    The stacked rows are joined with the catalogue on (schema, table name);
    the catalogue has one row per snapshot and is broadcast when its size is
    checked, so the scan itself never shuffles the rows.
    """
    flags = listed_flags(catalog, profile)
    lookup = catalog.where("table_exists").select(
        F.col("state").alias("table_schema"), "table_name",
        F.col("state").alias("snapshot_state"), F.col("year").alias("snapshot_year"),
        F.col("token").alias("snapshot_token"), *flags, *keep)
    joined = rows.join(checked_broadcast(lookup), ["table_schema", "table_name"], "inner")
    present = set(rows.columns)
    data = []
    for c, dtype in profile.data_columns:
        # A profile column the stored rows lack reads as null, like an unlisted one.
        value = F.col(f"`{c}`").cast(dtype) if c in present else F.lit(None).cast(dtype)
        data.append(F.when(F.col(has_flag(c)), value).alias(profile.output_name(c)))
    return joined.select(F.col("snapshot_state").alias("state"),
                         F.col("snapshot_year").alias("year"),
                         F.col("snapshot_token").alias("token"), *data, *keep)

