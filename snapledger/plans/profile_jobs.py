"""Jobs that profile snapshot contents and cross-check the two snapshot kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators import profiling
from snapledger.operators.comparison import compared_output_columns
from snapledger.operators.snapshots import scan_snapshots
from snapledger.plans.inputs import CatalogInputs
from snapledger.profiles import IDENTIFICATION, METADATA
from snapledger.session import checked_broadcast, new_output_path
from snapledger.sources.storage import publish_table

SNAPSHOT = profiling.SNAPSHOT
ALL_COLUMNS = [IDENTIFICATION.output_name(c) for c in IDENTIFICATION.column_names]
TYPED_COLUMNS = [(IDENTIFICATION.output_name(c), t) for c, t in IDENTIFICATION.data_columns]
PUBLISHED = {c: IDENTIFICATION.output_name(c) for c in IDENTIFICATION.column_names}


def _identification(spark: SparkSession, root: str):
    inputs = CatalogInputs(spark, root)
    catalog = inputs.catalog(IDENTIFICATION)
    scanned = scan_snapshots(inputs.rows(IDENTIFICATION), catalog, IDENTIFICATION)
    return inputs, catalog, scanned


def snapshot_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows over all listed columns, and distinct segments per snapshot."""
    _, catalog, scanned = _identification(spark, root)
    return profiling.row_counts(scanned, catalog.where("table_exists"), ALL_COLUMNS)


def _column_profile(spark: SparkSession, root: str, approximate: bool) -> DataFrame:
    _, catalog, scanned = _identification(spark, root)
    stats = profiling.column_stats(scanned, TYPED_COLUMNS, approximate=approximate)
    listed = profiling.listed_columns(catalog, PUBLISHED)
    joined = listed.join(
        stats.withColumnRenamed("column_name", "published"), SNAPSHOT + ["published"], "left")
    return joined.select(
        *SNAPSHOT, "column_name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))


def snapshot_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and exact distinct count of every listed column of every snapshot."""
    return _column_profile(spark, root, approximate=False)


def approx_column_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """As the column profile, with HyperLogLog distinct estimates (about 0.8% standard error)."""
    return _column_profile(spark, root, approximate=True).drop("n_rows")


def approx_distinct_segments_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count and estimated distinct segment count per snapshot."""
    _, catalog, scanned = _identification(spark, root)
    stats = scanned.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        profiling.approx_distinct(F.col("tmc"), "string").alias("n_segments"))
    return (
        catalog.where("table_exists").select(*SNAPSHOT).join(stats, SNAPSHOT, "left")
        .select(*SNAPSHOT, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce("n_segments", F.lit(0)).cast("bigint").alias("n_segments"))
    )


def snapshot_not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in columns the catalogue declares NOT NULL, per snapshot and column."""
    _, catalog, scanned = _identification(spark, root)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in ALL_COLUMNS]
    wide = scanned.groupBy(*SNAPSHOT).agg(*aggs)
    nulls = wide.select(*SNAPSHOT, F.explode(F.array(*[
        F.struct(F.lit(c).alias("published"), F.col(f"null__{c}").alias("n_null"))
        for c in ALL_COLUMNS])).alias("e")).select(*SNAPSHOT, "e.published", "e.n_null")
    required = profiling.listed_columns(catalog, PUBLISHED, names_column="not_null_columns")
    return (
        required.join(nulls, SNAPSHOT + ["published"], "inner")
        .where(F.col("n_null") > 0)
        .select(*SNAPSHOT, "column_name", F.col("n_null").cast("bigint").alias("n_null"))
    )


def duplicate_segments_in_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Segments occurring more than once in a snapshot: copies or conflicting rows."""
    _, _, scanned = _identification(spark, root)
    return profiling.duplicate_segments(scanned, compared_output_columns(IDENTIFICATION))


def segment_lifespans(spark: SparkSession, root: str) -> DataFrame:
    """First and last version of every segment of a state, and how many contain it."""
    _, _, scanned = _identification(spark, root)
    return profiling.segment_lifespans(scanned)


def current_segments(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each state's newest existing identification snapshot (not written)."""
    inputs = CatalogInputs(spark, root)
    newest = profiling.newest_per(inputs.catalog(IDENTIFICATION), ["state"])
    return scan_snapshots(inputs.rows(IDENTIFICATION), newest, IDENTIFICATION)


def current_identification_segments(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current road network: a new version of the current segments table.

    The table is published under the shared folder; readers take its newest
    version, so each run replaces the previous network without deleting it.
    """
    base = new_output_path(spark, "current_identification_segments").rsplit("/", 1)[0]
    return publish_table(current_segments(spark, root), base)


def _newest_common(inputs: CatalogInputs):
    """Newest identification and metadata snapshot of each (state, year) having both."""
    ident = profiling.newest_per(inputs.catalog(IDENTIFICATION), ["state", "year"])
    meta = profiling.newest_per(inputs.catalog(METADATA), ["state", "year"])
    common = ident.select("state", "year").join(meta.select("state", "year"),
                                                ["state", "year"], "inner")
    return (ident.join(common, ["state", "year"], "left_semi"),
            meta.join(common, ["state", "year"], "left_semi"))


def segments_missing_from_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Segments found in only one of the newest identification and metadata snapshots."""
    inputs = CatalogInputs(spark, root)
    ident, meta = _newest_common(inputs)
    ident_keys = checked_broadcast(ident.select(
        F.col("state").alias("table_schema"), "table_name", "state", "year"))
    meta_keys = checked_broadcast(meta.select(
        F.col("state").alias("table_schema"), "table_name", "state", "year"))
    ident_tmc = (inputs.rows(IDENTIFICATION).select("table_schema", "table_name", "tmc")
                 .join(ident_keys, ["table_schema", "table_name"], "inner")
                 .select("state", "year", "tmc", F.lit(1).alias("side")))
    meta_tmc = (inputs.rows(METADATA).select("table_schema", "table_name", "tmc")
                .join(meta_keys, ["table_schema", "table_name"], "inner")
                .select("state", "year", "tmc", F.lit(2).alias("side")))
    present = (
        ident_tmc.unionByName(meta_tmc).where(F.col("tmc").isNotNull())
        .groupBy("state", "year", "tmc")
        .agg(F.bit_or("side").alias("sides"))
    )
    return (
        present.where(F.col("sides") != 3)
        .select("state", "year", "tmc",
                F.when(F.col("sides") == 1, F.lit("metadata"))
                .otherwise(F.lit("identification")).alias("missing_from"))
    )


# Attribute pairs compared between the identification file and the cached
# metadata: identification column, metadata column.
SHARED_ATTRIBUTES = [
    ("miles", "miles"),
    ("f_system", "f_system"),
    ("faciltype", "faciltype"),
    ("thrulanes", "thrulanes"),
    ("aadt", "aadt"),
    ("direction", "direction"),
    ("county", "county"),
    ("road", "roadname"),
]


def identification_metadata_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Shared attributes on which the newest metadata and identification snapshots disagree.

    Only segments with exactly one row on each side are compared.  Numbers
    compare by value, text exactly; a value against a null differs.
    """
    inputs = CatalogInputs(spark, root)
    ident, meta = _newest_common(inputs)
    ident_rows = scan_snapshots(inputs.rows(IDENTIFICATION), ident, IDENTIFICATION)
    meta_rows = scan_snapshots(inputs.rows(METADATA), meta, METADATA)

    def single_rows(rows: DataFrame, columns: list[str], prefix: str) -> DataFrame:
        return (
            rows.where(F.col("tmc").isNotNull())
            .groupBy("state", "year", "tmc")
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.max(c).alias(f"{prefix}{c}") for c in columns])
            .where(F.col("n") == 1).drop("n")
        )

    left = single_rows(ident_rows, [a for a, _ in SHARED_ATTRIBUTES], "i_")
    right = single_rows(meta_rows, [b for _, b in SHARED_ATTRIBUTES], "m_")
    joined = left.join(right, ["state", "year", "tmc"], "inner")
    checks = F.array(*[
        F.when(~F.col(f"i_{a}").eqNullSafe(F.col(f"m_{b}")), F.lit(a))
        for a, b in SHARED_ATTRIBUTES])
    return (
        joined.select("state", "year", "tmc", F.explode(checks).alias("attribute"))
        .where(F.col("attribute").isNotNull())
    )
