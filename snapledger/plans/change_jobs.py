"""Jobs that compare snapshots with their predecessors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.functions.types import is_wider, type_family
from snapledger.operators import comparison
from snapledger.operators.snapshots import require_existing_tables
from snapledger.plans.inputs import CatalogInputs
from snapledger.profiles import IDENTIFICATION, METADATA, SnapshotProfile

LABEL_COLUMNS = ["state", "year", "token", "prev_token", "previous_version_comparison",
                 "n_removed", "n_added"]


def classify(spark: SparkSession, root: str, profile: SnapshotProfile,
             symmetric: bool = False) -> DataFrame:
    """Label every discovered snapshot of ``profile``; fails on missing tables."""
    inputs = CatalogInputs(spark, root)
    catalog = inputs.catalog(profile)
    require_existing_tables(catalog)
    return comparison.classify_snapshots(inputs.rows(profile), catalog,
                                         inputs.found_profile(profile),
                                         symmetric=symmetric).select(*LABEL_COLUMNS)


def classify_identification_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """INITIAL_VERSION, SCHEMA_CHANGED, DATA_CHANGED or UNCHANGED per identification snapshot.

    Only removed rows make a data change; the download time is not compared.
    """
    return classify(spark, root, IDENTIFICATION)


def classify_snapshots_symmetric(spark: SparkSession, root: str) -> DataFrame:
    """As the default labels, but added rows count as a data change too."""
    return classify(spark, root, IDENTIFICATION, symmetric=True)


def classify_metadata_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Labels of metadata snapshots, the bounding box compared by its stored text."""
    return classify(spark, root, METADATA)


def snapshot_schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Column names added and removed against the predecessor."""
    catalog = CatalogInputs(spark, root).catalog(IDENTIFICATION)
    return comparison.schema_diff(catalog).select(
        "state", "year", "token", "prev_token", "schema_changed", "added", "removed")


def snapshot_row_changes(spark: SparkSession, root: str) -> DataFrame:
    """The actual rows removed and added between consecutive snapshots."""
    inputs = CatalogInputs(spark, root)
    require_existing_tables(inputs.catalog(IDENTIFICATION))
    return comparison.row_changes(inputs.rows(IDENTIFICATION), inputs.catalog(IDENTIFICATION),
                                  inputs.found_profile(IDENTIFICATION))


def segment_changes(spark: SparkSession, root: str, profile: SnapshotProfile) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    require_existing_tables(inputs.catalog(profile))
    return comparison.segment_changes(inputs.rows(profile), inputs.catalog(profile),
                                      inputs.found_profile(profile))


def segment_changes_between_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per road segment: added, removed or modified, and the columns that changed."""
    return segment_changes(spark, root, IDENTIFICATION)


def metadata_segment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Segment changes between consecutive metadata snapshots."""
    return segment_changes(spark, root, METADATA)


def snapshot_similarity_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard index of the distinct rows of each snapshot and its predecessor."""
    inputs = CatalogInputs(spark, root)
    require_existing_tables(inputs.catalog(IDENTIFICATION))
    return comparison.jaccard_similarity(inputs.rows(IDENTIFICATION),
                                         inputs.catalog(IDENTIFICATION),
                                         inputs.found_profile(IDENTIFICATION))


def bounding_box_only_changes(spark: SparkSession, root: str) -> DataFrame:
    """Metadata snapshots that are data changes only because the box text changed.

    Both comparisons (with and without the bounding box) run over the same
    scan; a pair qualifies when the full comparison removes rows and the one
    without the box removes none.
    """
    inputs = CatalogInputs(spark, root)
    catalog = inputs.catalog(METADATA)
    require_existing_tables(catalog)
    rows, profile = inputs.rows(METADATA), inputs.found_profile(METADATA)
    full = comparison.classify_snapshots(rows, catalog, profile)
    without_box = comparison.pair_change_counts(comparison.paired_row_counts(
        rows, catalog, profile, ignore=METADATA.ignored_columns + ("bounding_box",)))
    return (
        full.where(F.col("previous_version_comparison") == comparison.DATA_CHANGED)
        .join(without_box.select("state", "year", "token",
                                 F.col("n_removed").alias("n_removed_without_box")),
              ["state", "year", "token"], "left")
        .where(F.coalesce("n_removed_without_box", F.lit(0)) == 0)
        .select("state", "year", "token", "prev_token",
                F.col("n_removed").alias("n_box_removed"))
    )


def chain_version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (state, year) chain: snapshots, first and last token and label counts."""
    labels = classify_identification_snapshots(spark, root)
    label = F.col("previous_version_comparison")
    return labels.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("token").alias("first_token"),
        F.max("token").alias("last_token"),
        F.count_if(label == comparison.INITIAL_VERSION).alias("n_initial"),
        F.count_if(label == comparison.UNCHANGED).alias("n_unchanged"),
        F.count_if(label == comparison.DATA_CHANGED).alias("n_data_changed"),
        F.count_if(label == comparison.SCHEMA_CHANGED).alias("n_schema_changed"),
    )


def column_pairs(inputs: CatalogInputs) -> DataFrame:
    """Columns that an identification snapshot shares with its predecessor, as each declares them.

    Positions are ranks of column_number inside each table.
    """
    catalog = inputs.catalog(IDENTIFICATION).where(F.col("prev_token").isNotNull())
    by_table = Window.partitionBy("table_schema", "table_name").orderBy("column_number")
    cols = inputs.lake_columns.select(
        "table_schema", "table_name", "column_name", "column_type", "column_not_null",
        F.rank().over(by_table).alias("position"))
    pairs = catalog.select(
        "state", "year", "token", "prev_token", "table_name",
        F.concat(F.lit(f"{IDENTIFICATION.prefix}_"), F.lpad(F.col("year").cast("string"), 4, "0"),
                 F.lit("_v"), F.col("prev_token")).alias("prev_table_name"))
    cur = cols.select(F.col("table_schema").alias("state"), "table_name", "column_name",
                      F.col("column_type").alias("cur_type"),
                      F.col("column_not_null").alias("cur_not_null"),
                      F.col("position").alias("cur_position"))
    prev = cols.select(F.col("table_schema").alias("state"),
                       F.col("table_name").alias("prev_table_name"), "column_name",
                       F.col("column_type").alias("prev_type"),
                       F.col("column_not_null").alias("prev_not_null"),
                       F.col("position").alias("prev_position"))
    return (pairs.join(cur, ["state", "table_name"], "inner")
              .join(prev, ["state", "prev_table_name", "column_name"], "inner"))


def column_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose declared type, nullability or position changes between versions.

    Positions are ranks of column_number inside each table.  ``compatible``
    tells whether both type texts fall into one family (integer, number,
    string, or the exact text for anything else).
    """
    joined = column_pairs(CatalogInputs(spark, root))
    type_changed = F.col("prev_type") != F.col("cur_type")
    not_null_changed = F.col("prev_not_null") != F.col("cur_not_null")
    position_changed = F.col("prev_position") != F.col("cur_position")
    return (
        joined.select(
            "state", "year", "token", "prev_token", "column_name", "prev_type", "cur_type",
            type_changed.alias("type_changed"), not_null_changed.alias("not_null_changed"),
            position_changed.alias("position_changed"),
            (type_family(F.col("prev_type")) == type_family(F.col("cur_type"))).alias("compatible"))
        .where(F.col("type_changed") | F.col("not_null_changed") | F.col("position_changed"))
    )


def snapshot_schema_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: how many versions changed schema, added or removed columns, or widened a type.

    Versions are snapshots with a predecessor; one version may count in
    several columns.  Order and nullability of columns don't count.
    """
    inputs = CatalogInputs(spark, root)
    widened = (column_pairs(inputs).where(is_wider(F.col("cur_type"), F.col("prev_type")))
               .select("state", "year", "token").distinct().withColumn("widened", F.lit(True)))
    added = F.size(F.array_except("column_names", "prev_column_names")) > 0
    removed = F.size(F.array_except("prev_column_names", "column_names")) > 0
    has_previous = F.col("prev_token").isNotNull()
    return (
        inputs.catalog(IDENTIFICATION).join(widened, ["state", "year", "token"], "left")
        .groupBy("state", "year")
        .agg(F.count("prev_token").alias("n_versions"),
             F.count_if(has_previous & F.col("schema_changed")).alias("n_schema_changed"),
             F.count_if(has_previous & added).alias("n_added"),
             F.count_if(has_previous & removed).alias("n_removed"),
             F.count_if(F.col("widened")).alias("n_widened"))
    )
