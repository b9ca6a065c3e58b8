"""Jobs that maintain and check the source and view registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators import discovery, registry
from snapledger.plans import describe_jobs
from snapledger.plans.inputs import CatalogInputs
from snapledger.profiles import IDENTIFICATION, METADATA
from snapledger.session import new_output_path
from snapledger.sources.registry import (SOURCE_COLUMNS, SOURCES_SCHEMA, VIEW_COLUMNS,
                                         VIEWS_SCHEMA, conform)
from snapledger.sources.storage import write_new_table


def sources_of(inputs: CatalogInputs) -> DataFrame:
    return conform(inputs.table("registry_sources"), SOURCES_SCHEMA)


def views_of(inputs: CatalogInputs) -> DataFrame:
    return conform(inputs.table("registry_views"), VIEWS_SCHEMA)


def new_sources(sources: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Source rows that registering ``descriptors`` adds, with their new ids.

    A descriptor is skipped when its name (exact text) is already registered
    or belongs to an earlier descriptor.  New ids continue from the greatest
    id in descriptor order; statistics and metadata start empty.
    """
    incoming = descriptors.select(
        "descriptor_no", "name", "update_interval",
        F.col("category").cast("array<string>").alias("category"), "description")
    fresh = registry.insert_if_absent(sources, incoming, ["name"], "descriptor_no")
    numbered = registry.assign_ids(fresh, ["descriptor_no"], registry.next_id(sources))
    return numbered.select(
        "id", "name", "update_interval", "category", "description",
        F.lit(None).cast("string").alias("statistics"),
        F.lit(None).cast("string").alias("metadata"))


def registered_sources(sources: DataFrame, descriptors: DataFrame) -> DataFrame:
    """The source registry after loading ``descriptors``."""
    return sources.unionByName(new_sources(sources, descriptors)).select(*SOURCE_COLUMNS)


def check_source_names(sources: DataFrame) -> None:
    """Fail when a source name is null or repeated."""
    bad = registry.constraint_violations(
        sources, "registry_sources", "id", not_null=("name",), unique=("name",)).limit(5).collect()
    if bad:
        raise ValueError(f"source names must be non-null and unique: {bad}")


def register_sources(spark: SparkSession, root: str) -> DataFrame:
    """Load incoming source descriptors into a new registry_sources table.

    Names already registered are ignored; new rows get increasing ids.  The
    names are checked to be non-null and unique before the table is written.
    """
    inputs = CatalogInputs(spark, root)
    result = registered_sources(sources_of(inputs), inputs.table("source_descriptors"))
    check_source_names(result)
    return write_new_table(result, new_output_path(spark, "registry_sources"), SOURCES_SCHEMA)


def source_descriptor_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Descriptors that registration ignores: already registered or repeated."""
    inputs = CatalogInputs(spark, root)
    descriptors = inputs.table("source_descriptors").select("descriptor_no", "name")
    registered = sources_of(inputs).select("name").where(F.col("name").isNotNull()).distinct() \
        .withColumn("registered", F.lit(True))
    firsts = descriptors.groupBy("name").agg(F.min("descriptor_no").alias("first_no"))
    return (
        descriptors.join(registered, "name", "left").join(firsts, "name", "left")
        .select("descriptor_no", "name",
                F.when(F.col("registered"), F.lit("already_registered"))
                .when(F.col("descriptor_no") > F.col("first_no"), F.lit("repeated_name"))
                .alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def latest_table_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Each source's byte-greatest registered data table, split into schema and name."""
    return registry.latest_table_per_source(views_of(CatalogInputs(spark, root)))


def backfill(spark: SparkSession, root: str, schema_name: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    simplified = describe_jobs.simplified_schemas(
        describe_jobs.typed_columns(inputs.lake_columns, inputs.lake_files))
    filled = registry.backfill_source_metadata(sources_of(inputs), views_of(inputs),
                                               simplified, schema_name)
    return write_new_table(filled, new_output_path(spark, "registry_sources"), SOURCES_SCHEMA)


def backfill_source_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Fill empty source metadata from the latest table's simplified schema, schema 'gis'."""
    return backfill(spark, root, "gis")


def registry_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary keys, non-null unique names and view-to-source references of the registry."""
    inputs = CatalogInputs(spark, root)
    sources, views = sources_of(inputs), views_of(inputs)
    return registry.constraint_violations(
        sources, "registry_sources", "id", primary_key="id", not_null=("name",),
        unique=("name",)).unionByName(registry.constraint_violations(
            views, "registry_views", "id", primary_key="id", not_null=("source_id",),
            references={"source_id": (sources, "id")}))


def cascade_delete_sources(spark: SparkSession, root: str) -> DataFrame:
    """Delete DAILY sources and their views; write both remaining tables.

    Returns the remaining views.  A null update_interval keeps its source.
    """
    inputs = CatalogInputs(spark, root)
    sources, views = sources_of(inputs), views_of(inputs)
    kept_sources, kept_views = registry.cascade_delete(
        sources, views, F.col("update_interval") == "DAILY", "id", "source_id")
    write_new_table(kept_sources, new_output_path(spark, "registry_sources"), SOURCES_SCHEMA)
    return write_new_table(kept_views.select(*VIEW_COLUMNS),
                           new_output_path(spark, "registry_views"), VIEWS_SCHEMA)


def dedupe_registry_views(spark: SparkSession, root: str) -> DataFrame:
    """Views without rerun duplicates: the smallest id of each source and data table."""
    views = views_of(CatalogInputs(spark, root))
    cleaned = registry.dedupe_views(views).select(*VIEW_COLUMNS)
    return write_new_table(cleaned, new_output_path(spark, "registry_views"), VIEWS_SCHEMA)


def registry_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots not yet registered, and registered tables that the lake lacks."""
    inputs = CatalogInputs(spark, root)
    sources, views = sources_of(inputs), views_of(inputs)
    parts = []
    for profile in (IDENTIFICATION, METADATA):
        snaps = discovery.discover_snapshots(inputs.lake_files, profile).where("table_exists")
        lake_tables = snaps.select(
            F.concat(F.lit('"'), F.col("state"), F.lit('".'), F.col("table_name"))
            .alias("data_table")).distinct()
        source_ids = sources.where(F.col("name") == profile.source_name).select(
            F.col("id").alias("source_id"))
        registered = (views.join(source_ids, "source_id", "left_semi")
                      .select("data_table").where(F.col("data_table").isNotNull()).distinct())
        name = F.lit(profile.source_name).alias("source_name")
        parts.append(lake_tables.join(registered, "data_table", "left_anti")
                     .select(name, "data_table", F.lit("unregistered").alias("status")))
        parts.append(registered.join(lake_tables, "data_table", "left_anti")
                     .select(name, "data_table", F.lit("missing_table").alias("status")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def registry_summary_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source: views, distinct tables, date coverage and latest update."""
    inputs = CatalogInputs(spark, root)
    stats = views_of(inputs).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count_distinct("data_table").alias("n_tables"),
        F.min("start_date").alias("first_start_date"),
        F.max("end_date").alias("last_end_date"),
        F.max("last_updated").alias("last_updated"))
    return (
        sources_of(inputs).select(F.col("id").alias("source_id"), "name")
        .join(stats, "source_id", "left")
        .select("source_id", "name",
                F.coalesce("n_views", F.lit(0)).cast("bigint").alias("n_views"),
                F.coalesce("n_tables", F.lit(0)).cast("bigint").alias("n_tables"),
                "first_start_date", "last_end_date", "last_updated")
    )
