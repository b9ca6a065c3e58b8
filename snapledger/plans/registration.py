"""Registering snapshots: the registry view rows for every discovered snapshot.

The job reads the listing, the column catalogue and the snapshot rows,
labels every snapshot against its predecessor, and appends one
``registry_views`` row per snapshot.  Checks run before anything is written:
the source must be registered, every state must have a geography code and
every discovered table must exist.  Only table paths and a few scalars (the
source id, the next id) reach the driver; the rows stay on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators import comparison, registry, versions
from snapledger.operators.snapshots import require_existing_tables
from snapledger.plans.inputs import CatalogInputs
from snapledger.plans.registry_jobs import (check_source_names, registered_sources,
                                            sources_of, views_of)
from snapledger.profiles import IDENTIFICATION, METADATA, SnapshotProfile
from snapledger.session import checked_broadcast, new_output_path
from snapledger.sources.registry import SOURCES_SCHEMA, VIEW_COLUMNS, VIEWS_SCHEMA, conform
from snapledger.sources.registry_store import RegistryStore
from snapledger.sources.storage import write_new_table

SNAPSHOT = ["state", "year", "token"]


def token_timestamp(profile: SnapshotProfile, token: F.Column) -> F.Column:
    """The version token read as a timestamp (letter case ignored); null if malformed."""
    upper = F.upper(token)
    return F.when(upper.rlike(profile.token_pattern),
                  F.to_timestamp_ntz(upper, F.lit(profile.token_format)))


def require_geography(codes: DataFrame) -> None:
    """Fail when a snapshot state has no geography code."""
    missing = codes.where(F.col("state_code").isNull()).select("state").limit(5).collect()
    if missing:
        raise ValueError(f"states without a geography code: {[r.state for r in missing]}")


def view_rows(inputs: CatalogInputs, profile: SnapshotProfile, source_id: int,
              check: bool = True, states: DataFrame | None = None,
              existing_only: bool = False) -> DataFrame:
    """The registry view row of every discovered snapshot of ``profile`` (no id yet).

    The geography check always runs first, and with ``check`` also that of
    missing tables; they raise on a failure.  ``states`` (one column, state) limits the work to
    those states; ``existing_only`` leaves out snapshots whose table is not
    listed (yet), instead of failing.
    """
    catalog = inputs.catalog(profile)
    if states is not None:
        catalog = catalog.join(checked_broadcast(states), ["state"], "left_semi")
    if check:
        require_existing_tables(catalog)
    labels = comparison.classify_snapshots(inputs.rows(profile), catalog,
                                           inputs.found_profile(profile))
    numbered = versions.number_versions(catalog.select(*SNAPSHOT, "table_name"))
    codes = versions.state_geography_codes(catalog.select("state"), inputs.table("fips_codes"))
    require_geography(codes)
    if existing_only:
        numbered = numbered.join(catalog.where("table_exists").select(*SNAPSHOT), SNAPSHOT,
                                 "left_semi")
    rows = (
        numbered.join(labels.select(*SNAPSHOT, "previous_version_comparison"), SNAPSHOT, "inner")
        .join(checked_broadcast(codes.select("state", "state_code")), "state", "left")
    )
    stats = F.to_json(F.struct(F.col("previous_version_comparison")))
    return rows.select(
        *SNAPSHOT,
        F.lit(source_id).cast("bigint").alias("source_id"),
        F.lit(profile.data_type).alias("data_type"),
        F.lit(profile.interval_version).alias("interval_version"),
        F.col("state_code").alias("geography_version"),
        F.col("version"),
        F.lit(profile.source_url).cast("string").alias("source_url"),
        F.lit(profile.publisher).cast("string").alias("publisher"),
        F.concat(F.lit('"'), F.col("state"), F.lit('".'), F.col("table_name")).alias("data_table"),
        F.lit(profile.download_url).cast("string").alias("download_url"),
        F.lit(profile.tiles_url).cast("string").alias("tiles_url"),
        F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("start_date"),
        F.make_date(F.col("year"), F.lit(12), F.lit(31)).alias("end_date"),
        token_timestamp(profile, F.col("token")).alias("last_updated"),
        stats.alias("statistics"),
    )


def appended_views(views: DataFrame, new_rows: DataFrame, start: int | None = None) -> DataFrame:
    """``views`` followed by ``new_rows`` numbered from ``start`` in snapshot order."""
    first = registry.next_id(views) if start is None else start
    numbered = registry.assign_ids(new_rows, SNAPSHOT, first)
    return views.select(*VIEW_COLUMNS).unionByName(numbered.select(*VIEW_COLUMNS))


def unregistered(new_rows: DataFrame, views: DataFrame) -> DataFrame:
    """New rows whose (source_id, data_table) is not yet in ``views``."""
    known = views.select("source_id", "data_table").where(F.col("data_table").isNotNull())
    return new_rows.join(known.distinct(), ["source_id", "data_table"], "left_anti")


def preview(spark: SparkSession, root: str, profile: SnapshotProfile) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    source_id = registry.resolve_source_id(sources_of(inputs), profile.source_name)
    return view_rows(inputs, profile, source_id).select(*VIEW_COLUMNS[1:])


def preview_identification_view_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: the identification view rows registration would append (no ids, no writes)."""
    return preview(spark, root, IDENTIFICATION)


def register(spark: SparkSession, root: str, profile: SnapshotProfile,
             skip_registered: bool = False, views: DataFrame | None = None,
             sources: DataFrame | None = None, output: str | None = None) -> DataFrame:
    """Append a view row per discovered snapshot and write a new registry_views table.

    ``views`` and ``sources`` default to the registry tables of ``root``;
    pass the output of an earlier run to continue from it.  The result is
    written to ``output`` (a new location, by default under the shared
    folder) and read back.
    """
    inputs = CatalogInputs(spark, root)
    views = views_of(inputs) if views is None else conform(views, VIEWS_SCHEMA)
    sources = sources_of(inputs) if sources is None else conform(sources, SOURCES_SCHEMA)
    source_id = registry.resolve_source_id(sources, profile.source_name)
    new_rows = view_rows(inputs, profile, source_id)
    if skip_registered:
        new_rows = unregistered(new_rows, views)
    result = appended_views(views, new_rows)
    target = output or new_output_path(spark, "registry_views")
    return write_new_table(result, target, VIEWS_SCHEMA)


def register_identification_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Discover, compare and register identification snapshots."""
    return register(spark, root, IDENTIFICATION)


def register_metadata_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Discover, compare and register metadata snapshots."""
    return register(spark, root, METADATA)


def register_new_identification_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Restart-safe registration: only snapshots not yet registered get a view row.

    Labels are still computed against the full chain.  Running the job again
    on its own output adds nothing.
    """
    return register(spark, root, IDENTIFICATION, skip_registered=True)


def refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Register incoming sources, then identification and metadata snapshots.

    Every check of every step runs before the first write.  Both registry
    tables are published together at a new location, or neither if a step
    fails; the new registry_views table is returned.
    """
    inputs = CatalogInputs(spark, root)
    sources = registered_sources(sources_of(inputs), inputs.table("source_descriptors"))
    check_source_names(sources)
    views = views_of(inputs)
    ident_id = registry.resolve_source_id(sources, IDENTIFICATION.source_name)
    meta_id = registry.resolve_source_id(sources, METADATA.source_name)
    ident_rows = view_rows(inputs, IDENTIFICATION, ident_id)
    meta_rows = view_rows(inputs, METADATA, meta_id)
    start = registry.next_id(views)
    n_ident = inputs.catalog(IDENTIFICATION).count()
    ident_numbered = registry.assign_ids(ident_rows, SNAPSHOT, start)
    meta_numbered = registry.assign_ids(meta_rows, SNAPSHOT, start + n_ident)
    result = (views.select(*VIEW_COLUMNS)
              .unionByName(ident_numbered.select(*VIEW_COLUMNS))
              .unionByName(meta_numbered.select(*VIEW_COLUMNS)))
    # The comparisons run while the views are written; only then are both tables published.
    store = RegistryStore(spark, new_output_path(spark, "registry"))
    return store.publish({"registry_sources": sources, "registry_views": result})[
        "registry_views"]
