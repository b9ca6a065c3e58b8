"""Registering identification snapshots continuously as their files land.

The file listing is read as a stream.  Every micro-batch:

1. adds the batch's snapshot-like listing rows to the listing seen so far
   (kept with the committed state, deduplicated by file path);
2. finds the states the batch touches and recomputes discovery, comparison,
   labels and version numbers for those states only, against everything seen
   so far, so a snapshot that lands late re-labels its successor;
3. upserts the view rows of those states by (source_id, data_table): rows
   the stream added before keep their id and take the new fields, new
   snapshots get ids above the current maximum, and rows registered before
   the stream started are never touched;
4. writes the batch's listing rows and the new views as the batch's state;
   the views version is written last and marks the batch as committed.

A batch reads only the state committed by earlier batches, so running it
again after a failure gives the same state; the checkpoint makes a restart
resume with the next unprocessed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators import registry
from snapledger.operators.discovery import STATE_PATTERN
from snapledger.plans.inputs import CatalogInputs
from snapledger.plans.registration import view_rows
from snapledger.plans.registry_jobs import sources_of, views_of
from snapledger.profiles import IDENTIFICATION, METADATA, SnapshotProfile
from snapledger.session import new_output_path
from snapledger.sources.registry import VIEW_COLUMNS, VIEWS_SCHEMA, conform
from snapledger.sources.storage import committed_batches, write_batch_version
from snapledger.streaming.sources import stream_table

LISTING_COLUMNS = ["path", "table_schema", "table_name", "modified_at", "size_bytes"]


def _touched_states(listing: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """States whose snapshots a batch of listing rows touches.

    Labels depend only on a version chain, but the registry's version number
    is the rank of the year among all years of the state, so every chain of
    a touched state is recomputed.
    """
    return (
        listing.where(F.col("table_schema").rlike(STATE_PATTERN)
                      & F.col("table_name").rlike(profile.name_pattern))
        .select(F.col("table_schema").alias("state"))
        .distinct()
    )


class RegistrationState:
    """Committed state of the registration stream.

    ``<base>/listing`` holds, per micro-batch, only the snapshot-like listing
    rows that batch brought; ``<base>/views`` holds the registry views after
    each batch.  A batch counts once its views version is committed, so a
    listing part of a batch that failed before that is ignored and written
    again when the batch is re-run.
    """

    def __init__(self, spark: SparkSession, base: str, original_views: DataFrame):
        self.spark = spark
        self.base = base.rstrip("/")
        self.original_views = original_views

    def load(self, before: int | None) -> tuple[DataFrame | None, DataFrame]:
        views_versions = committed_batches(self.spark, f"{self.base}/views", before)
        if not views_versions:
            return None, self.original_views.withColumn("by_stream", F.lit(False))
        views = self.spark.read.parquet(views_versions[max(views_versions)])
        parts = committed_batches(self.spark, f"{self.base}/listing", before)
        paths = [path for batch_id, path in parts.items() if batch_id in views_versions]
        listing = self.spark.read.parquet(*paths) if paths else None
        return listing, views

    def save(self, fresh_listing: DataFrame, views: DataFrame, batch_id: int) -> None:
        write_batch_version(fresh_listing.select(*LISTING_COLUMNS), f"{self.base}/listing",
                            batch_id)
        write_batch_version(views.select(*VIEW_COLUMNS, "by_stream"), f"{self.base}/views",
                            batch_id)

    def current_views(self) -> DataFrame:
        _, views = self.load(before=None)
        return views.select(*VIEW_COLUMNS)


def process_batch(state: RegistrationState, inputs: CatalogInputs, batch: DataFrame,
                  batch_id: int, profile: SnapshotProfile = IDENTIFICATION) -> None:
    """Fold one micro-batch of listing rows into the committed registration state."""
    listing_before, views_before = state.load(before=batch_id)
    fresh = batch.where(F.col("table_schema").rlike(STATE_PATTERN)
                        & F.col("table_name").rlike(profile.name_pattern)).select(*LISTING_COLUMNS)
    listing = fresh if listing_before is None else listing_before.unionByName(fresh)
    listing = listing.dropDuplicates(["path"])
    touched = _touched_states(fresh, profile)

    scoped = CatalogInputs(inputs.spark, inputs.root)
    scoped.lake_files = listing
    source_id = registry.resolve_source_id(sources_of(inputs), profile.source_name)
    candidates = view_rows(scoped, profile, source_id, check=False, states=touched,
                           existing_only=True)

    original = views_before.where(~F.col("by_stream"))
    ours = views_before.where(F.col("by_stream"))
    known = original.select("source_id", "data_table").where(F.col("data_table").isNotNull())
    wanted = candidates.join(known.distinct(), ["source_id", "data_table"], "left_anti")
    updated = (
        wanted.join(ours.select("source_id", "data_table", "id"), ["source_id", "data_table"],
                    "inner")
    )
    added = wanted.join(ours.select("source_id", "data_table"), ["source_id", "data_table"],
                        "left_anti")
    start = registry.next_id(views_before)
    numbered = registry.assign_ids(added, ["state", "year", "token"], start)
    kept_ours = ours.join(wanted.select("source_id", "data_table"),
                          ["source_id", "data_table"], "left_anti")
    views = (
        original.select(*VIEW_COLUMNS, "by_stream")
        .unionByName(kept_ours.select(*VIEW_COLUMNS, "by_stream"))
        .unionByName(conform(updated, VIEWS_SCHEMA).withColumn("by_stream", F.lit(True)))
        .unionByName(conform(numbered, VIEWS_SCHEMA).withColumn("by_stream", F.lit(True)))
    )
    state.save(fresh, views, batch_id)


def run_registration_stream(spark: SparkSession, root: str, listing: DataFrame, base: str,
                            available_now: bool = True,
                            profile: SnapshotProfile = IDENTIFICATION):
    """Start the registration stream keeping its state and checkpoint under ``base``."""
    inputs = CatalogInputs(spark, root)
    state = RegistrationState(spark, base, views_of(inputs))

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(state, inputs, batch, batch_id, profile)

    writer = (listing.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{base}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query, state


def stream_register_identification_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Register identification snapshots from the listing read as a stream."""
    base = new_output_path(spark, "stream_register_identification_snapshots")
    listing = stream_table(spark, root, "lake_files")
    _, state = run_registration_stream(spark, root, listing, base)
    return state.current_views()


def stream_register_metadata_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Register metadata snapshots from the listing read as a stream."""
    base = new_output_path(spark, "stream_register_metadata_snapshots")
    listing = stream_table(spark, root, "lake_files")
    _, state = run_registration_stream(spark, root, listing, base, profile=METADATA)
    return state.current_views()
