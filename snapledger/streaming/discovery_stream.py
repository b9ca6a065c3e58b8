"""Discovering snapshots continuously as files land in the lake.

The file listing is read as a stream.  A streaming aggregation keeps one
state row per (state, year, token), so the state grows with the number of
snapshots, not files.  Each micro-batch emits the complete discovery result,
written as a new committed version; a late base table flips the
``table_exists`` flag of a snapshot first seen through its ``_bak`` copy.
The checkpoint makes restarts resume where they stopped, and a re-run batch
writes a new attempt instead of duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators.discovery import STATE_PATTERN, snapshot_table_name
from snapledger.profiles import IDENTIFICATION, SnapshotProfile
from snapledger.session import new_output_path
from snapledger.sources.storage import latest_batch_path, write_batch_version
from snapledger.streaming.sources import stream_table


def streaming_discovery(listing: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """Streaming discovery over a (streaming) listing: one row per snapshot."""
    year = F.substring("table_name", profile.year_start, 4).cast("smallint")
    token = F.substring("table_name", profile.token_start, profile.token_length)
    candidates = (
        listing.where(F.col("table_schema").rlike(STATE_PATTERN)
                      & F.col("table_name").rlike(profile.name_pattern))
        .select(F.col("table_schema").alias("state"), year.alias("year"), token.alias("token"),
                F.col("table_name").alias("listed_name"))
    )
    rebuilt = snapshot_table_name(profile, F.col("year"), F.col("token"))
    return (
        candidates.groupBy("state", "year", "token")
        .agg(F.max(F.col("listed_name") == rebuilt).alias("table_exists"))
        .select("state", "year", "token", rebuilt.alias("table_name"), "table_exists")
    )


def run_discovery_stream(spark: SparkSession, listing: DataFrame, output: str, checkpoint: str,
                         profile: SnapshotProfile = IDENTIFICATION,
                         available_now: bool = True):
    """Start the discovery stream writing committed versions under ``output``.

    With ``available_now`` the query processes everything that has landed
    and stops; otherwise it keeps running and the query handle is returned.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, output, batch_id)

    writer = (streaming_discovery(listing, profile).writeStream.outputMode("complete")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_discovered(spark: SparkSession, output: str) -> DataFrame:
    """The latest committed discovery result written under ``output``."""
    path = latest_batch_path(spark, output)
    if path is None:
        return spark.createDataFrame(
            [], "state string, year smallint, token string, table_name string, "
                "table_exists boolean")
    return spark.read.parquet(path)


def stream_discover_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Discover identification snapshots from the listing read as a stream."""
    base = new_output_path(spark, "stream_discover_snapshots")
    listing = stream_table(spark, root, "lake_files")
    run_discovery_stream(spark, listing, f"{base}/discovered", f"{base}/checkpoint")
    return read_discovered(spark, f"{base}/discovered")
