"""Jobs over the lake listing: tables, columns, discovery, chains and scans.

Each job takes a session and the folder holding the lake's tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators import discovery, versions
from snapledger.operators.snapshots import scan_snapshots
from snapledger.plans.inputs import CatalogInputs
from snapledger.profiles import IDENTIFICATION, METADATA, SnapshotProfile
from snapledger.sources import lake
from snapledger.sources.folder_lake import FolderLake


def list_lake_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables of the lake with file count, bytes and first and last landing time."""
    return lake.list_lake_tables(CatalogInputs(spark, root).lake_files)


def column_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Declared columns of every listed data table, numbered densely from one."""
    inputs = CatalogInputs(spark, root)
    return lake.column_inventory(inputs.lake_columns, inputs.lake_files)


def discover(spark: SparkSession, root: str, profile: SnapshotProfile) -> DataFrame:
    return discovery.discover_snapshots(CatalogInputs(spark, root).lake_files, profile)


def discover_identification_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Identification snapshots of the listing, split into state, year and token."""
    return discover(spark, root, IDENTIFICATION)


def discover_metadata_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Metadata snapshots of the listing, split into state, year and token."""
    return discover(spark, root, METADATA)


def pair_snapshot_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each identification snapshot with the previous token of its chain."""
    snaps = discover(spark, root, IDENTIFICATION)
    return versions.pair_versions(snaps).select("state", "year", "token", "prev_token")


def number_snapshot_versions(spark: SparkSession, root: str) -> DataFrame:
    """Year-based registry version and position in the chain of every snapshot."""
    snaps = discover(spark, root, IDENTIFICATION)
    return versions.number_versions(snaps).select(
        "state", "year", "token", "version", "snapshot_index")


def state_geography_codes(spark: SparkSession, root: str) -> DataFrame:
    """Geography code of every snapshot state, with the number of codes found."""
    inputs = CatalogInputs(spark, root)
    states = (
        discovery.discover_snapshots(inputs.lake_files, IDENTIFICATION).select("state")
        .unionByName(discovery.discover_snapshots(inputs.lake_files, METADATA).select("state"))
    )
    return versions.state_geography_codes(states, inputs.table("fips_codes"))


def undiscovered_snapshot_like_tables(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot-like tables that discovery skips or merges, with the reason."""
    return discovery.undiscovered_snapshot_like_tables(
        CatalogInputs(spark, root).lake_files, [IDENTIFICATION, METADATA])


def late_snapshot_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Identification snapshots that landed after a newer version of their chain."""
    return discovery.late_snapshot_arrivals(CatalogInputs(spark, root).lake_files, IDENTIFICATION)


def scan(spark: SparkSession, root: str, profile: SnapshotProfile) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return scan_snapshots(inputs.rows(profile), inputs.catalog(profile), profile)


def scan_identification_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every existing identification snapshot, tagged with its version."""
    return scan(spark, root, IDENTIFICATION)


def scan_metadata_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every existing metadata snapshot, tagged with its version."""
    return scan(spark, root, METADATA)



def folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, types, rows and nulls of every table under ``folder``, known from its files alone."""
    return FolderLake(spark, folder).inventory().select(
        "table_schema", "table_name", "column_name", F.col("column_number").cast("int"),
        "column_type", "n_rows", "n_null")
