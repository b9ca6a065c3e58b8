"""Named inputs of the catalogue jobs, read from one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.comparison import require_comparable_types
from snapledger.operators.discovery import discover_snapshots
from snapledger.operators.snapshots import snapshot_catalog
from snapledger.profiles import SnapshotProfile
from snapledger.sources.folder_lake import FolderLake
from snapledger.sources.lake import read_table


class CatalogInputs:
    """Lazily read tables of a folder, by name.

    The folder holds ``lake_files``, ``lake_columns``, the stacked snapshot
    rows (``tmc_identification_rows``, ``tmc_metadata_rows``), ``tmc_shapes``,
    the registry (``registry_sources``, ``registry_views``), ``fips_codes``
    and ``source_descriptors``.  Tables given in ``others`` replace those of
    the folder.
    """

    def __init__(self, spark: SparkSession, root: str, others: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(others or {})
        self._catalogs: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    @cached_property
    def lake_files(self) -> DataFrame:
        return self.table("lake_files")

    @cached_property
    def lake_columns(self) -> DataFrame:
        return self.table("lake_columns")

    def rows(self, profile: SnapshotProfile) -> DataFrame:
        """The stacked snapshot rows of ``profile``."""
        return self.table(profile.rows_table)

    def shapes(self) -> DataFrame:
        """The shapefile geometries."""
        return self.table("tmc_shapes")

    def found_profile(self, profile: SnapshotProfile) -> SnapshotProfile:
        """``profile`` with the data columns and types that its rows really have.

        A column that the profile doesn't know takes part in comparisons as well.
        """
        stored = [(f.name, f.dataType.simpleString()) for f in self.rows(profile).schema.fields
                  if f.name not in ("table_schema", "table_name")]
        return profile.with_columns(stored)

    def catalog(self, profile: SnapshotProfile) -> DataFrame:
        """The per-snapshot catalogue of ``profile`` (see ``snapshot_catalog``).

        It has one row per snapshot table and several steps of a job read it
        (checks, the broadcast size check, the scan, the final labels), so it
        is cached once per input set instead of being re-derived each time.
        """
        if profile.label not in self._catalogs:
            self._catalogs[profile.label] = snapshot_catalog(
                self.lake_files, self.lake_columns, profile).cache()
        return self._catalogs[profile.label]


class FolderInputs(CatalogInputs):
    """Inputs of a lake of separate tables, which are described by their own files.

    ``root`` is the lake, ``<schema>/<table>/<part files>``.  Tables that are
    not part of it (``fips_codes``) come with ``others``, by name.
    """

    def __init__(self, spark: SparkSession, root: str, others: dict[str, DataFrame]):
        super().__init__(spark, root, others)
        self._rows: dict[str, DataFrame] = {}
        self.lake = FolderLake(spark, root)

    @cached_property
    def lake_files(self) -> DataFrame:
        return self.lake.files

    @cached_property
    def lake_columns(self) -> DataFrame:
        return self.lake.columns

    def rows(self, profile: SnapshotProfile) -> DataFrame:
        """The rows of all snapshot tables of ``profile``, one scan per table layout."""
        if profile.label not in self._rows:
            tables = discover_snapshots(self.lake_files, profile).where("table_exists")
            self._rows[profile.label] = self.lake.rows(
                tables.withColumnRenamed("state", "table_schema"))
        return self._rows[profile.label]

    def catalog(self, profile: SnapshotProfile) -> DataFrame:
        """As for stacked rows; fails when compared columns have types of different families."""
        known = profile.label in self._catalogs
        catalog = super().catalog(profile)
        if not known:
            require_comparable_types(catalog, self.lake_columns, profile)
        return catalog
