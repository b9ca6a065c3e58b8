"""Snapshot profiles: what differs between the kinds of snapshot tables.

Every kind of snapshot (identification files, cached segment metadata) goes
through the same discovery, comparison and registration steps.  A frozen
``SnapshotProfile`` carries the values that differ: the name pattern, where the
year and version token sit in the name, how the token reads as a timestamp,
which columns the comparison ignores or compares as text, and the constants of
the registry rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


# Names that scans and comparisons add to the data columns.
WORK_COLUMNS = ("state", "year", "token", "as_current", "as_previous", "role", "pair_token",
                "side", "n_prev", "n_cur")


@dataclass(frozen=True)
class SnapshotProfile:
    """Everything that distinguishes one kind of snapshot table."""

    label: str
    source_name: str
    rows_table: str
    prefix: str
    year_start: int
    token_start: int
    token_length: int
    token_pattern: str
    token_format: str
    data_columns: tuple[tuple[str, str], ...]
    renamed_columns: dict[str, str] = field(default_factory=dict)
    ignored_columns: tuple[str, ...] = ()
    text_columns: tuple[str, ...] = ()
    data_type: str = "TABULAR"
    interval_version: str = "YEAR"
    publisher: str | None = None
    source_url: str | None = None
    download_url: str | None = None
    tiles_url: str | None = None

    @property
    def name_pattern(self) -> str:
        """Regex a table name must match; there is no end anchor on purpose."""
        return f"^{self.prefix}_[0-9]{{4}}_v"

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.data_columns]

    @property
    def compared_columns(self) -> list[str]:
        """Physical columns that take part in row comparisons."""
        return [c for c in self.column_names if c not in self.ignored_columns]

    def output_name(self, column: str) -> str:
        return self.renamed_columns.get(column, column)

    def with_columns(self, stored: list[tuple[str, str]]) -> SnapshotProfile:
        """This profile for rows with the ``stored`` columns (name, Spark type).

        Known columns keep their order and take the stored type, if there is
        one; further ones follow.  A name that the comparison uses itself is
        published with a prefix.
        """
        types, known = dict(stored), set(self.column_names)
        extra = [(name, kind) for name, kind in stored if name not in known]
        if not extra and all(types.get(name, kind) == kind for name, kind in self.data_columns):
            return self
        taken = {self.output_name(c) for c in known} | set(WORK_COLUMNS)
        return replace(
            self, data_columns=(*[(n, types.get(n, kind)) for n, kind in self.data_columns], *extra),
            renamed_columns=self.renamed_columns | {
                name: f"stored_{name}" for name, _ in extra if name in taken})


# Data columns of the stacked identification rows, in published order, with the
# Spark type each is published as.
IDENTIFICATION_COLUMNS = (
    ("tmc", "string"),
    ("road", "string"),
    ("direction", "string"),
    ("intersection", "string"),
    ("state", "string"),
    ("county", "string"),
    ("zip", "string"),
    ("start_latitude", "double"),
    ("start_longitude", "double"),
    ("end_latitude", "double"),
    ("end_longitude", "double"),
    ("miles", "double"),
    ("road_order", "float"),
    ("f_system", "smallint"),
    ("faciltype", "smallint"),
    ("thrulanes", "bigint"),
    ("aadt", "int"),
    ("nhs", "smallint"),
    ("isprimary", "boolean"),
    ("route_numbers", "array<string>"),
    ("active_start_date", "date"),
    ("active_end_date", "date"),
    ("download_timestamp", "timestamp_ntz"),
    ("nhs_pct", "double"),
)

# Data columns of the stacked metadata rows, in published order.
METADATA_COLUMNS = (
    ("tmc", "string"),
    ("tmctype", "string"),
    ("roadnumber", "string"),
    ("roadname", "string"),
    ("firstname", "string"),
    ("direction", "string"),
    ("county", "string"),
    ("state_code", "string"),
    ("f_system", "smallint"),
    ("faciltype", "smallint"),
    ("structype", "smallint"),
    ("thrulanes", "int"),
    ("route_sign", "smallint"),
    ("aadt", "int"),
    ("aadt_singl", "int"),
    ("aadt_combi", "int"),
    ("is_nhs", "boolean"),
    ("miles", "double"),
    ("urban_code", "string"),
    ("bounding_box", "string"),
)

# Identification snapshots: names like tmc_identification_2020_v20210315t101500.
# Year at characters 20-23, token at 26-40 (yyyymmdd, 't', HHMMSS).
IDENTIFICATION = SnapshotProfile(
    label="identification",
    source_name="PROBE:TMC_IDENTIFICATION",
    rows_table="tmc_identification_rows",
    prefix="tmc_identification",
    year_start=20,
    token_start=26,
    token_length=15,
    token_pattern="^[0-9]{8}T[0-9]{6}$",
    token_format="yyyyMMdd'T'HHmmss",
    data_columns=IDENTIFICATION_COLUMNS,
    renamed_columns={"state": "state_abbr"},
    ignored_columns=("download_timestamp",),
    publisher="PROBE_VENDOR",
    source_url="https://downloads.example.org/probe/",
    download_url="https://downloads.example.org/probe/",
)

# Metadata snapshots: names like tmc_metadata_2020_v20210315101500.
# Year at characters 14-17, token at 20-33 (yyyymmddHHMMSS).
METADATA = SnapshotProfile(
    label="metadata",
    source_name="PROBE:TMC_METADATA",
    rows_table="tmc_metadata_rows",
    prefix="tmc_metadata",
    year_start=14,
    token_start=20,
    token_length=14,
    token_pattern="^[0-9]{14}$",
    token_format="yyyyMMddHHmmss",
    data_columns=METADATA_COLUMNS,
    text_columns=("bounding_box",),
    publisher="CATALOG_TEAM",
)

PROFILES = {p.label: p for p in (IDENTIFICATION, METADATA)}
