"""Jobs over whole histories: of the rows of a chain, and of registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.documents import string_member
from snapledger.operators.history import row_history
from snapledger.operators.registry import registration_history
from snapledger.operators.snapshots import require_existing_tables
from snapledger.plans.inputs import CatalogInputs
from snapledger.profiles import IDENTIFICATION
from snapledger.session import new_output_path
from snapledger.sources.registry import VIEWS_SCHEMA, conform
from snapledger.sources.storage import write_new_table


def compact_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Replace the full copies of every identification chain by one table of row histories.

    Only download times are lost: ``operators.history.restore_snapshots``
    gives back every snapshot.
    """
    inputs = CatalogInputs(spark, root)
    history = row_history(inputs.rows(IDENTIFICATION), inputs.catalog(IDENTIFICATION),
                          IDENTIFICATION)
    return write_new_table(history, new_output_path(spark, "snapshot_history"))


def registry_views_history(spark: SparkSession, root: str) -> DataFrame:
    """Every registration of every run in order, with its label and the one before."""
    runs = conform(CatalogInputs(spark, root).table("registry_view_runs"), VIEWS_SCHEMA)
    labelled = runs.select("source_id", "data_table", "id", "last_updated", string_member(
        runs["statistics"], "previous_version_comparison").alias("label"))
    return registration_history(labelled).select(
        "source_id", "data_table", "registration_no", "n_registrations", "id", "label",
        "previous_label", "relabelled", "last_updated")
