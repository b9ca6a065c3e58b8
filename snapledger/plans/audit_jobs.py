"""Audits of the registry against the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapledger.operators import comparison, fingerprints, registry
from snapledger.operators.snapshots import require_existing_tables
from snapledger.plans.inputs import CatalogInputs
from snapledger.plans.registry_jobs import sources_of, views_of
from snapledger.profiles import IDENTIFICATION, METADATA
from snapledger.session import new_output_path
from snapledger.sources.registry_store import RegistryStore
from snapledger.sources.storage import write_new_table

# What a check remembers of the snapshots it saw.
SNAPSHOT = [("state", T.StringType()), ("year", T.ShortType()), ("token", T.StringType())]
FINDINGS = {name: T.StructType([T.StructField(*field) for field in [*SNAPSHOT, *fields]])
            for name, fields in {
                "snapshot_prints": [
                    ("range", T.IntegerType()), ("n_rows", T.LongType()),
                    ("sum_a", T.DecimalType(38, 0)), ("sum_b", T.DecimalType(38, 0))],
                "snapshot_labels": [("label", T.StringType())]}.items()}


def stale_view_labels(spark: SparkSession, root: str) -> DataFrame:
    """Registered snapshot views whose stored comparison label is no longer right.

    For both snapshot kinds, every registered view of the profile's source
    whose data_table names a discovered snapshot is checked: the label stored
    in ``statistics`` is compared with the label recomputed from the lake
    today.  A late older version, a rerun or a lost label shows up here.
    One row per (view id) whose stored label differs (null counts as a
    label).
    """
    inputs = CatalogInputs(spark, root)
    views = views_of(inputs)
    sources = sources_of(inputs)
    parts = []
    for profile in (IDENTIFICATION, METADATA):
        catalog = inputs.catalog(profile)
        require_existing_tables(catalog)
        labels = comparison.classify_snapshots(inputs.rows(profile), catalog,
                                               inputs.found_profile(profile))
        current = (
            labels.join(catalog.select("state", "year", "token", "table_name"),
                        ["state", "year", "token"], "inner")
            .select(F.concat(F.lit('"'), F.col("state"), F.lit('".'), F.col("table_name"))
                    .alias("data_table"),
                    F.col("previous_version_comparison").alias("current_label"))
        )
        try:
            source_id = registry.resolve_source_id(sources, profile.source_name)
        except ValueError:
            continue
        stored = views.where(F.col("source_id") == source_id).select(
            F.col("id").alias("view_id"), "source_id", "data_table",
            F.get_json_object("statistics", "$.previous_version_comparison").alias("stored_label"))
        parts.append(
            stored.join(current, "data_table", "inner")
            .where(~F.col("stored_label").eqNullSafe(F.col("current_label")))
            .select("view_id", "source_id", "data_table", "stored_label", "current_label"))
    if not parts:
        return spark.createDataFrame(
            [], "view_id bigint, source_id bigint, data_table string, stored_label string, "
                "current_label string")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_snapshots(inputs: CatalogInputs, findings_base: str) -> DataFrame:
    """What happened to the identification snapshots since the last check of ``findings_base``.

    One row per snapshot that this check or the last one saw: ``status`` is
    added, deleted, rewritten or same, by the bag of its rows without download
    times; ``old_label`` and ``new_label`` are its comparison labels then and
    now.  A check stores fingerprints and labels for the next one, but no
    rows.  The first check finds everything added.
    """
    store = RegistryStore(inputs.spark, findings_base, FINDINGS)
    newest = store.newest_commit()
    last = store.read(newest)
    catalog, profile = inputs.catalog(IDENTIFICATION), inputs.found_profile(IDENTIFICATION)
    require_existing_tables(catalog)
    rows = inputs.rows(IDENTIFICATION)
    prints = write_new_table(fingerprints.fingerprint_snapshots(rows, catalog, profile),
                             new_output_path(inputs.spark, "snapshot_prints"))
    labels = fingerprints.classify_by_fingerprint(rows, catalog, profile, prints)
    found = store.publish({"snapshot_prints": prints, "snapshot_labels": labels.withColumnRenamed(
        "previous_version_comparison", "label")}, after=newest)
    key = comparison.PAIR
    changed = fingerprints.differing_ranges(
        last["snapshot_prints"], found["snapshot_prints"], key).select(*key).distinct()
    then = last["snapshot_labels"].withColumnRenamed("label", "old_label").withColumn(
        "then", F.lit(True))
    now = found["snapshot_labels"].withColumnRenamed("label", "new_label").withColumn(
        "now", F.lit(True))
    return (
        then.join(now, key, "full").join(changed.withColumn("changed", F.lit(True)), key, "left")
        .select(*key,
                F.when(F.col("then").isNull(), F.lit("added"))
                .when(F.col("now").isNull(), F.lit("deleted"))
                .when(F.col("changed"), F.lit("rewritten")).otherwise(F.lit("same")).alias("status"),
                "old_label", "new_label")
    )
