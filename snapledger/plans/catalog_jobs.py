"""Keeping the catalogue of a lake of separate tables, from nothing and run after run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import registry
from snapledger.plans.inputs import FolderInputs
from snapledger.plans.registration import appended_views, unregistered, view_rows
from snapledger.plans.registry_jobs import check_source_names, registered_sources
from snapledger.profiles import IDENTIFICATION, METADATA
from snapledger.sources.registry_store import RegistryStore


def update_catalog(spark: SparkSession, lake: str, registry_base: str, descriptors: DataFrame,
                   fips_codes: DataFrame) -> DataFrame:
    """Register new sources and snapshots of the tables under ``lake``; returns all views.

    Continues the newest registry published under ``registry_base``, or starts
    one.  Snapshots already registered keep their rows as they are.  Columns
    and types come from the tables themselves.  Sources and views are
    published together once every step has succeeded, so a failed run changes
    nothing, and running again without new tables adds nothing.
    """
    store = RegistryStore(spark, registry_base)
    newest = store.newest_commit()
    published = store.read(newest)
    sources = registered_sources(published["registry_sources"], descriptors)
    check_source_names(sources)
    views = published["registry_views"]
    inputs = FolderInputs(spark, lake, {"fips_codes": fips_codes})
    for profile in (IDENTIFICATION, METADATA):
        source_id = registry.resolve_source_id(sources, profile.source_name)
        fresh = unregistered(view_rows(inputs, profile, source_id), views)
        views = appended_views(views, fresh)
    return store.publish({"registry_sources": sources, "registry_views": views}, after=newest)[
        "registry_views"]
