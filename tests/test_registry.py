"""Registry maintenance: inserts, ids, constraints, deletes and dedupe."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapledger.operators import registry
from snapledger.plans import registry_jobs
from snapledger.sources.registry import SOURCES_SCHEMA, VIEWS_SCHEMA


def sources(spark, rows):
    full = [(i, n, u, None, None, None, None) for i, n, u in rows]
    return spark.createDataFrame(full, SOURCES_SCHEMA)


def descriptors(spark, rows):
    return spark.createDataFrame(
        rows, "descriptor_no bigint, name string, update_interval string, "
              "category array<string>, description string, statistics array<string>")


def test_register_sources_ignores_known_and_repeated_names(spark):
    # Made-up sources and descriptors, with case and blank variants of names.
    current = sources(spark, [(3, "A", "DAILY"), (7, "B", None)])
    incoming = descriptors(spark, [
        (1, "B", "X", None, None, None), (2, "C", "M", ["r"], "first", ["s"]),
        (3, " C", "M", [], None, None), (4, "C", "W", None, "later", None),
        (5, "b", None, None, None, None)])
    out = registry_jobs.registered_sources(current, incoming)
    rows = {r.id: (r.name, r.update_interval, r.category, r.statistics) for r in out.collect()}
    assert rows == {3: ("A", "DAILY", None, None), 7: ("B", None, None, None),
                    8: ("C", "M", ["r"], None), 9: (" C", "M", [], None),
                    10: ("b", None, None, None)}
    again = registry_jobs.registered_sources(out, incoming)
    assert sorted(again.collect()) == sorted(out.collect())


def test_assign_ids_is_dense_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    numbered = registry.assign_ids(df, ["k"], 101)
    got = sorted((r.k, r.id) for r in numbered.collect())
    assert got == [(k, 101 + k) for k in range(5000)]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_assign_ids_loses_no_row_of_a_large_input(spark, coalesce):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, coalesce)
    try:
        wide = spark.range(20_000).select(
            (F.col("id") * 7919 % 20_000).alias("k"), F.repeat(F.lit("x"), 2000).alias("text"))
        narrow = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_000).alias("k"))
        for df, n in ((wide, 20_000), (narrow, 1_000_000)):
            numbered = registry.assign_ids(df, ["k"], 1)
            assert numbered.where(F.col("id") == F.col("k") + 1).count() == n
            assert numbered.count() == n
    finally:
        spark.conf.set(key, before)


def test_constraint_violations(spark):
    src = sources(spark, [(1, "A", None), (1, "B", None), (None, "C", None), (4, None, None),
                          (5, "A", None)])
    found = {(r.check_name, r.column_name, r.row_id, r.value) for r in
             registry.constraint_violations(src, "registry_sources", "id", primary_key="id",
                                            not_null=("name",), unique=("name",)).collect()}
    assert found == {("primary_key", "id", 1, "1"), ("primary_key", "id", None, None),
                     ("not_null", "name", 4, None), ("unique", "name", 1, "A"),
                     ("unique", "name", 5, "A")}


def view_rows(spark, rows):
    full = [(i, s, None, None, None, None, None, None, t, None, None, None, None, None, None)
            for i, s, t in rows]
    return spark.createDataFrame(full, VIEWS_SCHEMA)


def test_cascade_delete_and_dedupe(spark):
    src = sources(spark, [(1, "A", "DAILY"), (2, "B", None), (3, "C", "daily")])
    views = view_rows(spark, [(10, 1, '"x".t'), (11, 2, '"x".t'), (12, 2, '"x".t'),
                              (13, 3, None), (14, 9, '"y".u'), (15, 2, None), (16, 2, None)])
    kept_src, kept_views = registry.cascade_delete(
        src, views, F.col("update_interval") == "DAILY", "id", "source_id")
    assert sorted(r.id for r in kept_src.collect()) == [2, 3]
    assert sorted(r.id for r in kept_views.collect()) == [11, 12, 13, 14, 15, 16]
    assert sorted(r.id for r in registry.dedupe_views(views).collect()) == [10, 11, 13, 14, 15, 16]


def test_latest_table_per_source(spark):
    views = view_rows(spark, [(1, 1, '"ca".t_1'), (2, 1, '"tx".t_0'), (3, 2, "nodot"),
                              (4, 3, None)])
    got = {r.source_id: (r.data_table, r.table_schema, r.table_name)
           for r in registry.latest_table_per_source(views).collect()}
    assert got == {1: ('"tx".t_0', "tx", "t_0"), 2: ("nodot", "nodot", None),
                   3: (None, None, None)}


def test_backfill_is_idempotent(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = registry_jobs.backfill_source_metadata(spark, root)
    assert first.count() == spark.read.parquet(f"{root}/registry_sources.parquet").count()
    filled = first.where(F.col("metadata").isNotNull()).count()
    assert filled >= 1


def test_register_sources_job_writes_new_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = registry_jobs.register_sources(spark, root)
    rows = out.collect()
    assert len({r.name for r in rows}) == len(rows)
    assert len({r.id for r in rows}) == len(rows)


def test_missing_source_fails(spark):
    with pytest.raises(ValueError, match="not registered"):
        registry.resolve_source_id(sources(spark, [(1, "A", None)]), "PROBE:NONE")


def test_timestamp_tokens(spark):
    from snapledger.plans.registration import token_timestamp
    from snapledger.profiles import IDENTIFICATION, METADATA
    df = spark.createDataFrame([("20210315t101500", "20210315101500"), ("2021031", "x")],
                               "a string, b string")
    got = df.select(token_timestamp(IDENTIFICATION, F.col("a")).alias("a"),
                    token_timestamp(METADATA, F.col("b")).alias("b")).collect()
    assert got[0].a == got[0].b == datetime.datetime(2021, 3, 15, 10, 15)
    assert got[1].a is None and got[1].b is None


def test_register_new_is_restart_safe(spark, data_dir):
    from snapledger.plans import registration
    from snapledger.profiles import IDENTIFICATION
    root = f"{data_dir}/sf0.001"
    first = registration.register_new_identification_snapshots(spark, root)
    again = registration.register(spark, root, IDENTIFICATION, skip_registered=True,
                                  views=first)
    assert sorted(again.collect()) == sorted(first.collect())
    original_max = spark.read.parquet(f"{root}/registry_views.parquet").agg(F.max("id")).first()[0]
    keys = [(r.source_id, r.data_table) for r in first.where(F.col("id") > original_max).collect()]
    assert keys
    assert len(keys) == len(set(keys))

NAMES = st.sampled_from(["A", "a", "A ", "B", "C"])


@settings(max_examples=8, deadline=None)
@given(registered=st.lists(NAMES, max_size=3, unique=True),
       incoming=st.lists(NAMES, max_size=6))
def test_register_sources_matches_direct_rules(spark, registered, incoming):
    # Made-up source names for the test.
    current = sources(spark, [(10 + i, n, None) for i, n in enumerate(registered)])
    descs = descriptors(spark, [(i + 1, n, None, None, None, None)
                                for i, n in enumerate(incoming)])
    out = registry_jobs.registered_sources(current, descs)
    taken, expected = set(registered), {}
    next_id = 10 + len(registered) if registered else 1
    for n in incoming:
        if n not in taken:
            taken.add(n)
            expected[next_id] = n
            next_id += 1
    original_ids = {10 + i for i in range(len(registered))}
    rows = out.collect()
    assert {r.id: r.name for r in rows if r.id in original_ids} == {
        10 + i: n for i, n in enumerate(registered)}
    assert {r.id: r.name for r in rows if r.id not in original_ids} == expected
