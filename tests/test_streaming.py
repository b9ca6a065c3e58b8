"""Streaming jobs: late files, restarts from the checkpoint, no duplicates."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from helpers import LAKE_FILES_DDL, write_lake
from snapledger.operators.discovery import discover_snapshots
from snapledger.profiles import IDENTIFICATION
from snapledger.sources.registry import SOURCES_SCHEMA, VIEWS_SCHEMA
from snapledger.streaming import discovery_stream, registration_stream, shapes_stream

T0 = datetime.datetime(2024, 1, 1)


def listing_rows(tables):
    return [(f"warehouse/{s}/{t}/part-0.parquet", s, t, T0, 1) for s, t in
            (k.split(".", 1) for k in tables)]


def test_discovery_stream_updates_late_base_and_restarts(spark, workdir):
    base = "ny.tmc_identification_2020_v20210101t000000"
    other = "nj.tmc_identification_2021_v20220101t000000"
    listing = f"{workdir}/listing"
    spark.createDataFrame(listing_rows([base + "_bak", other]), LAKE_FILES_DDL) \
        .write.parquet(listing)
    schema = spark.read.parquet(listing).schema
    out, ck = f"{workdir}/out", f"{workdir}/ck"

    def run():
        stream = spark.readStream.schema(schema).parquet(listing)
        discovery_stream.run_discovery_stream(spark, stream, out, ck)
        return {(r.state, r.token): r.table_exists
                for r in discovery_stream.read_discovered(spark, out).collect()}

    assert run() == {("ny", "20210101t000000"): False, ("nj", "20220101t000000"): True}
    spark.createDataFrame(listing_rows([base]), LAKE_FILES_DDL).write.mode("append") \
        .parquet(listing)
    final = run()
    assert final == {("ny", "20210101t000000"): True, ("nj", "20220101t000000"): True}
    assert run() == final
    batch = discover_snapshots(spark.read.parquet(listing), IDENTIFICATION)
    assert {(r.state, r.token): r.table_exists for r in batch.collect()} == final


def test_shapes_stream_restart_without_duplicates(spark, workdir):
    folder = f"{workdir}/shapes"
    good = '{"type":"MultiLineString","coordinates":[[[1,2],[3,4]]]}'
    first = [(1, "a", 2021, good), (2, "b", 2021, '{"type":"Point"'), (3, "c", 2021, None)]
    ddl = "shape_id bigint, tmc string, shape_year smallint, geojson string"
    spark.createDataFrame(first, ddl).write.parquet(folder)
    schema = spark.read.parquet(folder).schema
    paths = (f"{workdir}/curated", f"{workdir}/quarantine", f"{workdir}/ck")

    def run():
        shapes_stream.run_shapes_stream(spark.readStream.schema(schema).parquet(folder), *paths)

    run()
    spark.createDataFrame([(4, "d", 2023, good)], ddl).write.mode("append").parquet(folder)
    run()
    run()
    curated = sorted(r.shape_id for r in spark.read.parquet(paths[0]).collect())
    quarantine = sorted((r.shape_id, r.reason) for r in spark.read.parquet(paths[1]).collect())
    assert curated == [1, 4]
    assert quarantine == [(2, "invalid"), (3, "null")]


def test_registration_stream_relabels_successor_of_late_snapshot(spark, workdir):
    a = {"tmc": "a", "miles": 1.0}
    b = {"tmc": "b", "miles": 2.0}
    v1 = "ny.tmc_identification_2020_v20210101t000000"
    v2 = "ny.tmc_identification_2020_v20210201t000000"
    v3 = "ny.tmc_identification_2020_v20210301t000000"
    cols = ["tmc", "miles"]
    write_lake(spark, workdir, {v1: [a], v2: [b], v3: [a]}, columns={v1: cols, v2: cols, v3: cols})
    spark.createDataFrame([(5, "PROBE:TMC_IDENTIFICATION", None, None, None, None, None)],
                          SOURCES_SCHEMA).write.parquet(f"{workdir}/registry_sources.parquet")
    spark.createDataFrame([(40, 5, *[None] * 13)], VIEWS_SCHEMA) \
        .write.parquet(f"{workdir}/registry_views.parquet")
    spark.createDataFrame([("ny", "36")], "state string, state_code string") \
        .write.parquet(f"{workdir}/fips_codes.parquet")
    listing = f"{workdir}/listing"
    spark.createDataFrame(listing_rows([v1, v3]), LAKE_FILES_DDL).write.parquet(listing)
    schema = spark.read.parquet(listing).schema
    base = f"{workdir}/stream"

    def run():
        stream = spark.readStream.schema(schema).parquet(listing)
        _, state = registration_stream.run_registration_stream(spark, workdir, stream, base)
        return {r.data_table: (r.id, json.loads(r.statistics)["previous_version_comparison"])
                for r in state.current_views().where(F.col("data_table").isNotNull()).collect()}

    first = run()
    assert [label for _, label in sorted(first.values())] == ["INITIAL_VERSION", "UNCHANGED"]
    spark.createDataFrame(listing_rows([v2]), LAKE_FILES_DDL).write.mode("append").parquet(listing)
    second = run()
    key3 = '"ny".tmc_identification_2020_v20210301t000000'
    assert second[key3] == (first[key3][0], "DATA_CHANGED")
    assert second['"ny".tmc_identification_2020_v20210201t000000'][1] == "DATA_CHANGED"
    assert len({i for i, _ in second.values()}) == 3
    assert all(i > 40 for i, _ in second.values())
    assert run() == second


def test_registration_stream_over_several_batches_matches_batch_job(spark, data_dir, workdir):
    from snapledger.plans import registration
    root = f"{data_dir}/sf0.001"
    listing = f"{workdir}/listing"
    files = spark.read.parquet(f"{root}/lake_files.parquet")
    # Files land in four groups, in path order rather than time order, so that
    # older versions of a chain often arrive after newer ones.
    ranked = files.withColumn("group", F.abs(F.hash("path")) % 4)
    for g in range(4):
        ranked.where(F.col("group") == g).drop("group").coalesce(1).write.mode("append") \
            .parquet(listing)
    stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1) \
        .parquet(listing)
    _, state = registration_stream.run_registration_stream(spark, root, stream,
                                                          f"{workdir}/stream")
    streamed = state.current_views()
    batch = registration.register_new_identification_snapshots(spark, root)
    cols = [c for c in batch.columns if c != "id"]
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0
    original_max = spark.read.parquet(f"{root}/registry_views.parquet").agg(F.max("id")).first()[0]
    new_ids = [r.id for r in streamed.where(F.col("id") > original_max).collect()]
    assert len(new_ids) == len(set(new_ids)) == batch.count() - streamed.where(
        F.col("id") <= original_max).count()


def test_discovery_stream_over_several_batches_matches_batch_job(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    listing = f"{workdir}/listing"
    files = spark.read.parquet(f"{root}/lake_files.parquet")
    ranked = files.withColumn("group", F.abs(F.hash("path")) % 5)
    for g in range(5):
        ranked.where(F.col("group") == g).drop("group").coalesce(1).write.mode("append") \
            .parquet(listing)
    stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 2) \
        .parquet(listing)
    out = f"{workdir}/out"
    discovery_stream.run_discovery_stream(spark, stream, out, f"{workdir}/ck")
    streamed = discovery_stream.read_discovered(spark, out)
    batch = discover_snapshots(files, IDENTIFICATION)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
