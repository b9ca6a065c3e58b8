"""A lake of separate tables: run-time columns, type families, and a registry that lasts."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from test_plans import plan_text
from snapledger.plans.catalog_jobs import update_catalog
from snapledger.plans.inputs import FolderInputs
from snapledger.plans.registration import view_rows
from snapledger.profiles import IDENTIFICATION
from snapledger.sources.folder_lake import FolderLake, common_type
from snapledger.sources.registry_store import RegistryStore

NAMES = ("PROBE:TMC_IDENTIFICATION", "PROBE:TMC_METADATA")


def table(spark, lake, name, rows, columns):
    """One snapshot table of schema ny, made up for the test."""
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{lake}/ny/{name}")


def ident(month: int) -> str:
    return f"tmc_identification_2020_v2021{month:02d}01t000000"


def others(spark):
    descriptors = spark.createDataFrame(
        [(i, name, None, None, None) for i, name in enumerate(NAMES)],
        "descriptor_no long, name string, update_interval string, category array<string>, "
        "description string")
    return descriptors, spark.createDataFrame([("ny", "36")], "state string, state_code string")


def labels(spark, lake):
    inputs = FolderInputs(spark, lake, {"fips_codes": others(spark)[1]})
    rows = view_rows(inputs, IDENTIFICATION, 1).orderBy("token").collect()
    return [r.statistics.split('"')[3] for r in rows]


def test_a_column_unknown_to_the_profile_is_compared(spark, workdir):
    columns = "tmc string, lanes_open int, year int"
    table(spark, workdir, ident(1), [("a", 1, 5), ("b", 2, 5)], columns)
    table(spark, workdir, ident(2), [("a", 1, 5), ("b", 2, 5)], columns.replace("int", "long"))
    table(spark, workdir, ident(3), [("a", 1, 5), ("b", 3, 5)], columns)
    table(spark, workdir, ident(4), [("a", 1, 5), ("b", 3, 6)], columns)
    table(spark, workdir, ident(5), [("a", 1)], "tmc string, lanes_open int")
    assert labels(spark, workdir) == [
        "INITIAL_VERSION", "UNCHANGED", "DATA_CHANGED", "DATA_CHANGED", "SCHEMA_CHANGED"]


def test_types_of_different_families_fail_and_name_the_column(spark, workdir):
    table(spark, workdir, ident(1), [("a", 1)], "tmc string, aadt int")
    table(spark, workdir, ident(2), [("a", "1")], "tmc string, aadt string")
    with pytest.raises(ValueError, match="aadt of \"ny\".*text, before integer"):
        labels(spark, workdir)


def test_files_describe_their_tables(spark, workdir):
    table(spark, workdir, "roads", [("a", [1.5]), (None, None), (None, [])],
          "`Name` string, `values` array<double>")
    table(spark, workdir, "none", [], "id long, at timestamp_ntz")
    # A file that Spark didn't write has no schema of Spark's in its footer.
    plain = pa.table({"id": pa.array([1, None], pa.int16()), "day": pa.array([None, 1], pa.date32())})
    Path(workdir, "ny", "plain").mkdir()
    pyarrow.parquet.write_table(plain, f"{workdir}/ny/plain/part.parquet")
    got = {(r.table_name, r.column_number): (r.column_name, r.column_type, r.n_rows, r.n_null)
           for r in FolderLake(spark, workdir).columns.collect()}
    assert got == {
        ("roads", 1): ("Name", "text", 3, 2), ("roads", 2): ("values", "double precision[]", 3, None),
        ("none", 1): ("id", "bigint", 0, 0), ("none", 2): ("at", "timestamp without time zone", 0, 0),
        ("plain", 1): ("id", "smallint", 2, 1), ("plain", 2): ("day", "date", 2, 1)}


def test_tables_with_other_columns_are_read_together(spark, workdir):
    table(spark, workdir, "x", [(1, "a")], "id int, name string")
    table(spark, workdir, "y", [(2.5, 7)], "size float, id long")
    lake = FolderLake(spark, workdir)
    rows = lake.rows(lake.files).select("table_name", "id", "name", "size").collect()
    assert {tuple(r) for r in rows} == {("x", 1, "a", None), ("y", 7, None, 2.5)}
    assert common_type({"int", "smallint"}) == "int"
    assert common_type({"int", "string"}) == "string"
    assert common_type({"float", "decimal(5,2)"}) == "double"


def test_rows_are_tagged_without_a_pattern_search(spark, workdir):
    table(spark, workdir, "x", [(1,), (2,)], "id int")
    lake = FolderLake(spark, workdir)
    rows = lake.rows(lake.files)
    assert "regexp" not in plan_text(rows)
    assert {tuple(r) for r in rows.collect()} == {("ny", "x", 1), ("ny", "x", 2)}


def test_runs_continue_the_newest_registry(spark, workdir):
    lake, base = f"{workdir}/lake", f"{workdir}/registry"
    table(spark, lake, ident(2), [("a",)], "tmc string")
    table(spark, lake, "tmc_metadata_2020_v20210101000000", [("a",)], "tmc string")
    first = update_catalog(spark, lake, base, *others(spark)).orderBy("id").collect()
    assert [(r.id, r.source_id) for r in first] == [(1, 1), (2, 2)]
    table(spark, lake, ident(1), [("b",)], "tmc string")
    second = update_catalog(spark, lake, base, *others(spark)).orderBy("id").collect()
    assert second[:2] == first and second[2].data_table == f'"ny".{ident(1)}'
    third = update_catalog(spark, lake, base, *others(spark)).orderBy("id").collect()
    assert third == second

    # A table without a geography code fails the run, and the registry stays as it was.
    spark.createDataFrame([("a",)], "tmc string").write.parquet(f"{lake}/zz/{ident(1)}")
    with pytest.raises(ValueError, match="geography"):
        update_catalog(spark, lake, base, *others(spark))
    store = RegistryStore(spark, base)
    assert store.newest_commit() == 3
    assert store.read()["registry_views"].orderBy("id").collect() == second


def test_tables_are_published_together_or_not_at_all(spark, workdir):
    store = RegistryStore(spark, workdir)
    empty = store.read()
    assert all(not table.count() for table in empty.values())
    broken = empty["registry_views"].withColumn("data_type", F.raise_error(F.lit("broken")))
    with pytest.raises(Exception, match="broken"):
        store.publish({"registry_sources": empty["registry_sources"],
                       "registry_views": broken.union(spark.range(1).select(
                           *[F.raise_error(F.lit("broken")).cast(f.dataType).alias(f.name)
                             for f in broken.schema]))})
    assert store.newest_commit() == 0
    store.publish(empty)
    with pytest.raises(RuntimeError, match="another run"):
        store.publish(empty, after=0)
    with pytest.raises(ValueError, match="together"):
        store.publish({"registry_views": empty["registry_views"]})
    assert store.newest_commit() == 1
