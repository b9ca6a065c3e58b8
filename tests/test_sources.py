"""Lake listing from storage, schema inventories and CHECK-IN constraints."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapledger.operators import registry
from snapledger.operators.discovery import discover_snapshots
from snapledger.profiles import IDENTIFICATION
from snapledger.sources.lake import listing_from_storage
from snapledger.sources.schema_inventory import schema_inventory


def test_listing_from_storage(spark, scratch):
    root = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    df = spark.createDataFrame([("a",)], "tmc string")
    for table in ("tmc_identification_2020_v20210101t000000",
                  "tmc_identification_2020_v20210101t000000_bak"):
        df.coalesce(1).write.parquet(f"{root}/ny/{table}")
    listing = listing_from_storage(spark, root)
    rows = listing.collect()
    assert {(r.table_schema, r.table_name) for r in rows} == {
        ("ny", "tmc_identification_2020_v20210101t000000"),
        ("ny", "tmc_identification_2020_v20210101t000000_bak")}
    assert all(r.path.startswith("warehouse/ny/") and r.size_bytes > 0 for r in rows)
    snaps = discover_snapshots(listing, IDENTIFICATION).collect()
    assert [(s.state, s.token, s.table_exists) for s in snaps] == [
        ("ny", "20210101t000000", True)]


def test_schema_inventory_type_text(spark):
    schema = T.StructType([
        T.StructField("flag", T.BooleanType(), False),
        T.StructField("small", T.ShortType()),
        T.StructField("big", T.LongType()),
        T.StructField("ratio", T.DecimalType(5, 2)),
        T.StructField("real", T.FloatType()),
        T.StructField("name", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("day", T.DateType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("props", T.MapType(T.StringType(), T.StringType())),
        T.StructField("shape", T.StringType(), True,
                      {"logical_type": "geometry(MultiLineString,4326)"}),
    ])
    df = spark.createDataFrame([], schema)
    got = {r.column_name: (r.column_type, r.column_not_null, r.column_number)
           for r in schema_inventory(spark, "gis", "t", df).collect()}
    assert got == {
        "flag": ("boolean", True, 1), "small": ("smallint", False, 2),
        "big": ("bigint", False, 3), "ratio": ("numeric(5,2)", False, 4),
        "real": ("real", False, 5), "name": ("text", False, 6), "tags": ("text[]", False, 7),
        "day": ("date", False, 8), "at": ("timestamp without time zone", False, 9),
        "props": ("jsonb", False, 10), "shape": ("geometry(MultiLineString,4326)", False, 11)}


def test_allowed_values(spark):
    df = spark.createDataFrame([(1, "DAILY"), (2, "HOURLY"), (3, None)],
                               "id bigint, update_interval string")
    bad = registry.constraint_violations(
        df, "registry_sources", "id", allowed={"update_interval": ["DAILY", "MONTHLY"]})
    assert [(r.check_name, r.row_id, r.value) for r in bad.collect()] == [
        ("allowed", 2, "HOURLY")]
    assert bad.where(F.col("row_id") == 3).count() == 0
