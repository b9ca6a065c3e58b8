"""Jobs that describe tables (JSON Schema, simplified lists) and check geometries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions import geojson, types
from snapledger.operators import profiling
from snapledger.plans.inputs import CatalogInputs
from snapledger.profiles import IDENTIFICATION
from snapledger.sources import lake
from snapledger.session import checked_broadcast

TABLE = ["table_schema", "table_name"]


def typed_columns(lake_columns: DataFrame, lake_files: DataFrame) -> DataFrame:
    """The column inventory with ``geojson_type``, ``json_type`` and ``simple_type``."""
    inventory = lake.column_inventory(lake_columns, lake_files)
    geo = types.geojson_type(F.col("column_type"))
    return (
        inventory.withColumn("geojson_type", geo)
        .withColumn("json_type", types.json_type(F.col("column_type"),
                                                 geojson.document_for(F.col("geojson_type"))))
        .withColumn("simple_type", types.simplified_type(F.col("column_type"),
                                                          F.col("geojson_type")))
    )


def _typed(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return typed_columns(inputs.lake_columns, inputs.lake_files)


def geometry_column_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Geometry columns of the data tables with the GeoJSON type their type text names."""
    return (
        _typed(spark, root).where(F.col("geojson_type").isNotNull())
        .select(*TABLE, "column_name", "column_type", "geojson_type")
    )


def column_json_types(spark: SparkSession, root: str) -> DataFrame:
    """Every column's declared type translated into a JSON Schema fragment."""
    return _typed(spark, root).select(*TABLE, "column_name", "column_type", "column_number",
                                      "json_type")


def simplified_schemas(typed: DataFrame) -> DataFrame:
    """Per table: the JSON array of ``{"name", "type", "desc": null}`` in column order.

    Entries are gathered per table (one table's columns, a bounded group) and
    sorted by position before being written as JSON.
    """
    entry = F.struct("column_number", F.col("column_name").alias("name"),
                     F.col("simple_type").alias("type"), F.lit(None).cast("string").alias("desc"))
    ordered = F.array_sort(F.collect_list(entry))
    listed = F.transform(ordered, lambda e: F.struct(e["name"].alias("name"),
                                                     e["type"].alias("type"),
                                                     e["desc"].alias("desc")))
    return typed.groupBy(*TABLE).agg(
        F.to_json(listed, {"ignoreNullFields": "false"}).alias("simplified_schema"))


def table_simplified_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Every data table's ordered column list with a coarse JSON type each."""
    return simplified_schemas(_typed(spark, root))


def json_schemas(typed: DataFrame, omit_null_required: bool = False) -> DataFrame:
    """Per table: a draft-07 JSON Schema document of its columns.

    ``properties`` maps each column to its JSON type in column order;
    ``required`` lists the NOT NULL columns sorted by name, or is JSON null
    when there are none (left out with ``omit_null_required``).
    """
    member = F.struct("column_number", F.concat(
        F.to_json(F.array("column_name")).substr(F.lit(2), F.length(
            F.to_json(F.array("column_name"))) - 2),
        F.lit(":"), F.col("json_type")).alias("text"))
    properties = F.concat(F.lit("{"), F.array_join(
        F.transform(F.array_sort(F.collect_list(member)), lambda m: m["text"]), ","), F.lit("}"))
    required_names = F.array_sort(F.collect_list(
        F.when(F.col("column_not_null"), F.col("column_name"))))
    required = F.when(F.size(required_names) > 0, F.to_json(required_names))
    head = F.lit('{"$schema":"' + geojson.DRAFT_07 + '","type":"object","properties":')
    if omit_null_required:
        tail = F.when(required.isNotNull(), F.concat(F.lit(',"required":'), required)) \
            .otherwise(F.lit(""))
    else:
        tail = F.concat(F.lit(',"required":'), F.coalesce(required, F.lit("null")))
    return typed.groupBy(*TABLE).agg(
        F.concat(head, properties, tail, F.lit("}")).alias("json_schema"))


def table_json_schemas(spark: SparkSession, root: str) -> DataFrame:
    """One draft-07 JSON Schema document per data table."""
    return json_schemas(_typed(spark, root))


def describe_lake_tables(spark: SparkSession, root: str) -> DataFrame:
    """JSON Schema document and simplified column list of every data table."""
    typed = _typed(spark, root)
    return json_schemas(typed).join(simplified_schemas(typed), TABLE, "inner")


def geojson_schema_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten GeoJSON schema documents, with how many lake columns use each type."""
    typed = _typed(spark, root)
    used = typed.where(F.col("geojson_type").isNotNull()).groupBy("geojson_type").agg(
        F.count(F.lit(1)).alias("n_columns"))
    docs = spark.createDataFrame(list(geojson.schema_documents().items()),
                                 "geojson_type string, json_schema string")
    return (
        docs.join(used, "geojson_type", "left")
        .select("geojson_type", "json_schema",
                F.coalesce("n_columns", F.lit(0)).cast("bigint").alias("n_columns"))
    )


def validated_shapes(shapes: DataFrame) -> DataFrame:
    """Shapes with ``is_valid``: whether the GeoJSON is a valid MultiLineString."""
    return shapes.withColumn("is_valid", geojson.is_multilinestring(F.col("geojson")))


def validate_shapes_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Every shapefile geometry checked against the GeoJSON MultiLineString rules."""
    shapes = CatalogInputs(spark, root).shapes()
    return validated_shapes(shapes).select("shape_id", "tmc", "shape_year", "is_valid")


def shape_validity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per shape year: valid, invalid and missing documents, and segment coverage."""
    shapes = validated_shapes(CatalogInputs(spark, root).shapes())
    return shapes.groupBy("shape_year").agg(
        F.count(F.lit(1)).alias("n_shapes"),
        F.count_if(F.col("is_valid")).alias("n_valid"),
        F.count_if(~F.col("is_valid")).alias("n_invalid"),
        F.count_if(F.col("geojson").isNull()).alias("n_null"),
        F.count_distinct("tmc").alias("n_segments"),
        F.count_distinct(F.when(F.col("is_valid"), F.col("tmc"))).alias("n_segments_valid"),
    )


def segments_without_valid_shape(spark: SparkSession, root: str) -> DataFrame:
    """Segments of each shape year's newest identification snapshot lacking a valid geometry."""
    inputs = CatalogInputs(spark, root)
    shapes = validated_shapes(inputs.shapes())
    years = shapes.select(F.col("shape_year").alias("year")).distinct()
    newest = profiling.newest_per(
        inputs.catalog(IDENTIFICATION).join(years, "year", "left_semi"), ["state", "year"])
    keys = checked_broadcast(newest.select(
        F.col("state").alias("table_schema"), "table_name", "state",
        F.col("year").alias("shape_year")))
    segments = (
        inputs.rows(IDENTIFICATION).select("table_schema", "table_name", "tmc")
        .where(F.col("tmc").isNotNull())
        .join(keys, ["table_schema", "table_name"], "inner")
        .select("state", "shape_year", "tmc").distinct()
    )
    coverage = shapes.groupBy("tmc", "shape_year").agg(
        F.bool_or(F.coalesce(F.col("is_valid"), F.lit(False))).alias("has_valid"))
    return (
        segments.join(coverage, ["tmc", "shape_year"], "left")
        .where(~F.coalesce(F.col("has_valid"), F.lit(False)))
        .select("state", "shape_year", "tmc",
                F.when(F.col("has_valid").isNull(), F.lit("no_shape"))
                .otherwise(F.lit("invalid_shape")).alias("reason"))
    )
