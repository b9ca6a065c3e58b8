"""Jobs that publish the road network: segment metadata per year, and what changed between years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.functions.geojson import bounding_box, positions
from snapledger.operators import profiling
from snapledger.operators.snapshots import scan_snapshots
from snapledger.operators.versions import state_geography_codes
from snapledger.plans.describe_jobs import validated_shapes
from snapledger.plans.inputs import CatalogInputs
from snapledger.profiles import IDENTIFICATION
from snapledger.session import checked_broadcast, new_output_path
from snapledger.sources.storage import write_new_table

SEGMENT = ["state", "year", "tmc"]
BOX = {"min_x": F.min, "min_y": F.min, "max_x": F.max, "max_y": F.max}


def newest_rows_per_year(inputs: CatalogInputs) -> DataFrame:
    """Rows of the newest existing identification snapshot of every state and year."""
    newest = profiling.newest_per(inputs.catalog(IDENTIFICATION), ["state", "year"])
    return scan_snapshots(inputs.rows(IDENTIFICATION), newest, IDENTIFICATION)


def segment_boxes(shapes: DataFrame) -> DataFrame:
    """Bounding box of every segment and shape year, over all its valid documents."""
    boxes = validated_shapes(shapes).where("is_valid").select(
        "tmc", F.col("shape_year").alias("year"),
        bounding_box(positions(F.col("geojson"), "MultiLineString")).alias("box"))
    return boxes.groupBy("tmc", "year").agg(*[
        widest(F.col("box")[side]).alias(side) for side, widest in BOX.items()])


def build_segment_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Cached metadata of every segment: attributes, state code and bounding box.

    Takes the newest identification snapshot of each state and year and the
    geometries of that shape year.  Rows that differ only in other columns are
    merged; conflicting rows of one segment stay.  The table has a folder per
    state and year, so that readers of one network read only that.
    """
    inputs = CatalogInputs(spark, root)
    rows = newest_rows_per_year(inputs).select(
        *SEGMENT, F.col("road").alias("roadname"), "direction", "county", "f_system", "faciltype",
        "thrulanes", "aadt", "miles").distinct()
    codes = state_geography_codes(inputs.catalog(IDENTIFICATION).select("state"),
                                  inputs.table("fips_codes"))
    joined = (
        rows.join(segment_boxes(inputs.shapes()), ["tmc", "year"], "left")
        .join(checked_broadcast(codes.select("state", "state_code")), "state", "left")
        .select(*SEGMENT, "roadname", "direction", "county", "state_code", "f_system", "faciltype",
                "thrulanes", "aadt", "miles", *BOX)
    )
    return write_new_table(joined, new_output_path(spark, "segment_metadata"), joined.schema,
                           partition_by=("state", "year")).select(*joined.columns)


def yearly_network_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per state, year and functional class: segments and miles, added and removed since last year.

    A segment whose rows disagree counts with its greatest class and length.
    Each segment is sent once to its own year and once to the next one the
    state has, so both sides of a comparison meet in one aggregation.
    """
    inputs = CatalogInputs(spark, root)
    by_state = Window.partitionBy("state").orderBy("year")
    years = checked_broadcast(
        profiling.newest_per(inputs.catalog(IDENTIFICATION), ["state", "year"])
        .select("state", "year", F.lag("year").over(by_state).alias("prev_year"),
                F.lead("year").over(by_state).alias("next_year")))
    segments = newest_rows_per_year(inputs).groupBy(*SEGMENT).agg(
        F.max("f_system").alias("f_system"), F.coalesce(F.max("miles"), F.lit(0.0)).alias("miles"))
    sides = F.filter(F.array(
        F.struct(F.col("year").alias("in_year"), F.lit(True).alias("now")),
        F.struct(F.col("next_year").alias("in_year"), F.lit(False).alias("now"))),
        lambda side: side["in_year"].isNotNull())
    # One row per segment and class that it has in the year, had in the year before, or both.
    compared = (
        segments.join(years, ["state", "year"]).withColumn("side", F.explode(sides))
        .groupBy("state", F.col("side.in_year").alias("year"), "tmc", "f_system")
        .agg(F.max(F.when(F.col("side.now"), F.col("miles"))).alias("now"),
             F.max(F.when(~F.col("side.now"), F.col("miles"))).alias("before"))
    )
    added, removed = F.col("before").isNull(), F.col("now").isNull()
    totals = compared.groupBy("state", "year", "f_system").agg(
        F.count("now").alias("n_segments"), F.coalesce(F.sum("now"), F.lit(0.0)).alias("miles"),
        F.count_if(added).alias("n_added"),
        F.sum(F.when(added, F.col("now")).otherwise(0.0)).alias("miles_added"),
        F.count_if(removed).alias("n_removed"),
        F.sum(F.when(removed, F.col("before")).otherwise(0.0)).alias("miles_removed"))
    compares = F.col("prev_year").isNotNull()
    return totals.join(years, ["state", "year"]).select(
        "state", "year", "f_system", "prev_year", "n_segments", "miles",
        *[F.when(compares, F.col(c)).alias(c)
          for c in ("n_added", "miles_added", "n_removed", "miles_removed")])
