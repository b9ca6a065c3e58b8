"""Loading shapefile geometries as a stream, with a quarantine.

Rows whose GeoJSON is a valid MultiLineString go to the curated shapes table;
rows with invalid or missing geometry go to a quarantine with the reason.
Both outputs are Spark file sinks, whose commit log makes every micro-batch
land exactly once, also across restarts from the checkpoint.  Validation is a
row-wise expression, so the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions.geojson import is_multilinestring
from snapledger.session import new_output_path
from snapledger.streaming.sources import stream_table


def split_shapes(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantined) views of a (streaming) shapes frame."""
    checked = shapes.withColumn("is_valid", is_multilinestring(F.col("geojson")))
    curated = checked.where(F.col("is_valid")).drop("is_valid")
    quarantined = (
        checked.where(~F.coalesce(F.col("is_valid"), F.lit(False)))
        .withColumn("reason", F.when(F.col("is_valid").isNull(), F.lit("null"))
                    .otherwise(F.lit("invalid")))
        .drop("is_valid")
    )
    return curated, quarantined


def run_shapes_stream(shapes: DataFrame, curated_path: str, quarantine_path: str,
                      checkpoint: str, available_now: bool = True) -> list:
    """Start the two sink queries; with ``available_now`` wait until both finish."""
    curated, quarantined = split_shapes(shapes)
    queries = []
    for df, path, name in ((curated, curated_path, "curated"),
                           (quarantined, quarantine_path, "quarantine")):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def stream_load_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the shapes table into curated and quarantine tables; return the curated rows."""
    base = new_output_path(spark, "stream_load_shapes")
    shapes = stream_table(spark, root, "tmc_shapes")
    run_shapes_stream(shapes, f"{base}/curated", f"{base}/quarantine", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/curated").select("shape_id", "tmc", "shape_year", "geojson")
