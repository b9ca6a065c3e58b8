"""The registry tables: typed schemas, reading and writing.

``registry_sources`` holds one row per data source; ``registry_views`` one row
per registered snapshot of a source.  Both are plain Parquet tables; every
change writes a new table at a new location (see ``storage``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)
from pyspark.sql.utils import AnalysisException

SOURCES_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("update_interval", StringType()),
    StructField("category", ArrayType(StringType())),
    StructField("description", StringType()),
    StructField("statistics", StringType()),
    StructField("metadata", StringType()),
])

VIEWS_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("source_id", LongType()),
    *[StructField(name, StringType()) for name in (
        "data_type", "interval_version", "geography_version", "version", "source_url",
        "publisher", "data_table", "download_url", "tiles_url")],
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
    StructField("last_updated", TimestampNTZType()),
    StructField("statistics", StringType()),
])

SOURCE_COLUMNS = [f.name for f in SOURCES_SCHEMA.fields]
VIEW_COLUMNS = [f.name for f in VIEWS_SCHEMA.fields]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_registry_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a registry table; an absent table reads as empty."""
    try:
        return conform(spark.read.parquet(path), schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)
