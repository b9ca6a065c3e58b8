"""Streaming reads of lake tables.

A table stored as one Parquet file is streamed from its folder with a file
name filter; a table stored as a folder of part files is streamed from that
folder, so files that land later are picked up by the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.sources.lake import read_table
from snapledger.sources.storage import is_file


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over table ``name`` of ``root``, with the table's schema."""
    base = root.rstrip("/")
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = f"{base}/{name}.parquet"
    if is_file(spark, single):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    if _exists(spark, single):
        return reader.parquet(single)
    return reader.parquet(f"{base}/{name}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))
