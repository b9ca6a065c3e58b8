"""Reading the lake: tables, the file listing and the column catalogue.

The lake is described by three inputs:

- ``lake_files``: one row per data file (path, table_schema, table_name,
  modified_at, size_bytes);
- ``lake_columns``: the declared columns of every relation, as a database
  catalogue reports them (type text, not-null flag, position);
- stacked snapshot rows, where each row carries the schema and table name of
  the snapshot it belongs to.

A table is read from ``<root>/<name>.parquet`` (a single file or a folder of
part files) or ``<root>/<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``root``."""
    base = root.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException:
        return spark.read.parquet(f"{base}/{name}")


def lake_tables(lake_files: DataFrame) -> DataFrame:
    """Distinct (table_schema, table_name) of the listing."""
    return lake_files.select("table_schema", "table_name").distinct()


def list_lake_tables(lake_files: DataFrame) -> DataFrame:
    """One row per table of the listing with its file count, bytes and landing times.

    Table identity is exact text: case and blanks count.  Every table appears,
    snapshot or not.
    """
    return (
        lake_files.groupBy("table_schema", "table_name")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
        .withColumn("table_path",
                    F.concat(F.lit("warehouse/"), F.col("table_schema"), F.lit("/"),
                             F.col("table_name"), F.lit("/")))
        .select("table_schema", "table_name", "n_files", "total_bytes",
                F.col("first_modified").cast("timestamp_ntz").alias("first_modified"),
                F.col("last_modified").cast("timestamp_ntz").alias("last_modified"),
                "table_path")
    )


def column_inventory(lake_columns: DataFrame, lake_files: DataFrame) -> DataFrame:
    """One row per declared column of every data table, numbered densely from 1.

    Relations that only the catalogue knows (indexes and the like) are dropped
    by a semi join with the listing.  Positions keep their order but lose the
    gaps left by dropped columns.  The window is partitioned by table, so each
    task holds the columns of one table only.
    """
    tables = lake_tables(lake_files)
    kept = lake_columns.join(tables, ["table_schema", "table_name"], "left_semi")
    by_table = Window.partitionBy("table_schema", "table_name").orderBy(
        F.col("column_number").asc(), F.col("column_name").asc())
    return kept.select(
        "table_schema", "table_name", "column_name", "column_type",
        "column_not_null",
        F.row_number().over(by_table).cast("int").alias("column_number"),
    )


def path_parts(path: F.Column) -> list[F.Column]:
    """Schema, table and file name of a data file's path.

    Scans evaluate them for every row, so they are plain searches for the last slashes.
    """
    return [F.substring_index(F.substring_index(path, "/", -n), "/", 1) for n in (3, 2, 1)]


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per data file under ``root``: path, its table, landing time and size.

    ``root`` holds ``<schema>/<table>/<part files>``.  Only file metadata is
    read (the binary-file source skips the content column when it is not
    selected); Spark lists the folders in parallel.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet").load(root.rstrip("/"))
        .select("path", "modificationTime", "length")
    )
    schema, table, _ = path_parts(F.col("path"))
    return files.select(
        "path", schema.alias("table_schema"), table.alias("table_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").cast("bigint").alias("size_bytes"),
    )


def listing_from_storage(spark: SparkSession, root: str) -> DataFrame:
    """A ``lake_files`` listing of the files under ``root`` (see ``stored_files``)."""
    return stored_files(spark, root).withColumn(
        "path", F.concat(F.lit("warehouse/"), F.concat_ws("/", *path_parts(F.col("path")))))
