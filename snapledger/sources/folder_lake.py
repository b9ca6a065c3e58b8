"""A lake of separate tables: folders of Parquet files that describe themselves.

``<root>/<schema>/<table>/<part files>`` is all there is.  Columns, types, row
and null counts come from the file footers, which tasks read in parallel.
Tables with the same columns are then read in one scan per distinct set of
columns, and every row is tagged with the table its file lies in.  So a lake
of thousands of tables needs as many scans as it has different table layouts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from snapledger.session import new_output_path
from snapledger.sources.lake import path_parts, stored_files
from snapledger.sources.schema_inventory import type_text
from snapledger.sources.storage import write_new_table

# Where Spark keeps the schema of the rows it wrote.
SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
FOOTER_COLUMNS = ("table_schema string, table_name string, column_name string, position int, "
                  "column_type string, spark_type string, column_not_null boolean, "
                  "n_rows long, n_null long")
TABLE = ["table_schema", "table_name"]
INTEGERS = ["tinyint", "smallint", "int", "bigint"]


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path inside it."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return pyarrow.fs.LocalFileSystem(), re.sub("^/+", "/", rest or path)
    return pyarrow.fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{rest}")


def _null_counts(meta: pyarrow.parquet.FileMetaData) -> dict[str, int | None]:
    """Nulls of every flat column, from its statistics; None where a part has none."""
    counts: dict[str, int | None] = {}
    for group in range(meta.num_row_groups):
        for i in range(meta.num_columns):
            chunk = meta.row_group(group).column(i)
            stats = chunk.statistics
            known = stats.null_count if stats is not None and stats.has_null_count else None
            before = counts.get(chunk.path_in_schema, 0)
            counts[chunk.path_in_schema] = (
                None if known is None or before is None else before + known)
    return counts


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per file and column, read from the footers alone."""
    names = [part.split()[0] for part in FOOTER_COLUMNS.split(", ")]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            system, path = _open(row["path"])
            with system.open_input_file(path) as source:
                meta = pyarrow.parquet.ParquetFile(source).metadata
            kept = (meta.metadata or {}).get(SPARK_SCHEMA_KEY)
            schema = (T.StructType.fromJson(json.loads(kept)) if kept else
                      from_arrow_schema(meta.schema.to_arrow_schema(), prefer_timestamp_ntz=True))
            nulls = _null_counts(meta)
            for position, field in enumerate(schema.fields):
                flat = not isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
                n_null = (nulls.get(field.name) if flat else None) if meta.num_rows else 0
                rows.append((row["table_schema"], row["table_name"], field.name, position,
                             type_text(field), field.dataType.simpleString(), not field.nullable,
                             meta.num_rows, n_null))
        types = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.string(),
                 pa.bool_(), pa.int64(), pa.int64()]
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, types)], names)


def common_type(types: set[str]) -> str:
    """The type that columns of these Spark types are read as together.

    Integers take the widest of them, other numbers double, texts string.
    Types that don't belong together are read as text.
    """
    if len(types) == 1:
        return next(iter(types))
    if types <= set(INTEGERS):
        return max(types, key=INTEGERS.index)
    if all(t in ("float", "double") or t.startswith("decimal") for t in types):
        return "double"
    return "string"


class FolderLake:
    """The tables under ``root``, described and read from their files alone."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @cached_property
    def files(self) -> DataFrame:
        """One row per data file, as in a ``lake_files`` listing, with its storage path.

        Written once, so that all steps see the same files while new ones land.
        """
        return self._written(stored_files(self.spark, self.root), "lake_files")

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        return write_new_table(df, new_output_path(self.spark, name))

    @cached_property
    def columns(self) -> DataFrame:
        """One row per table and column, numbered from 1 in stored order.

        Holds what ``lake_columns`` holds, plus ``spark_type``, ``n_rows`` (all
        rows of the table) and ``n_null``: null where the statistics can't tell,
        as for lists.  Files of one table may lack a column, whose rows then
        count as null; files that store it in different types are an error.
        """
        # Footers are tiny next to the files, so they are dealt out evenly, not by file size.
        tasks = 4 * self.spark.sparkContext.defaultParallelism
        footers = self._written(self.files.select("path", *TABLE).repartition(tasks).mapInArrow(
            _footers, FOOTER_COLUMNS), "file_columns")
        columns = footers.groupBy(*TABLE, "column_name").agg(
            F.min("position").alias("position"), F.collect_set("spark_type").alias("types"),
            F.first("column_type").alias("column_type"),
            F.bool_and("column_not_null").alias("column_not_null"),
            F.sum("n_rows").alias("own_rows"),
            F.when(F.count("n_null") == F.count(F.lit(1)), F.sum("n_null")).alias("own_null"))
        mixed = columns.where(F.size("types") > 1).limit(5).collect()
        if mixed:
            raise ValueError("files of one table store a column in different types: " + ", ".join(
                f'"{r.table_schema}".{r.table_name}.{r.column_name}' for r in mixed))
        # Every file of a table has the same first column or another one at position 0.
        totals = footers.where("position = 0").groupBy(*TABLE).agg(F.sum("n_rows").alias("n_rows"))
        by_table = Window.partitionBy(*TABLE).orderBy("position", "column_name")
        return self._written(columns.join(totals, TABLE).select(
            *TABLE, "column_name", "column_type", "column_not_null",
            F.row_number().over(by_table).cast("smallint").alias("column_number"),
            F.get("types", F.lit(0)).alias("spark_type"), "n_rows",
            (F.col("own_null") + F.col("n_rows") - F.col("own_rows")).alias("n_null")), "lake_columns")

    def rows(self, tables: DataFrame) -> DataFrame:
        """All rows of ``tables`` (table_schema, table_name), tagged with their table.

        Has every column of any of the tables; one that a table lacks is null.
        Only the names of the tables and their columns reach the driver, which
        needs them to plan the scans.
        """
        layouts = (
            self.columns.join(F.broadcast(tables.select(*TABLE).distinct()), TABLE, "left_semi")
            .groupBy(*TABLE)
            .agg(F.sort_array(F.collect_list(F.struct("column_name", "spark_type"))).alias("layout"))
            .groupBy("layout").agg(F.collect_list(F.concat_ws("/", *TABLE)).alias("folders"))
            .collect())
        if not layouts:
            return self.spark.createDataFrame([], "table_schema string, table_name string")
        types: dict[str, set[str]] = {}
        for row in layouts:
            for name, spark_type in row.layout:
                types.setdefault(name, set()).add(spark_type)
        wanted = {name: common_type(found) for name, found in types.items()}
        scans = []
        for row in sorted(layouts, key=lambda r: sorted(r.folders)[0]):
            schema = ", ".join(f"`{name}` {spark_type}" for name, spark_type in row.layout)
            scan = self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(
                *[f"{self.root}/{folder}" for folder in sorted(row.folders)])
            schema_name, table_name, _ = path_parts(F.col("_metadata.file_path"))
            scans.append(scan.select(
                schema_name.alias("table_schema"), table_name.alias("table_name"),
                *[F.col(f"`{name}`").cast(wanted[name]).alias(name) for name, _ in row.layout]))
        stacked = scans[0]
        for scan in scans[1:]:
            stacked = stacked.unionByName(scan, allowMissingColumns=True)
        return stacked

    def inventory(self) -> DataFrame:
        """``columns`` with ``n_null`` known everywhere.

        Only columns whose nulls the footers can't tell, such as lists, are
        read for it: one scan per table layout, of these columns alone.
        """
        unknown = self.columns.where("n_null is null")
        names = sorted(r[0] for r in unknown.select("column_name").distinct().collect())
        if not names:
            return self.columns
        counts = self.rows(unknown).groupBy(*TABLE).agg(*[
            F.count_if(F.col(f"`{name}`").isNull()).alias(f"n{i}") for i, name in enumerate(names)])
        counted = counts.select(*TABLE, F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("counted"))
            for i, name in enumerate(names)])).alias("of")).select(*TABLE, "of.*")
        return self.columns.join(counted, [*TABLE, "column_name"], "left").withColumn(
            "n_null", F.coalesce("n_null", "counted")).drop("counted")
