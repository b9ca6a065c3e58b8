"""Declared columns of a DataFrame, in the catalogue's form.

A table that is only available as a DataFrame (or as Parquet files written
by Spark) gets ``lake_columns`` rows from its schema: database type text
translated from the Spark type, the not-null flag and the position.  Field
metadata ``logical_type`` overrides the translation (for example
``geometry(MultiLineString,4326)`` for a GeoJSON text column), and the
char/varchar length Spark keeps in ``__CHAR_VARCHAR_TYPE_STRING`` is used
when present.  Only the schema is read; no rows are touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


LAKE_COLUMNS_SCHEMA = T.StructType([
    T.StructField("table_schema", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("column_type", T.StringType()),
    T.StructField("column_not_null", T.BooleanType()),
    T.StructField("column_number", T.ShortType()),
])

# Spark type to database type text, for the atomic types.
ATOMIC_TYPE_TEXT = {
    T.BooleanType: "boolean",
    T.ByteType: "smallint",
    T.ShortType: "smallint",
    T.IntegerType: "integer",
    T.LongType: "bigint",
    T.FloatType: "real",
    T.DoubleType: "double precision",
    T.StringType: "text",
    T.BinaryType: "bytea",
    T.DateType: "date",
    T.TimestampNTZType: "timestamp without time zone",
    T.TimestampType: "timestamp with time zone",
}


def type_text(field: T.StructField) -> str:
    """Database type text of one field."""
    meta = field.metadata or {}
    if "logical_type" in meta:
        return meta["logical_type"]
    if "__CHAR_VARCHAR_TYPE_STRING" in meta:
        declared = meta["__CHAR_VARCHAR_TYPE_STRING"].lower()
        if declared.startswith("varchar"):
            return "character varying" + declared[len("varchar"):]
        if declared.startswith("char"):
            return "character" + declared[len("char"):]
    return _spark_type_text(field.dataType)


def _spark_type_text(dtype: T.DataType) -> str:
    if isinstance(dtype, T.ArrayType):
        element = _spark_type_text(dtype.elementType)
        return element if element.endswith("[]") else element + "[]"
    if isinstance(dtype, T.DecimalType):
        return f"numeric({dtype.precision},{dtype.scale})"
    if isinstance(dtype, T.VarcharType):
        return f"character varying({dtype.length})"
    if isinstance(dtype, T.CharType):
        return f"character({dtype.length})"
    for spark_type, text in ATOMIC_TYPE_TEXT.items():
        if isinstance(dtype, spark_type):
            return text
    if isinstance(dtype, (T.StructType, T.MapType, T.VariantType)):
        return "jsonb"
    return dtype.simpleString()


def schema_inventory(spark: SparkSession, table_schema: str, table_name: str,
                     df: DataFrame) -> DataFrame:
    """``lake_columns`` rows describing the columns of ``df``."""
    rows = [(table_schema, table_name, f.name, type_text(f), not f.nullable, i)
            for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, LAKE_COLUMNS_SCHEMA)
