"""Helpers for tests: normalising results and building small lakes."""

from __future__ import annotations

import datetime
import json
import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from snapledger.profiles import IDENTIFICATION, METADATA, SnapshotProfile


def _round_json(value):
    """JSON numbers compared by value: floats to 6 significant digits."""
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, list):
        return [_round_json(v) for v in value]
    if isinstance(value, dict):
        return {k: _round_json(v) for k, v in value.items()}
    return value


def normal(value):
    """A hashable, order-insensitive form of one result value."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, str) and value[:1] in "{[":
        try:
            return json.dumps(_round_json(json.loads(value)), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in rows)


LAKE_FILES_DDL = ("path string, table_schema string, table_name string, "
                  "modified_at timestamp_ntz, size_bytes bigint")
LAKE_COLUMNS_DDL = ("table_schema string, table_name string, column_name string, "
                    "column_type string, column_not_null boolean, column_number smallint")


def rows_ddl(profile: SnapshotProfile) -> str:
    cols = ", ".join(f"`{c}` {t}" for c, t in profile.data_columns)
    return f"table_schema string, table_name string, {cols}"


def write_lake(spark: SparkSession, root: str, tables: dict[str, list[dict]],
               profile: SnapshotProfile = IDENTIFICATION,
               columns: dict[str, list[str]] | None = None,
               when: dict[str, datetime.datetime] | None = None) -> None:
    """Write a small lake: ``tables`` maps "<schema>.<table>" to its rows.

    Every table gets one listed file and, unless ``columns`` says otherwise,
    the data columns its rows use (in profile order) as declared columns.
    """
    files, declared, data = [], [], []
    base = datetime.datetime(2024, 1, 1)
    for i, (key, rows) in enumerate(tables.items()):
        schema, table = key.split(".", 1)
        landed = (when or {}).get(key, base + datetime.timedelta(hours=i))
        files.append((f"warehouse/{schema}/{table}/part-0.parquet", schema, table, landed, 1))
        names = (columns or {}).get(key) or [c for c in profile.column_names
                                             if any(c in r for r in rows)] or ["tmc"]
        for n, name in enumerate(names, start=1):
            declared.append((schema, table, name, "text", False, n))
        for r in rows:
            data.append(tuple([schema, table] + [r.get(c) for c in profile.column_names]))
    spark.createDataFrame(files, LAKE_FILES_DDL).write.parquet(f"{root}/lake_files.parquet")
    spark.createDataFrame(declared, LAKE_COLUMNS_DDL).write.parquet(f"{root}/lake_columns.parquet")
    spark.createDataFrame(data, rows_ddl(profile)).write.parquet(
        f"{root}/{profile.rows_table}.parquet")


def as_bag(df: DataFrame) -> Counter:
    return bag(df.collect())


__all__ = ["IDENTIFICATION", "METADATA", "bag", "normal", "write_lake", "as_bag"]
