"""Profiles of snapshot contents: counts, distinct values, nulls, duplicates.

Every profile is a grouped aggregation over the scanned rows.  Distinct counts
first group by (snapshot, value), so that a hot snapshot or a hot segment is
spread over many tasks and collapsed by map-side partial aggregation before
the final count by snapshot.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT = ["state", "year", "token"]


def row_counts(scanned: DataFrame, existing: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, distinct rows (over ``columns``) and distinct non-null segments per snapshot.

    ``existing`` lists the snapshots to report (state, year, token); those
    without rows get zeros.
    """
    distinct_rows = scanned.groupBy(*SNAPSHOT, *columns).agg(F.count(F.lit(1)).alias("n"))
    stats = distinct_rows.groupBy(*SNAPSHOT).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
        F.count_distinct("tmc").cast("bigint").alias("n_segments"))
    return (
        existing.select(*SNAPSHOT).join(stats, SNAPSHOT, "left")
        .select(*SNAPSHOT, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                             for c in ("n_rows", "n_distinct_rows", "n_segments")])
    )


# log2 of the number of HLL sketch buckets: a relative standard error of
# about 0.8%, so estimates stay well within 5% of the exact count.
HLL_LG_K = 14


def sketch_input(value: F.Column, dtype: str) -> F.Column:
    """A value in a form the HLL sketch accepts: ints as they are, everything else
    as canonical text (-0.0 folded onto 0.0, arrays as JSON).  Strings get a prefix,
    because the sketch skips empty ones."""
    if dtype in ("int", "bigint"):
        return value
    if dtype == "string":
        return F.concat(F.lit("="), value)
    if dtype in ("smallint", "tinyint"):
        return value.cast("int")
    if dtype in ("double", "float"):
        return F.when(value == 0, F.lit("0")).otherwise(value.cast("string"))
    if dtype.startswith("array") or dtype.startswith("struct") or dtype.startswith("map"):
        return F.to_json(value)
    return value.cast("string")


def approx_distinct(value: F.Column, dtype: str) -> F.Column:
    """HyperLogLog estimate of the distinct non-null values of a column.

    DataSketches HLL sketches hold a short list of hashes while the
    cardinality is small, so partial aggregates stay compact for groups of any
    size and the estimate is exact for small groups.
    """
    return F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(value, dtype), HLL_LG_K)),
        F.lit(0))


def column_stats(scanned: DataFrame, columns: list[tuple[str, str]],
                 approximate: bool = False) -> DataFrame:
    """Per snapshot and column: ``n_rows``, ``n_null`` and ``n_distinct`` (non-null values).

    ``columns`` are (name, Spark type) pairs.  Exact distinct counts group by
    (snapshot, column, value); the approximate form merges HLL sketches and
    never groups by value.
    """
    if not approximate:
        return _exact_column_stats(scanned, columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c, dtype in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        aggs.append(approx_distinct(F.col(c), dtype).alias(f"distinct__{c}"))
    wide = scanned.groupBy(*SNAPSHOT).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("n_null"),
                 F.col(f"distinct__{c}").alias("n_distinct"))
        for c, _ in columns])
    return (
        wide.select(*SNAPSHOT, "n_rows", F.explode(entries).alias("e"))
        .select(*SNAPSHOT, "e.column_name", F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col("e.n_null").cast("bigint").alias("n_null"),
                F.col("e.n_distinct").cast("bigint").alias("n_distinct"))
    )


# Types that fit into a wider one without two values becoming equal.
WIDER_TYPES = {"boolean": "bigint", "tinyint": "bigint", "smallint": "bigint", "int": "bigint",
               "float": "double", "date": "timestamp_ntz"}


def _exact_column_stats(scanned: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Exact column statistics, from one narrow row per row and column.

    Columns of the same (wider) type share a value column, so that the key of a
    group has a few fields, however many columns there are.
    """
    kept_as = [WIDER_TYPES.get(dtype, dtype) for _, dtype in columns]
    types = sorted(set(kept_as))
    values = [f"value{i}" for i in range(len(types))]
    entries = []
    for i, (c, _) in enumerate(columns):
        entries += [F.lit(i), *[(F.col(c) if t == kept_as[i] else F.lit(None)).cast(t)
                                for t in types]]
    narrow = scanned.select(
        *SNAPSHOT, F.stack(F.lit(len(columns)), *entries).alias("column_index", *values))
    groups = narrow.groupBy(*SNAPSHOT, "column_index", *values).agg(F.count(F.lit(1)).alias("n"))
    is_null = reduce(and_, [F.col(v).isNull() for v in values])
    names = F.array(*[F.lit(c) for c, _ in columns])
    return groups.groupBy(*SNAPSHOT, "column_index").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_null"),
        F.count_if(~is_null).alias("n_distinct"),
    ).select(*SNAPSHOT, F.get(names, F.col("column_index")).alias("column_name"),
             "n_rows", "n_null", "n_distinct")


def listed_columns(catalog: DataFrame, column_map: dict[str, str],
                   names_column: str = "column_names") -> DataFrame:
    """(snapshot, column_name, published column) for every listed data column."""
    mapping = F.create_map(*[x for k, v in column_map.items() for x in (F.lit(k), F.lit(v))])
    return (
        catalog.where("table_exists")
        .select(*SNAPSHOT, F.explode(names_column).alias("column_name"))
        .withColumn("published", F.element_at(mapping, F.col("column_name")))
        .where(F.col("published").isNotNull())
    )


def duplicate_segments(scanned: DataFrame, columns: list[str]) -> DataFrame:
    """Segments with more than one row in a snapshot, and how many distinct rows they have."""
    return (
        scanned.where(F.col("tmc").isNotNull())
        .groupBy(*SNAPSHOT, *columns).agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*SNAPSHOT, "tmc")
        .agg(F.sum("n").cast("bigint").alias("n_rows"),
             F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"))
        .where(F.col("n_rows") > 1)
    )


def segment_lifespans(scanned: DataFrame) -> DataFrame:
    """Per (state, tmc): first and last snapshot containing it and how many do."""
    present = scanned.where(F.col("tmc").isNotNull()).select(*SNAPSHOT, "tmc").distinct()
    version = F.struct("year", "token")
    return (
        present.groupBy("state", "tmc")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"),
             F.count(F.lit(1)).cast("bigint").alias("n_snapshots"))
        .select("state", "tmc", F.col("first.year").alias("first_year"),
                F.col("first.token").alias("first_token"),
                F.col("last.year").alias("last_year"), F.col("last.token").alias("last_token"),
                "n_snapshots")
    )


def newest_per(catalog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest existing snapshot per ``keys`` (greatest year, then token)."""
    window = Window.partitionBy(*keys).orderBy(F.col("year").desc(), F.col("token").desc())
    return (
        catalog.where("table_exists")
        .withColumn("newest_rank", F.row_number().over(window))
        .where(F.col("newest_rank") == 1)
        .drop("newest_rank")
    )
