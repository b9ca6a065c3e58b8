"""Registry maintenance: inserts, ids, lookups, constraints and deletes.

Parquet tables have no keys, sequences or cascading deletes, so those are
expressed as DataFrame operations: anti joins for ``ON CONFLICT DO NOTHING``,
a distributed running number for ``SERIAL`` ids, grouped counts for unique
checks and anti joins for cascades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.session import checked_broadcast, new_output_path
from snapledger.sources.storage import write_new_table


def next_id(target: DataFrame, id_column: str = "id") -> int:
    """One more than the greatest id of ``target`` (1 for an empty table)."""
    value = target.agg(F.max(id_column)).first()[0]
    return 1 if value is None else int(value) + 1


def assign_ids(df: DataFrame, order_by: list[str], start: int,
               id_column: str = "id") -> DataFrame:
    """Number the rows of ``df`` ``start, start + 1, ...`` in ``order_by`` order.

    The rows are range-partitioned on the order, numbered inside each
    partition, and shifted by the number of rows in all earlier partitions.
    The per-partition counts are one row per partition, so only they are
    gathered; the rows themselves never meet in one task.  The partitioned
    rows are written once: a second evaluation could draw other range bounds,
    and then the counts would belong to other partitions.
    """
    spread = df.repartitionByRange(*order_by).withColumn("id_part", F.spark_partition_id())
    ordered = write_new_table(spread, new_output_path(df.sparkSession, "numbered_rows"))
    within = Window.partitionBy("id_part").orderBy(*order_by)
    numbered = ordered.withColumn("id_rank", F.row_number().over(within))
    sizes = numbered.groupBy("id_part").agg(F.count(F.lit(1)).alias("id_size"))
    earlier = Window.orderBy("id_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "id_part", F.coalesce(F.sum("id_size").over(earlier), F.lit(0)).alias("id_offset"))
    return (
        numbered.join(F.broadcast(offsets), "id_part", "inner")
        .withColumn(id_column, (F.lit(start) + F.col("id_offset") + F.col("id_rank") - 1)
                    .cast("bigint"))
        .drop("id_part", "id_rank", "id_offset")
    )


def first_per_key(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """The row with the smallest ``order_by`` of every key (an earliest-wins dedupe).

    ``min_by`` aggregates partially on the map side, so a key repeated in a
    third of the rows still reduces to one row per task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*others), F.col(order_by)).alias("first_row"))
        .select(*keys, *[F.col(f"first_row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys: list[str],
                     order_by: str) -> DataFrame:
    """Incoming rows that ``ON CONFLICT DO NOTHING`` would insert.

    Existing rows win; among incoming rows with one key the one with the
    smallest ``order_by`` wins.  Keys compare exactly; null keys never
    conflict.
    """
    firsts = first_per_key(incoming.where(_all_not_null(keys)), keys, order_by)
    nulls = incoming.where(~_all_not_null(keys))
    fresh = firsts.join(target.select(*keys).where(_all_not_null(keys)).distinct(),
                        keys, "left_anti")
    return fresh.unionByName(nulls)


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def resolve_source_id(sources: DataFrame, name: str) -> int:
    """Id of the source called ``name``; fails when there is none."""
    row = sources.where(F.col("name") == name).agg(F.min("id")).first()
    if row is None or row[0] is None:
        raise ValueError(f"source {name!r} is not registered")
    return int(row[0])


def latest_table_per_source(views: DataFrame) -> DataFrame:
    """Per source: its byte-greatest data_table, split into schema and table name.

    The maximum is taken over all schemas before anything is filtered, so
    only the greatest schema of a source can appear.
    """
    latest = views.groupBy("source_id").agg(F.max("data_table").alias("data_table"))
    parts = F.split(F.regexp_replace("data_table", '"', ""), r"\.")
    return latest.select(
        "source_id", "data_table",
        F.when(F.col("data_table").isNotNull(), F.try_element_at(parts, F.lit(1)))
        .alias("table_schema"),
        F.when(F.col("data_table").isNotNull(), F.try_element_at(parts, F.lit(2)))
        .alias("table_name"))


def backfill_source_metadata(sources: DataFrame, views: DataFrame, simplified: DataFrame,
                             schema_name: str) -> DataFrame:
    """Fill null ``metadata`` with the simplified schema of the source's latest table.

    Only sources whose latest table lies in ``schema_name`` and has a
    simplified schema are filled; every other row stays as it is.
    """
    latest = latest_table_per_source(views).where(F.col("table_schema") == schema_name)
    fills = (
        latest.join(simplified, ["table_schema", "table_name"], "inner")
        .select(F.col("source_id").alias("id"), F.col("simplified_schema").alias("new_metadata"))
    )
    return (
        sources.join(fills, "id", "left")
        .withColumn("metadata", F.coalesce(F.col("metadata"), F.col("new_metadata")))
        .select(*sources.columns)
    )


def constraint_violations(df: DataFrame, relation: str, row_id: str,
                          primary_key: str | None = None, not_null: tuple[str, ...] = (),
                          unique: tuple[str, ...] = (),
                          references: dict[str, tuple[DataFrame, str]] | None = None,
                          allowed: dict[str, list] | None = None) -> DataFrame:
    """One row per violating row and check.

    Columns: relation, check_name, column_name, row_id, value (the offending
    value as text, null for a null).  A primary key is NOT NULL plus UNIQUE;
    nulls never violate UNIQUE; a null reference violates only NOT NULL.
    ``allowed`` maps a column to its permitted values (a CHECK ... IN list,
    reported as check ``allowed``); a null passes, as in SQL.
    """
    parts = []

    def report(rows: DataFrame, check: str, column: str) -> DataFrame:
        return rows.select(F.lit(relation).alias("relation"), F.lit(check).alias("check_name"),
                           F.lit(column).alias("column_name"),
                           F.col(row_id).cast("bigint").alias("row_id"),
                           F.col(column).cast("string").alias("value"))

    def duplicated(column: str) -> DataFrame:
        repeated = (df.where(F.col(column).isNotNull()).groupBy(column)
                    .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(column))
        return df.join(repeated, column, "left_semi")

    if primary_key:
        parts.append(report(df.where(F.col(primary_key).isNull()), "primary_key", primary_key))
        parts.append(report(duplicated(primary_key), "primary_key", primary_key))
    for column in not_null:
        parts.append(report(df.where(F.col(column).isNull()), "not_null", column))
    for column in unique:
        parts.append(report(duplicated(column), "unique", column))
    for column, values in (allowed or {}).items():
        parts.append(report(df.where(~F.col(column).isin(*values)), "allowed", column))
    for column, (parent, parent_key) in (references or {}).items():
        keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
        orphans = df.where(F.col(column).isNotNull()).join(keys.distinct(), column, "left_anti")
        parts.append(report(orphans, "foreign_key", column))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cascade_delete(parent: DataFrame, child: DataFrame, predicate: Column,
                   parent_key: str, child_key: str) -> tuple[DataFrame, DataFrame]:
    """Remove parents where ``predicate`` is true, and the children pointing to them.

    A null predicate keeps the parent.  Children whose key matches no parent
    at all stay.
    """
    deleted = parent.where(predicate).select(F.col(parent_key).alias(child_key)).distinct()
    kept_parent = parent.where(~F.coalesce(predicate, F.lit(False)))
    kept_child = child.join(checked_broadcast(deleted), child_key, "left_anti")
    return kept_parent, kept_child


def dedupe_views(views: DataFrame) -> DataFrame:
    """Keep the smallest id of every (source_id, data_table); null tables all stay."""
    keyed = views.where(F.col("data_table").isNotNull())
    firsts = first_per_key(keyed, ["source_id", "data_table"], "id")
    return firsts.unionByName(views.where(F.col("data_table").isNull()))


def registration_history(registrations: DataFrame) -> DataFrame:
    """Number every registration within its (source_id, data_table), in order of id.

    Adds ``registration_no`` (from 1), ``n_registrations``, ``previous_label``
    and ``relabelled`` to (source_id, data_table, id, label, ...).  A
    registration without a table is a history of its own.

    One table may hold a large part of all rows.  So the rows are dealt out by
    range, and each part numbers its own rows.  Of a history that runs over
    several parts, the next part only needs how many rows came before and the
    last label.  Such histories are at most twice as many as parts, so that
    list is small by construction.
    """
    history = ["source_id", "data_table", "alone"]
    keyed = registrations.withColumn("alone", F.when(F.col("data_table").isNull(), F.col("id")))
    # Written once: a second evaluation could draw other range bounds.
    dealt = write_new_table(
        keyed.repartitionByRange(*history, "id").withColumn("part", F.spark_partition_id()),
        new_output_path(registrations.sparkSession, "dealt_registrations"))
    in_part = Window.partitionBy("part", *history)
    ordered = in_part.orderBy("id")
    numbered = (
        dealt.withColumn("own_no", F.row_number().over(ordered))
        .withColumn("own_before", F.lag(F.struct("label")).over(ordered))
        .withColumn("own_rows", F.count(F.lit(1)).over(in_part)))
    ends = dealt.groupBy(*history, "part").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct("label"), "id").alias("last"))
    parts = ends.groupBy(*history).agg(
        F.sort_array(F.collect_list(F.struct("part", "n", "last"))).alias("parts")).where(
            F.size("parts") > 1)
    carried = parts.select(
        *[F.col(c).alias(f"of_{c}") for c in history],
        F.aggregate("parts", F.lit(0).cast("bigint"), lambda a, p: a + p["n"]).alias("all_rows"),
        F.posexplode("parts").alias("i", "own"), "parts").select(
            *[f"of_{c}" for c in history], F.col("own.part").alias("of_part"), "all_rows",
            F.aggregate(F.slice("parts", F.lit(1), F.col("i")), F.lit(0).cast("bigint"),
                        lambda a, p: a + p["n"]).alias("rows_before"),
            F.get("parts", F.col("i") - 1)["last"].alias("last_before"))
    same = (F.col("part") == F.col("of_part"))
    for c in history:
        same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    joined = numbered.join(F.broadcast(carried), same, "left")
    before = F.coalesce("own_before", "last_before")
    return joined.select(
        *registrations.columns,
        (F.col("own_no") + F.coalesce("rows_before", F.lit(0))).cast("bigint")
        .alias("registration_no"),
        F.coalesce("all_rows", "own_rows").cast("bigint").alias("n_registrations"),
        before["label"].alias("previous_label"),
        (before.isNotNull() & ~before["label"].eqNullSafe(F.col("label"))).alias("relabelled"))
