"""Row histories: full copies of a table, folded into rows with validity ranges.

Consecutive snapshots mostly hold the same rows.  ``row_history`` stores each
distinct row once per stretch of snapshots that hold it equally often, and
``restore_snapshots`` unfolds the history into the snapshots again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.operators.comparison import compared_output_columns
from snapledger.operators.snapshots import scan_snapshots
from snapledger.operators.versions import chain_window
from snapledger.profiles import SnapshotProfile
from snapledger.session import checked_broadcast

CHAIN = ["state", "year"]


def numbered_snapshots(catalog: DataFrame) -> DataFrame:
    """Existing snapshots with ``position`` in their chain, ``layout`` and the chain's ``tokens``.

    ``layout`` goes up by one wherever the set of column names changes.
    """
    changed = ~F.col("column_names").eqNullSafe(F.lag("column_names").over(chain_window()))
    return (
        catalog.where("table_exists")
        .withColumn("position", F.row_number().over(chain_window()) - 1)
        .withColumn("new_layout", changed.cast("int"))
        .withColumn("layout", F.sum("new_layout").over(chain_window()))
        .withColumn("tokens", F.sort_array(F.collect_list("token").over(
            Window.partitionBy(*CHAIN))))
    )


def row_history(rows: DataFrame, catalog: DataFrame, profile: SnapshotProfile) -> DataFrame:
    """One row per chain, distinct data row and stretch of snapshots holding it equally often.

    Columns: state, year, from_token, to_token, is_current, n_copies and the
    compared columns.  A stretch ends where the row is missing, changes its
    number of copies or the snapshots change their columns.

    The rows are counted per snapshot first, so a row repeated any number of
    times crosses the network once per task.  Then only a row's positions in
    its chain come together: as many small numbers as the chain has snapshots.
    """
    numbered = numbered_snapshots(catalog)
    columns = compared_output_columns(profile)
    scanned = scan_snapshots(rows, numbered, profile, keep=("position", "layout"))
    counted = scanned.groupBy(*CHAIN, "layout", "position", *columns).agg(
        F.count(F.lit(1)).alias("n_copies"))
    held = counted.groupBy(*CHAIN, "layout", "n_copies", *columns).agg(
        F.sort_array(F.collect_list("position")).alias("held"))
    starts = F.filter("held", lambda p: ~F.array_contains("held", p - 1))
    ends = F.filter("held", lambda p: ~F.array_contains("held", p + 1))
    stretches = held.withColumn("stretch", F.explode(F.arrays_zip(
        starts.alias("first"), ends.alias("last"))))
    chains = checked_broadcast(numbered.select(*CHAIN, "tokens").distinct())
    return stretches.join(chains, CHAIN).select(
        *CHAIN,
        F.get("tokens", F.col("stretch.first")).alias("from_token"),
        F.get("tokens", F.col("stretch.last")).alias("to_token"),
        (F.col("stretch.last") == F.size("tokens") - 1).alias("is_current"),
        "n_copies", *columns)


def restore_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The rows of ``snapshots`` (state, year, token) as they were, tagged with their token.

    Snapshots of a chain are few, so a row of the history meets its chain's list.
    """
    data = [c for c in history.columns
            if c not in (*CHAIN, "from_token", "to_token", "is_current", "n_copies")]
    wanted = checked_broadcast(snapshots.groupBy(*CHAIN).agg(
        F.collect_set("token").alias("tokens")))
    within = F.filter("tokens", lambda t: (t >= F.col("from_token")) & (t <= F.col("to_token")))
    return (
        history.join(wanted, CHAIN).withColumn("token", F.explode(within))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_copies"))))
        .select(*CHAIN, "token", *data)
    )
