"""Version chains: predecessors, version numbers and state geography codes.

A chain is all snapshots of one (state, year), ordered by token as text in
byte order.  Chains are short (one entry per download), so window functions
partitioned by chain stay small however large the lake grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chain_window():
    """Window over one version chain, in token order."""
    return Window.partitionBy("state", "year").orderBy("token")


def pair_versions(snapshots: DataFrame) -> DataFrame:
    """Add ``prev_token``: the greatest smaller token of the same chain."""
    return snapshots.withColumn("prev_token", F.lag("token").over(chain_window()))


def number_versions(snapshots: DataFrame) -> DataFrame:
    """Add ``version`` and ``snapshot_index``.

    ``version`` is the zero-based dense rank of the year among the state's
    years, as text: all snapshots of one year share it.  ``snapshot_index`` is
    the zero-based position of the token inside its (state, year) chain.
    """
    by_state = Window.partitionBy("state").orderBy("year")
    return (
        snapshots
        .withColumn("version", (F.dense_rank().over(by_state) - 1).cast("string"))
        .withColumn("snapshot_index", (F.row_number().over(chain_window()) - 1).cast("int"))
    )


def state_geography_codes(states: DataFrame, fips_codes: DataFrame) -> DataFrame:
    """Resolve each state to one geography code: ``state, state_code, n_codes``.

    States match fips rows exactly (case-sensitive, no trimming).  The smallest
    code wins; repeated fips rows count once; a state with no code gets a null
    code and ``n_codes`` 0.
    """
    codes = (
        fips_codes.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.min("state_code").alias("state_code"),
             F.count_distinct("state_code").alias("n_codes"))
    )
    return (
        states.select("state").distinct()
        .join(codes, "state", "left")
        .select("state", "state_code",
                F.coalesce(F.col("n_codes"), F.lit(0)).cast("bigint").alias("n_codes"))
    )
