"""Helpers shared by the corpus operators: reading, saved intermediate tables, expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.session import new_output_path
from snapledger.sources.storage import write_new_table

# White space that separates words: blank, tab, newline, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read files that survive the loss of an executor, instead
    of computing ``df`` again.
    """
    return write_new_table(df, new_output_path(df.sparkSession, name))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]],
            result_type: str, block: int = 64, levels: int = 3) -> Column:
    """One result per item of an array, from a state carried along the items.

    ``step(state, item)`` gives the next state and the item's result.  Every
    step of an aggregation copies what it has gathered, so results are gathered
    in blocks of blocks: the time grows with the number of items, not with its square.
    """
    def fold(items: Column, before: Column, first: Column, level: int) -> Column:
        """``before`` and the steps of one block that begins at item ``first``."""
        def taken(steps: Column, i: Column) -> Column:
            last = F.element_at(steps, -1)
            if level:
                inner = fold(items, last, i, level - 1)
                return F.concat(steps, F.slice(inner, 2, block ** level))
            state, result = step(last["state"], F.get(items, i))
            return F.array_append(steps, F.struct(state.alias("state"), result.alias("result")))

        end = F.size(items)
        if level < levels - 1:
            end = F.least(first + block ** (level + 1), end)
        return F.aggregate(F.sequence(first, end - 1, F.lit(block ** level)), F.array(before),
                           taken)

    def results(items: Column) -> Column:
        nothing = F.struct(start.alias("state"), F.lit(None).cast(result_type).alias("result"))
        steps = fold(items, nothing, F.lit(0), levels - 1)
        return F.transform(F.slice(steps, F.lit(2), F.size(items)), lambda one: one["result"])

    return bind(items, lambda items: F.when(F.size(items) > 0, results(items)).otherwise(
        F.array().cast(f"array<{result_type}>")))


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """The white-space separated words of ``text``."""
    return F.array_remove(F.split(text, BLANKS), "")
