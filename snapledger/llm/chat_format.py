"""Chat formatting of logged conversations.

Chat logs often hold one conversation many times: a snapshot after every turn.
A running hash over the turns identifies every prefix of a conversation, so a
logged conversation that is a prefix of a longer one is found by an anti join
on hashes.  Only the maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.llm.common import read_corpus_table, saved, text_or_empty

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, p1, p2, complete) for every prefix of every conversation.

    The pair (p1, p2) sums two position-dependent hashes of the turns so far,
    as exact decimals, so a window computes all prefixes in one pass.
    """
    content = [F.col("role").isNull(), text_or_empty("role"), F.col("text").isNull(),
               text_or_empty("text")]
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64(*content).alias("a"),
        F.xxhash64(F.lit("second"), *content).alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (
        hashed.withColumn("pos", F.row_number().over(order))
        .select("conv_id",
                F.sum(F.xxhash64("pos", "a").cast("decimal(20,0)")).over(so_far).alias("p1"),
                F.sum(F.xxhash64("pos", "b").cast("decimal(20,0)")).over(so_far).alias("p2"),
                F.lead("pos").over(order).isNull().alias("complete")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that are no prefix of a longer one.

    Equal conversations are represented by the smallest id.  Both sides of the
    anti join hold every hash once, so a greeting shared by a third of all
    conversations is one row there.  ``n_logged`` counts the equal ones.
    """
    prefixes = saved(prefix_hashes(turns), "conversation_prefixes")
    complete = (prefixes.where("complete").groupBy("p1", "p2")
                .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logged")))
    shorter = prefixes.where(~F.col("complete")).select("p1", "p2").distinct()
    return complete.join(shorter, ["p1", "p2"], "left_anti").select("conv_id", "n_logged")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_logged, rendered.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Rows that repeat exactly count once; different rows with one turn number
    keep a fixed order.  Turns without a conversation id are left out.  A null
    role is rendered as "unknown" and a null text as empty.  Turn markers inside a text are
    broken up, so that they can't end a turn.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
    kept = turns.join(maximal_conversations(turns), "conv_id")
    text = F.regexp_replace(text_or_empty("text"), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    line = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), text,
                    F.lit(TURN_END + "\n"))
    order_hash = F.xxhash64(F.col("role").isNull(), text_or_empty("role"),
                            F.col("text").isNull(), text_or_empty("text"))
    conversations = kept.groupBy("conv_id", "n_logged").agg(F.sort_array(F.collect_set(
        F.struct("turn", order_hash.alias("h"), line.alias("line")))).alias("turns"))
    return conversations.select(
        "conv_id", F.size("turns").alias("n_turns"), "n_logged",
        F.array_join(F.col("turns.line"), "").alias("rendered"))


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Render the maximal conversations of the ``conversations`` table."""
    return format_conversations(read_corpus_table(spark, root, "conversations"))
