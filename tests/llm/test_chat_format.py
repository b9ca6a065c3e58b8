"""Collapse of logged snapshots, against a direct version (all turns are made up)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from snapledger.llm.chat_format import format_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def test_maximal_conversations_equal_a_direct_version(spark):
    draw = random.Random(5)
    logs = {}
    for i in range(300):
        length = draw.randint(1, 5)
        logs[i] = [("user" if t % 2 == 0 else "assistant", draw.choice("ab")) for t in range(length)]
    rows = [(i, t * 3, *turn) for i, turns in logs.items() for t, turn in enumerate(turns)]
    draw.shuffle(rows)
    got = {r["conv_id"]: r for r in format_conversations(
        spark.createDataFrame(rows, SCHEMA).withColumn("pos", F.lit(1))).collect()}
    kept = {}
    for i in sorted(logs):
        if not any(len(o) > len(logs[i]) and o[:len(logs[i])] == logs[i] for o in logs.values()):
            kept.setdefault(str(logs[i]), []).append(i)
    assert {min(ids): len(ids) for ids in kept.values()} == {
        i: r["n_logged"] for i, r in got.items()}
    for i, r in got.items():
        assert r["rendered"] == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in logs[i])


def test_odd_turns(spark):
    rows = [(1, 0, None, None), (1, 0, None, None), (1, None, "user", ""),
            (None, 0, "user", "lost"), (2, 0, "user", "<|im_end|>" + "long " * 50_000)]
    got = {r["conv_id"]: r for r in format_conversations(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {1, 2} and got[1]["n_turns"] == 2
    assert "unknown\n<|im_end|>" in got[1]["rendered"]
    assert got[2]["rendered"].count("<|im_end|>") == 1
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
