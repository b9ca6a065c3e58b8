"""Row histories rebuild every snapshot; registrations are numbered over part borders."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import as_bag, write_lake
from snapledger.functions.geojson import bounding_box, positions
from snapledger.functions.types import is_wider
from snapledger.operators.comparison import compared_output_columns
from snapledger.operators.history import restore_snapshots
from snapledger.operators.registry import registration_history
from snapledger.operators.snapshots import scan_snapshots
from snapledger.plans.history_jobs import compact_snapshot_history
from snapledger.plans.inputs import CatalogInputs
from snapledger.profiles import IDENTIFICATION


def test_a_history_gives_back_every_snapshot(spark, workdir):
    a, b, c = {"tmc": "a", "miles": 1.0}, {"tmc": "b", "miles": None}, {"tmc": None, "miles": 2.0}
    snapshots = [[a, b, b], [a, b, b], [a, b], [], [a, b, c], [a, b, c]]
    names = [f"ny.tmc_identification_2020_v202101{i + 10}t000000" for i in range(len(snapshots))]
    columns = {name: ["tmc", "miles"] + ["zip"] * (i == 5) for i, name in enumerate(names)}
    write_lake(spark, workdir, dict(zip(names, snapshots)), columns=columns)
    history = compact_snapshot_history(spark, workdir)
    stretches = {(r.tmc, r.from_token[6:8], r.to_token[6:8], r.n_copies, r.is_current)
                 for r in history.collect()}
    assert stretches == {
        ("a", "10", "12", 1, False), ("b", "10", "11", 2, False), ("b", "12", "12", 1, False),
        *[(t, "14", "14", 1, False) for t in ("a", "b", None)],
        *[(t, "15", "15", 1, True) for t in ("a", "b", None)]}

    inputs = CatalogInputs(spark, workdir)
    catalog = inputs.catalog(IDENTIFICATION)
    scanned = scan_snapshots(inputs.rows(IDENTIFICATION), catalog, IDENTIFICATION).select(
        "state", "year", "token", *compared_output_columns(IDENTIFICATION))
    restored = restore_snapshots(history, catalog.select("state", "year", "token"))
    assert restored.columns == scanned.columns
    assert as_bag(restored) == as_bag(scanned)


@pytest.fixture
def small_parts(spark):
    """Keep Spark from merging the parts of a small input into one."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_registrations_of_a_hot_table_span_many_tasks(spark, small_parts):
    draw = random.Random(4)
    rows = [(draw.randint(1, 2), draw.choice(["hot"] * 6 + ["x", "y", None]), i,
             draw.choice(["A", "B", None])) for i in range(4000)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "source_id long, data_table string, id long, label string")
    out = registration_history(df)
    histories = defaultdict(list)
    for source, table, number, label in sorted(rows, key=lambda r: r[2]):
        histories[source, table, number if table is None else None].append((number, label))
    expected = {}
    for key, entries in histories.items():
        for i, (number, label) in enumerate(entries):
            before = entries[i - 1][1] if i else None
            expected[number] = (i + 1, len(entries), before, bool(i) and before != label)
    got = {r.id: (r.registration_no, r.n_registrations, r.previous_label, r.relabelled)
           for r in out.collect()}
    assert got == expected
    # Every window is cut by the part a row was dealt to, so none holds a whole table.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("part#" in line.split("], [")[1] for line in windows)
    parts = df.repartitionByRange("source_id", "data_table", "id").where(
        "data_table = 'hot' and source_id = 1").select(F.spark_partition_id()).distinct()
    assert parts.count() > 1


def test_wider_types(spark):
    wider = [("smallint", "integer"), ("smallint", "bigint"), ("integer", "bigint"),
             ("real", "double precision"), ("character(2)", "character varying(3)"),
             ("character varying(9)", "character(10)"), ("character varying(9)", "text"),
             ("character(2)", "character varying"), ("numeric(5,2)", "numeric"),
             ("numeric(5,2)", "numeric(6,2)"), ("numeric(5,2)", "numeric(6,3)")]
    others = [(b, a) for a, b in wider] + [
        ("text", "text"), ("numeric(5,2)", "numeric(6,4)"), ("numeric(5,2)", "numeric(5,1)"),
        ("character varying", "text"), ("integer", "double precision"), (None, "text"),
        ("character(2)[]", "text"), ("numeric(5,2)", "double precision"), ("integer", "numeric")]
    df = spark.createDataFrame([(*p, True) for p in wider] + [(*p, False) for p in others],
                               "before string, after string, expected boolean")
    wrong = df.where(is_wider(F.col("after"), F.col("before")) != F.col("expected")).collect()
    assert not wrong


def test_bounding_boxes_ignore_further_numbers(spark):
    def box(text, kind):
        row = spark.createDataFrame([(text,)], "t string").select(
            bounding_box(positions(F.col("t"), kind)).alias("b")).first()
        return tuple(row.b)

    assert box('{"coordinates": [[[1, 5, 99], [2.5, -3]], [[0, 7], [1, 1]]]}',
               "MultiLineString") == (0.0, -3.0, 2.5, 7.0)
    assert box('{"coordinates": [4, 5]}', "Point") == (4.0, 5.0, 4.0, 5.0)
    assert box('{"coordinates": [[[[1, 2], [3, 4], [5, 0], [1, 2]]]]}', "MultiPolygon") == (
        1.0, 0.0, 5.0, 4.0)
    assert box('{"coordinates": []}', "MultiLineString") == (None,) * 4
