"""Fingerprints tell bags of rows apart and lead to the labels of the full comparison."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from helpers import as_bag, write_lake
from snapledger.operators.comparison import classify_snapshots
from snapledger.operators.fingerprints import (classify_by_fingerprint, fingerprint_snapshots,
                                               row_hash)
from snapledger.plans.audit_jobs import check_snapshots
from snapledger.plans.inputs import CatalogInputs
from snapledger.profiles import IDENTIFICATION


def test_nulls_columns_and_lists_count(spark):
    rows = [("a", None, None), (None, "a", None), (None, None, ["a"]), (None, None, ["a", None]),
            (None, None, [None, "a"]), (None, None, []), (None, None, None), ("a", "a", None)]
    df = spark.createDataFrame(rows, "x string, y string, z array<string>")
    columns = [("x", "string"), ("y", "string"), ("z", "array<string>")]
    assert df.select(row_hash(columns, 0)).distinct().count() == len(rows)
    assert not df.where("x is not null").where(row_hash(columns, 0) == row_hash(columns, 1)).count()


def test_labels_equal_the_full_comparison(spark, workdir):
    draw = random.Random(3)
    rows = [{"tmc": f"t{i % 150}", "miles": float(i)} for i in range(200)]
    tables = {}
    for i in range(8):
        tables[f"ny.tmc_identification_2020_v202101{i + 10}t000000"] = list(rows)
        if i % 3 == 1:
            rows.pop(draw.randrange(len(rows)))
        elif i % 3 == 2:
            rows.append(dict(draw.choice(rows)))
    write_lake(spark, workdir, tables)
    inputs = CatalogInputs(spark, workdir)
    catalog = inputs.catalog(IDENTIFICATION)
    prints = fingerprint_snapshots(inputs.rows(IDENTIFICATION), catalog, IDENTIFICATION)
    fast = classify_by_fingerprint(inputs.rows(IDENTIFICATION), catalog, IDENTIFICATION, prints)
    full = classify_snapshots(inputs.rows(IDENTIFICATION), catalog, IDENTIFICATION)
    assert as_bag(fast) == as_bag(full)
    assert fast.select("previous_version_comparison").distinct().count() == 3

    # The first check finds all snapshots new, the second nothing at all.
    first = check_snapshots(inputs, f"{workdir}/findings")
    assert {r.status for r in first.collect()} == {"added"}
    second = check_snapshots(CatalogInputs(spark, workdir), f"{workdir}/findings")
    assert second.where(F.col("old_label") != F.col("new_label")).count() == 0
    assert {r.status for r in second.collect()} == {"same"}
