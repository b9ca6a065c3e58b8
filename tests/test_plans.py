"""Physical plan checks: shuffles do not grow with pairs, no Python on the data path,
and scans read only the columns a job needs."""

from __future__ import annotations

import contextlib
import importlib
import io
import re
import tempfile

import pytest

from helpers import write_lake
from snapledger.operators import comparison
from snapledger.plans.inputs import CatalogInputs
from snapledger.profiles import IDENTIFICATION

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def lake_with_pairs(spark, scratch, n_versions: int) -> str:
    root = tempfile.mkdtemp(prefix="plan-", dir=scratch)
    tables = {}
    for state in ("ny", "nj"):
        for v in range(n_versions):
            key = f"{state}.tmc_identification_2020_v2021{v + 1:02d}01t000000"
            tables[key] = [{"tmc": f"t{v % 3}", "miles": float(v % 2)}]
    cols = ["tmc", "miles"]
    write_lake(spark, root, tables, columns={k: cols for k in tables})
    return root


def row_side_exchanges(spark, root) -> int:
    inputs = CatalogInputs(spark, root)
    rows = inputs.table(IDENTIFICATION.rows_table)
    counts = comparison.paired_row_counts(rows, inputs.catalog(IDENTIFICATION), IDENTIFICATION)
    changes = comparison.pair_change_counts(counts)
    text = plan_text(changes).split("\n\n")[0]
    return text.count("Exchange hashpartitioning") + text.count("Exchange (")


def test_comparison_shuffles_do_not_grow_with_pairs(spark, scratch):
    few = row_side_exchanges(spark, lake_with_pairs(spark, scratch, 2))
    many = row_side_exchanges(spark, lake_with_pairs(spark, scratch, 8))
    assert few == many


JOBS = [
    ("snapledger.plans.change_jobs", "classify_identification_snapshots"),
    ("snapledger.plans.change_jobs", "segment_changes_between_versions"),
    ("snapledger.plans.change_jobs", "snapshot_row_changes"),
    ("snapledger.plans.profile_jobs", "snapshot_column_profile"),
    ("snapledger.plans.profile_jobs", "approx_column_distinct_counts"),
    ("snapledger.plans.describe_jobs", "describe_lake_tables"),
    ("snapledger.plans.describe_jobs", "validate_shapes_geojson"),
    ("snapledger.plans.registration", "preview_identification_view_rows"),
]


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_on_the_data_path(spark, data_dir, module, name):
    df = getattr(importlib.import_module(module), name)(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert not [n for n in PYTHON_NODES if n in text]


def test_scan_reads_only_needed_columns(spark, data_dir):
    from snapledger.plans import profile_jobs
    text = plan_text(profile_jobs.segments_missing_from_metadata(spark, f"{data_dir}/sf0.001"))
    schemas = [line for line in text.splitlines()
               if line.startswith("ReadSchema") and "tmc" in line]
    assert schemas
    for line in schemas:
        assert line.strip() == "ReadSchema: struct<table_schema:string,table_name:string,tmc:string>"


def test_partitioned_rows_are_pruned_by_the_catalogue(spark, data_dir, scratch):
    from snapledger.plans import profile_jobs
    src = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="partitioned-", dir=scratch)
    for name in ("lake_files", "lake_columns"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    spark.read.parquet(f"{src}/tmc_identification_rows.parquet").write \
        .partitionBy("table_schema", "table_name").parquet(f"{root}/tmc_identification_rows")
    pruned = profile_jobs.current_segments(spark, root)
    assert "dynamicpruningexpression" in plan_text(pruned)
    assert pruned.count() == profile_jobs.current_segments(spark, src).count()


def test_column_profile_groups_by_few_fields(spark, data_dir):
    from snapledger.plans import profile_jobs
    text = plan_text(profile_jobs.snapshot_column_profile(spark, f"{data_dir}/sf0.001"))
    keys = re.findall(r"^Keys \[(\d+)\]", text, re.MULTILINE)
    assert keys and max(map(int, keys)) < 12 < len(IDENTIFICATION.column_names)
