"""Snapshot comparison on small lakes built here, checked against brute force.

Each chain ``ny.tmc_identification_2020_v...`` holds a predecessor and a
current snapshot; the expected labels and counts come from Counter
arithmetic on the projected rows.
"""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import write_lake
from snapledger.plans import change_jobs

# Made-up road segment rows for the test.
A = {"tmc": "a", "miles": 1.0, "download_timestamp": datetime.datetime(2021, 1, 1)}
B = {"tmc": "b", "miles": 2.0, "download_timestamp": datetime.datetime(2021, 1, 1)}
C = {"tmc": "c", "miles": 3.0, "download_timestamp": datetime.datetime(2021, 1, 1)}
NULL_MILES = {"tmc": "n", "miles": None, "download_timestamp": datetime.datetime(2021, 1, 1)}
NAN = {"tmc": "x", "miles": float("nan"), "download_timestamp": datetime.datetime(2021, 1, 1)}

PREV = "ny.tmc_identification_2020_v20210101t000000"
CUR = "ny.tmc_identification_2020_v20210201t000000"
COLS = ["tmc", "miles", "download_timestamp"]


def later(row):
    return {**row, "download_timestamp": datetime.datetime(2021, 2, 2)}


CASES = [
    ([A, B], [B, A], "UNCHANGED", "UNCHANGED", 0, 0),
    ([A], [A, B], "UNCHANGED", "DATA_CHANGED", 0, 1),
    ([A, B], [A], "DATA_CHANGED", "DATA_CHANGED", 1, 0),
    ([A, B], [A, C], "DATA_CHANGED", "DATA_CHANGED", 1, 1),
    ([A, A], [A], "DATA_CHANGED", "DATA_CHANGED", 1, 0),
    ([A], [A, A], "UNCHANGED", "DATA_CHANGED", 0, 1),
    ([], [], "UNCHANGED", "UNCHANGED", 0, 0),
    ([], [A], "UNCHANGED", "DATA_CHANGED", 0, 1),
    ([A], [], "DATA_CHANGED", "DATA_CHANGED", 1, 0),
    ([NULL_MILES], [NULL_MILES], "UNCHANGED", "UNCHANGED", 0, 0),
    ([NAN, NAN], [NAN, NAN], "UNCHANGED", "UNCHANGED", 0, 0),
    ([A], [later(A)], "UNCHANGED", "UNCHANGED", 0, 0),
]


@pytest.mark.parametrize("prev,cur,label,symmetric_label,n_removed,n_added", CASES)
def test_labels(spark, workdir, prev, cur, label, symmetric_label, n_removed, n_added):
    write_lake(spark, workdir, {PREV: prev, CUR: cur}, columns={PREV: COLS, CUR: COLS})
    plain = {r.token: r for r in change_jobs.classify_identification_snapshots(
        spark, workdir).collect()}
    both = {r.token: r for r in change_jobs.classify_snapshots_symmetric(
        spark, workdir).collect()}
    assert plain["20210101t000000"].previous_version_comparison == "INITIAL_VERSION"
    row = plain["20210201t000000"]
    assert (row.previous_version_comparison, row.n_removed, row.n_added) == (
        label, n_removed, n_added)
    assert both["20210201t000000"].previous_version_comparison == symmetric_label


def test_schema_change_and_ignored_column(spark, workdir):
    third = "ny.tmc_identification_2020_v20210301t000000"
    write_lake(spark, workdir, {PREV: [A], CUR: [A], third: [A]},
               columns={PREV: COLS, CUR: ["tmc", "miles"], third: ["tmc", "Miles"]})
    labels = {r.token: r.previous_version_comparison
              for r in change_jobs.classify_identification_snapshots(spark, workdir).collect()}
    assert labels["20210201t000000"] == "SCHEMA_CHANGED"
    assert labels["20210301t000000"] == "SCHEMA_CHANGED"
    diff = {r.token: (r.added, r.removed)
            for r in change_jobs.snapshot_schema_diff(spark, workdir).collect()}
    assert diff["20210201t000000"] == ([], ["download_timestamp"])
    assert diff["20210301t000000"] == (["Miles"], ["miles"])


def test_missing_table_fails(spark, workdir):
    bak = "ny.tmc_identification_2020_v20210401t000000_bak"
    write_lake(spark, workdir, {PREV: [A], bak: [A]})
    with pytest.raises(ValueError, match="do not exist"):
        change_jobs.classify_identification_snapshots(spark, workdir)


row_strategy = st.fixed_dictionaries({
    "tmc": st.sampled_from(["a", "b", None]),
    "miles": st.sampled_from([1.0, 2.5, None, -0.0, 0.0]),
    "road": st.sampled_from(["Main St", "main st", "Main St ", None]),
})


def expected_counts(prev, cur):
    def key(r):
        return (r["tmc"], None if r["miles"] is None else r["miles"] + 0.0, r["road"])

    p, c = Counter(map(key, prev)), Counter(map(key, cur))
    return sum((p - c).values()), sum((c - p).values())


@settings(max_examples=15, deadline=None)
@given(prev=st.lists(row_strategy, max_size=6), cur=st.lists(row_strategy, max_size=6))
def test_counts_equal_counter_subtraction(spark, scratch, prev, cur):
    import tempfile
    root = tempfile.mkdtemp(prefix="prop-", dir=scratch)
    cols = ["tmc", "miles", "road"]
    write_lake(spark, root, {PREV: prev, CUR: cur}, columns={PREV: cols, CUR: cols})
    row = [r for r in change_jobs.classify_snapshots_symmetric(spark, root).collect()
           if r.token == "20210201t000000"][0]
    assert (row.n_removed, row.n_added) == expected_counts(prev, cur)


def test_row_and_segment_changes(spark, workdir):
    a2 = {**A, "miles": 9.0}
    write_lake(spark, workdir, {PREV: [A, B, B, NULL_MILES], CUR: [a2, B, C, NULL_MILES]},
               columns={PREV: COLS, CUR: COLS})
    changes = {(r.side, r.row_json, r.n) for r in
               change_jobs.snapshot_row_changes(spark, workdir).collect()}
    assert ("removed", '{"tmc":"b","miles":2.0}', 1) in changes
    assert ("added", '{"tmc":"a","miles":9.0}', 1) in changes
    segments = {r.tmc: (r.change, r.changed_columns) for r in
                change_jobs.segment_changes_between_versions(spark, workdir).collect()}
    assert segments == {"a": ("modified", ["miles"]), "b": ("modified", []),
                        "c": ("added", [])}
    jaccard = change_jobs.snapshot_similarity_estimate(spark, workdir).collect()[0].jaccard
    assert jaccard == pytest.approx(2 / 5)


def test_hot_group_of_copies(spark, workdir):
    # A third of all rows are copies of one row; the counts must stay exact.
    hot = [A] * 3000
    rest = [{"tmc": f"s{i}", "miles": float(i)} for i in range(6000)]
    write_lake(spark, workdir, {PREV: hot + rest, CUR: hot[:2999] + rest + [B]},
               columns={PREV: ["tmc", "miles"], CUR: ["tmc", "miles"]})
    row = [r for r in change_jobs.classify_snapshots_symmetric(spark, workdir).collect()
           if r.token == "20210201t000000"][0]
    assert (row.previous_version_comparison, row.n_removed, row.n_added) == (
        "DATA_CHANGED", 1, 1)


def test_rows_table_without_some_columns(spark, workdir):
    write_lake(spark, workdir, {PREV: [A], CUR: [A]}, columns={PREV: COLS, CUR: COLS})
    rows = spark.read.parquet(f"{workdir}/tmc_identification_rows.parquet").drop("nhs_pct", "zip")
    thin = f"{workdir}/thin"
    rows.write.parquet(f"{thin}/tmc_identification_rows.parquet")
    for name in ("lake_files", "lake_columns"):
        spark.read.parquet(f"{workdir}/{name}.parquet").write.parquet(f"{thin}/{name}.parquet")
    labels = {r.token: r.previous_version_comparison
              for r in change_jobs.classify_identification_snapshots(spark, thin).collect()}
    assert labels["20210201t000000"] == "UNCHANGED"


def brute_segment_changes(prev, cur, cols):
    """Segment changes computed directly from Python lists, for comparison."""
    def key(r):
        return tuple(None if r[c] is None else (r[c] + 0.0 if c == "miles" else r[c])
                     for c in cols)
    out = {}
    segments = {r["tmc"] for r in prev} | {r["tmc"] for r in cur}
    for tmc in segments:
        p = Counter(key(r) for r in prev if r["tmc"] == tmc)
        c = Counter(key(r) for r in cur if r["tmc"] == tmc)
        if p == c:
            continue
        if not p:
            out[tmc] = ("added", [])
        elif not c:
            out[tmc] = ("removed", [])
        else:
            changed = sorted(col for i, col in enumerate(cols) if col != "tmc"
                             and {k[i] for k in p} != {k[i] for k in c})
            out[tmc] = ("modified", changed)
    return out


@settings(max_examples=12, deadline=None)
@given(prev=st.lists(row_strategy, max_size=6), cur=st.lists(row_strategy, max_size=6))
def test_segment_changes_equal_brute_force(spark, scratch, prev, cur):
    import tempfile
    root = tempfile.mkdtemp(prefix="seg-", dir=scratch)
    cols = ["tmc", "miles", "road"]
    write_lake(spark, root, {PREV: prev, CUR: cur}, columns={PREV: cols, CUR: cols})
    got = {r.tmc: (r.change, r.changed_columns) for r in
           change_jobs.segment_changes_between_versions(spark, root).collect()}
    assert got == brute_segment_changes(prev, cur, ["tmc", "road", "miles"])


@settings(max_examples=10, deadline=None)
@given(prev=st.lists(row_strategy, max_size=6), cur=st.lists(row_strategy, max_size=6))
def test_row_changes_equal_counter_differences(spark, scratch, prev, cur):
    import json
    import tempfile
    root = tempfile.mkdtemp(prefix="rows-", dir=scratch)
    cols = ["tmc", "miles", "road"]
    write_lake(spark, root, {PREV: prev, CUR: cur}, columns={PREV: cols, CUR: cols})

    def key(r):
        return (r["tmc"], None if r["miles"] is None else r["miles"] + 0.0, r["road"])

    p, c = Counter(map(key, prev)), Counter(map(key, cur))
    expected = Counter()
    for k, n in (p - c).items():
        expected[("removed", k)] = n
    for k, n in (c - p).items():
        expected[("added", k)] = n
    got = Counter()
    for r in change_jobs.snapshot_row_changes(spark, root).collect():
        doc = json.loads(r.row_json)
        got[(r.side, (doc["tmc"], doc["miles"], doc["road"]))] = r.n
    assert got == expected


profile_row = st.fixed_dictionaries({
    "tmc": st.sampled_from(["a", "b"]),
    "miles": st.sampled_from([0.0, -0.0, float("nan"), 1.5, None]),
    "route_numbers": st.sampled_from([["1", "2"], ["2", "1"], [], None, ["1", "2"]]),
})


def value_key(v):
    """A value as Spark compares it: floats by value, NaN equal to NaN."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, list):
        return tuple(v)
    return v


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(profile_row, min_size=1, max_size=8))
def test_column_profile_equals_direct_counts(spark, scratch, rows):
    import tempfile
    from snapledger.plans import profile_jobs
    root = tempfile.mkdtemp(prefix="prof-", dir=scratch)
    cols = ["tmc", "miles", "route_numbers"]
    write_lake(spark, root, {PREV: rows}, columns={PREV: cols})
    got = {r.column_name: (r.n_rows, r.n_null, r.n_distinct)
           for r in profile_jobs.snapshot_column_profile(spark, root).collect()}
    expected = {}
    for c in cols:
        values = [r[c] for r in rows]
        present = {value_key(v) for v in values if v is not None}
        expected[c] = (len(rows), sum(v is None for v in values), len(present))
    assert got == expected


def test_distinct_estimates_within_five_percent(spark, workdir):
    from snapledger.plans import profile_jobs
    rows = [{"tmc": f"s{i}", "miles": float(i % 997)} for i in range(60000)]
    write_lake(spark, workdir, {PREV: rows, CUR: []},
               columns={PREV: ["tmc", "miles"], CUR: ["tmc", "miles"]})
    segments = {r.token: (r.n_rows, r.n_segments) for r in
                profile_jobs.approx_distinct_segments_per_snapshot(spark, workdir).collect()}
    n_rows, n_segments = segments["20210101t000000"]
    assert n_rows == 60000 and abs(n_segments - 60000) <= 0.05 * 60000
    assert segments["20210201t000000"] == (0, 0)
    columns = {(r.token, r.column_name): r.n_distinct for r in
               profile_jobs.approx_column_distinct_counts(spark, workdir).collect()}
    assert abs(columns[("20210101t000000", "tmc")] - 60000) <= 3000
    assert abs(columns[("20210101t000000", "miles")] - 997) <= 0.05 * 997
    assert columns[("20210201t000000", "miles")] == 0


def test_identification_metadata_mismatches_rules(spark, workdir):
    import datetime as dt
    from helpers import LAKE_COLUMNS_DDL, LAKE_FILES_DDL, rows_ddl
    from snapledger.plans import profile_jobs
    from snapledger.profiles import METADATA
    ident_old = "ny.tmc_identification_2020_v20210101t000000"
    ident_new = "ny.tmc_identification_2020_v20210301t000000"
    ident_cols = ["tmc", "road", "county", "thrulanes", "aadt", "miles"]
    write_lake(spark, workdir, {
        ident_old: [{"tmc": "a", "road": "Old Rd"}],
        ident_new: [{"tmc": "a", "road": "Main St", "aadt": 5, "miles": 1.0},
                    {"tmc": "b", "road": "X"}, {"tmc": "b", "road": "Y"},
                    {"tmc": "c", "thrulanes": 2, "county": None}],
    }, columns={ident_old: ident_cols, ident_new: ident_cols})
    # Made-up metadata snapshot of the same state and year; it does not list aadt.
    meta = "tmc_metadata_2020_v20210201000000"
    meta_cols = ["tmc", "roadname", "county", "thrulanes", "miles"]
    spark.createDataFrame([(f"warehouse/ny/{meta}/part-0.parquet", "ny", meta,
                            dt.datetime(2024, 2, 1), 1)], LAKE_FILES_DDL) \
        .write.mode("append").parquet(f"{workdir}/lake_files.parquet")
    spark.createDataFrame([("ny", meta, c, "text", False, i + 1) for i, c in enumerate(meta_cols)],
                          LAKE_COLUMNS_DDL).write.mode("append") \
        .parquet(f"{workdir}/lake_columns.parquet")
    meta_rows = [{"tmc": "a", "roadname": "Main St ", "miles": 1.0, "aadt": 5},
                 {"tmc": "b", "roadname": "X"},
                 {"tmc": "c", "thrulanes": 2, "county": "Kings"}]
    spark.createDataFrame([tuple(["ny", meta] + [r.get(c) for c in METADATA.column_names])
                           for r in meta_rows], rows_ddl(METADATA)) \
        .write.parquet(f"{workdir}/tmc_metadata_rows.parquet")
    got = {(r.tmc, r.attribute) for r in
           profile_jobs.identification_metadata_mismatches(spark, workdir).collect()}
    assert got == {("a", "road"), ("a", "aadt"), ("c", "county")}
