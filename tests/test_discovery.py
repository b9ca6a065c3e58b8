"""Discovery and the snapshot-like table report against a direct Python version."""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import LAKE_FILES_DDL
from snapledger.operators import discovery
from snapledger.profiles import IDENTIFICATION, METADATA

# Made-up schema and table name pieces for the test, including near misses.
SCHEMAS = ["ny", "NY", "public", "n", "nyc", "n1", "tx"]
PREFIXES = ["tmc_identification_", "tmc_metadata_", "tmc_identification", "tmc_identificationx_"]
YEARS = ["2020", "2021", "202", "20a0"]
SEPARATORS = ["_v", "_", "v"]
TOKENS = ["20210315t101500", "20210315101500", "20210315t1015", "20210315t101500_bak",
          "20210315101500_old", "X", ""]

names = st.tuples(st.sampled_from(SCHEMAS), st.sampled_from(PREFIXES), st.sampled_from(YEARS),
                  st.sampled_from(SEPARATORS), st.sampled_from(TOKENS))


def expected_discovery(tables, profile):
    found = {}
    for schema, name in tables:
        if not (re.fullmatch(r"[a-z]{2}", schema)
                and re.match(rf"^{profile.prefix}_[0-9]{{4}}_v", name)):
            continue
        year = int(name[profile.year_start - 1:profile.year_start + 3])
        token = name[profile.token_start - 1:profile.token_start - 1 + profile.token_length]
        rebuilt = f"{profile.prefix}_{year:04d}_v{token}"
        key = (schema, year, token)
        found[key] = found.get(key, False) or name == rebuilt
    return found


@settings(max_examples=8, deadline=None)
@given(st.lists(names, min_size=1, max_size=12))
def test_discovery_matches_direct_rules(spark, parts):
    tables = sorted({(s, p + y + sep + t) for s, p, y, sep, t in parts})
    rows = [(f"warehouse/{s}/{n}/part-{i}.parquet", s, n, datetime.datetime(2024, 1, 1), 1)
            for i, (s, n) in enumerate(tables)]
    listing = spark.createDataFrame(rows, LAKE_FILES_DDL)
    for profile in (IDENTIFICATION, METADATA):
        got = {(r.state, r.year, r.token): r.table_exists
               for r in discovery.discover_snapshots(listing, profile).collect()}
        assert got == expected_discovery(tables, profile)
    reported = {(r.table_schema, r.table_name): r.reason for r in
                discovery.undiscovered_snapshot_like_tables(
                    listing, [IDENTIFICATION, METADATA]).collect()}
    for schema, name in tables:
        for profile in (IDENTIFICATION, METADATA):
            if not name.startswith(profile.prefix + "_"):
                continue
            if not re.fullmatch(r"[a-z]{2}", schema):
                assert reported[(schema, name)] == "schema"
            elif not re.match(rf"^{profile.prefix}_[0-9]{{4}}_v", name):
                assert reported[(schema, name)] == "name"
            else:
                year = int(name[profile.year_start - 1:profile.year_start + 3])
                token = name[profile.token_start - 1:profile.token_start - 1
                             + profile.token_length]
                if name != f"{profile.prefix}_{year:04d}_v{token}":
                    assert reported[(schema, name)] == "collapsed"
                else:
                    assert (schema, name) not in reported


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["ny", "nj"]), st.sampled_from(["2020", "2021"]),
                          st.integers(1, 6), st.integers(0, 20), st.booleans()),
                min_size=1, max_size=14))
def test_late_arrivals_match_direct_rules(spark, files):
    rows = []
    for i, (state, year, month, hours, bak) in enumerate(files):
        name = f"tmc_identification_{year}_v2021{month:02d}01t000000" + ("_bak" if bak else "")
        landed = datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=hours)
        rows.append((f"warehouse/{state}/{name}/part-{i}.parquet", state, name, landed, 1))
    listing = spark.createDataFrame(rows, LAKE_FILES_DDL)
    arrived = {}
    for _, state, name, landed, _ in rows:
        if name.endswith("_bak"):
            continue
        key = (state, int(name[19:23]), name[25:40])
        arrived[key] = min(arrived.get(key, landed), landed)
    expected = {}
    for (state, year, token), at in arrived.items():
        later = [t for (s, y, t), a in arrived.items()
                 if s == state and y == year and t > token and a < at]
        if later:
            expected[(state, year, token)] = (at, min(later))
    got = {(r.state, r.year, r.token): (r.arrived_at, r.overtaken_by) for r in
           discovery.late_snapshot_arrivals(listing, IDENTIFICATION).collect()}
    assert got == expected
