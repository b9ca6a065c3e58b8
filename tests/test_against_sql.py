"""Every query with expected-result SQL returns the same bag of rows as DuckDB.

The SQL states each result the plain way (EXCEPT ALL per pair, correlated
counts, window ranks), independently of the Spark plans.
"""

from __future__ import annotations

import importlib
from pathlib import Path

import duckdb
import pytest

from helpers import bag

SQL_DIR = Path(__file__).resolve().parent.parent / "snapledger" / "plans" / "sql"
MODULES = ["snapledger.plans.lake_jobs", "snapledger.plans.change_jobs",
           "snapledger.plans.profile_jobs", "snapledger.plans.registry_jobs",
           "snapledger.plans.describe_jobs", "snapledger.plans.registration",
           "snapledger.plans.audit_jobs", "snapledger.plans.history_jobs",
           "snapledger.plans.network_jobs",
           "snapledger.streaming.discovery_stream", "snapledger.streaming.shapes_stream"]
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for module in MODULES:
        mod = importlib.import_module(module)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    if not Path(root).exists():
        pytest.skip(f"no {folder} data")
    df = job(name)(spark, root)
    columns, expected = duck(root, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == columns
    assert bag(df.collect()) == bag(expected)
