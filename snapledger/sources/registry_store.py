"""The lasting registry: several tables published together by one small commit file.

    <base>/tables/<name>/<run>/    the written versions of every table
    <base>/commits/<number>.json   which version of every table belongs together

A run writes its tables first and the commit file last.  Readers take the
newest commit, so they see all tables of a run or none of them, and a run that
fails leaves the registry as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.sources.registry import SOURCES_SCHEMA, VIEWS_SCHEMA, conform
from snapledger.sources.storage import filesystem, new_version_name, write_new_table

REGISTRY_TABLES = {"registry_sources": SOURCES_SCHEMA, "registry_views": VIEWS_SCHEMA}


class RegistryStore:
    """Published versions of the ``tables`` (name to schema) under ``base``."""

    def __init__(self, spark: SparkSession, base: str,
                 tables: dict[str, StructType] | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.tables = tables or REGISTRY_TABLES

    def newest_commit(self) -> int:
        """Number of the newest commit; 0 when nothing has been published."""
        path, fs = filesystem(self.spark, f"{self.base}/commits")
        if not fs.exists(path):
            return 0
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()),
                   default=0)

    def read(self, commit: int | None = None) -> dict[str, DataFrame]:
        """All tables of a commit, by default the newest; without one they are empty."""
        number = self.newest_commit() if commit is None else commit
        if not number:
            return {name: self.spark.createDataFrame([], schema)
                    for name, schema in self.tables.items()}
        text = self.spark.read.text(self._commit_path(number), wholetext=True).first()[0]
        return {name: self.spark.read.schema(self.tables[name]).parquet(f"{self.base}/{place}")
                for name, place in json.loads(text)["tables"].items()}

    def publish(self, tables: dict[str, DataFrame], after: int | None = None
                ) -> dict[str, DataFrame]:
        """Write all ``tables`` and publish them together; returns what was published.

        ``after`` is the commit that the tables continue.  If another run has
        published since then, nothing is published and an error says so.
        """
        if set(tables) != set(self.tables):
            raise ValueError(f"publish {sorted(self.tables)} together, not {sorted(tables)}")
        number = (self.newest_commit() if after is None else after) + 1
        places = {}
        for name, table in tables.items():
            places[name] = f"tables/{name}/{new_version_name()}"
            write_new_table(conform(table, self.tables[name]), f"{self.base}/{places[name]}")
        self._commit(number, json.dumps({"tables": places}))
        return self.read(number)

    def _commit_path(self, number: int) -> str:
        return f"{self.base}/commits/{number:010d}.json"

    def _commit(self, number: int, text: str) -> None:
        """Create the commit file whole, or fail if there is one of this number."""
        target, fs = filesystem(self.spark, self._commit_path(number))
        draft, _ = filesystem(self.spark, f"{self.base}/commits/_{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        rename = hadoop.Options.Rename
        once = self.spark.sparkContext._gateway.new_array(rename, 1)
        once[0] = rename.NONE
        context = hadoop.FileContext.getFileContext(
            fs.getUri(), self.spark._jsc.hadoopConfiguration())
        if fs.exists(target):
            raise RuntimeError(f"another run has published commit {number}; start again from it")
        # Without the overwrite option the rename fails if the file has appeared meanwhile.
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), once)
