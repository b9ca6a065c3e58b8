"""Writing tables: always to a new location, never over an input.

Overwriting a Parquet path that the same plan reads destroys the data, so
every write goes to a fresh folder.  A *published* table (one that readers
look up by name) is a folder of versions: each run adds
``<base>/version=<stamp>-<id>/`` and readers take the greatest version, so a
new run replaces the previous one without deleting anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_new_table(df: DataFrame, path: str, schema: StructType | None = None,
                    partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to the new location ``path`` and read it back.

    The write fails if ``path`` exists.  The returned frame reads the written
    files, so its lineage starts there.  With ``partition_by`` every
    combination of these columns gets a folder of its own; pass the schema as
    well, since folder names carry no types.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def new_version_name() -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"version={stamp}-{uuid.uuid4().hex[:12]}"


def publish_table(df: DataFrame, base: str) -> DataFrame:
    """Add a new version of the published table at ``base`` and read it back."""
    return write_new_table(df, f"{base.rstrip('/')}/{new_version_name()}")


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    """Path of the greatest version of the published table at ``base``, if any."""
    jvm_path, fs = filesystem(spark, base)
    if not fs.exists(jvm_path):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(jvm_path) if s.isDirectory()]
    versions = sorted(n for n in names if n.startswith("version="))
    return f"{base.rstrip('/')}/{versions[-1]}" if versions else None


def filesystem(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system it lies in."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (rather than a folder or nothing)."""
    jvm_path, fs = filesystem(spark, path)
    return bool(fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile())


def write_batch_version(df: DataFrame, base: str, batch_id: int) -> str:
    """Write the state of micro-batch ``batch_id`` as a new version under ``base``.

    Each attempt gets its own folder ``batch=<id>-<attempt>``; a batch that is
    run again after a failure writes a new attempt instead of touching the
    old one.  Only attempts whose write committed (``_SUCCESS``) count.
    """
    path = f"{base.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_batch_path(spark: SparkSession, base: str, before: int | None = None) -> str | None:
    """The committed batch version with the greatest id (below ``before`` if given)."""
    batches = committed_batches(spark, base, before)
    return batches[max(batches)] if batches else None


def committed_batches(spark: SparkSession, base: str, before: int | None = None) -> dict[int, str]:
    """Committed batch versions under ``base``: batch id to one committed attempt's path."""
    jvm_path, fs = filesystem(spark, base)
    if not fs.exists(jvm_path):
        return {}
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(jvm_path), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        batch_id = int(name[len("batch="):].split("-")[0])
        if before is not None and batch_id >= before:
            continue
        if not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.setdefault(batch_id, f"{base.rstrip('/')}/{name}")
    return found
