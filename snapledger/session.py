"""Spark session settings and the shared work folder.

Jobs that write tables (the registry, curated shapes, stream checkpoints) put
them under the shared folder the cluster names in ``spark.checkpoint.dir``.
That folder must be visible to every executor; it is read from the session and
never invented here.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every snapledger session should carry.  AQE re-plans joins and
# coalesces small shuffle partitions at run time and splits skewed join
# partitions; the UI is off because jobs run unattended.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
}

# Largest number of rows a lookup built from the lake listing may have before
# it is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000


def build_session(app_name: str = "snapledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with snapledger's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a folder of its own,
    made here; on a cluster the setting must name a folder every executor can
    reach.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="snapledger-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location for a table written by a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/snapledger/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it is proven to have at most ``max_rows`` rows.

    The count runs on ``df`` limited to ``max_rows + 1`` rows, so it stays cheap
    however large the input turns out to be.  Above the limit the frame is
    returned unchanged and Spark joins it by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
