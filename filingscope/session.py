"""Session helpers: a builder for stand-alone runs and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job in this library relies on.  Adaptive execution re-plans
# joins from runtime sizes (broadcasting only sides measured to be small) and
# splits skewed partitions, which the access log needs: a single robot address
# can hold a large share of a day's lines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "filingscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, leave ``master`` as ``None`` so that ``spark-submit`` decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder and register it with the context.

    The folder comes from ``spark.checkpoint.dir``, which a cluster sets to a
    shared file system.  Only a local-mode session without that setting gets a
    fresh folder of its own; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="filingscope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


# Tables up to this many short rows are sent to all tasks.
BROADCAST_ROWS_LIMIT = 1_000_000


def measured_side(rows: DataFrame, limit: int = BROADCAST_ROWS_LIMIT) -> DataFrame:
    """The small side of a join: computed once, and broadcast if it has at most ``limit`` rows.

    Adaptive execution also broadcasts sides that turn out small, but it learns
    their size only after it has shuffled the other side.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    return F.broadcast(rows) if rows.count() <= limit else rows


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for one run's intermediate tables."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
