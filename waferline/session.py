"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the reports rely on: wall-clock timestamps are read in UTC, AQE re-plans joins and
# splits skewed partitions at run time.
REPORT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "waferline", **conf: str) -> SparkSession:
    """A session with the report settings; extra settings override them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**REPORT_CONF, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def apply_report_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the reports rely on to an existing session."""
    for k, v in REPORT_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Where the session names none and Spark runs in local mode (tests, a laptop), a new folder is
    made for the session; on a cluster a missing setting is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative or streaming jobs")
        configured = tempfile.mkdtemp(prefix="waferline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def file_state(df: DataFrame) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of change of the files that ``df`` reads: it differs once one is replaced."""
    sc = df.sparkSession.sparkContext
    found = []
    for name in sorted(df.inputFiles()):
        path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(name))
        status = path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append((name, status.getLen(), status.getModificationTime()))
    return tuple(found)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def output_root(spark: SparkSession) -> str:
    """Folder the writing jobs keep their tables in: ``spark.waferline.outputDir``, else a
    ``tables`` folder under the shared checkpoint folder."""
    configured = spark.conf.get("spark.waferline.outputDir", None)
    if configured:
        return configured
    return os.path.join(checkpoint_root(spark), "tables")
