"""Session construction and the few session settings the operators read."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tickframe", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions, turns
    sort-merge joins against small measured sides into broadcast joins and
    splits skewed join partitions. Time arithmetic is done in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, for checkpoints and job outputs.

    It is the session's checkpoint folder or the one in ``spark.checkpoint.dir``.
    A session that runs in one local process may do without, and then gets a
    temporary folder. On a cluster a missing setting is an error, since each
    executor would write to its own disk.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or give an output path")
        folder = tempfile.mkdtemp(prefix="tickframe-shared-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run's outputs and checkpoints, inside :func:`shared_folder`."""
    return f"{shared_folder(spark).rstrip('/')}/tickframe-{label}-{uuid.uuid4().hex}"


# Rows in one Arrow batch. Texts can be long, and a batch lies in memory several times.
BATCH_ROWS = 1_000

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Jobs with Pandas UDFs run this package's functions on executors. When
    the package is not installed there, a zip of it is added with
    ``SparkContext.addPyFile``, which distributes it to every executor. A session
    that doesn't set the size of Arrow batches gets :data:`BATCH_ROWS` instead of
    Spark's 10,000 rows.
    """
    import os
    import zipfile

    import tickframe

    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(rows) == "10000" and not spark.sparkContext.getConf().contains(rows):
        spark.conf.set(rows, str(BATCH_ROWS))
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(tickframe.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tickframe-pkg-"), "tickframe.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
