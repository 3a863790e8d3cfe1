"""Session construction and the shared working folder.

Jobs that persist something (result tables, streaming progress, trained
models, lineage cuts) put it under one shared folder.  On a cluster that is
the folder named by ``spark.checkpoint.dir``, which every executor can
reach.  Only a local-mode session without that setting gets a fresh folder
of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

from taxilens import __version__

_WORK_DIR_KEY = "taxilens.work.dir"


def build_session(
    master: str | None = None,
    app_name: str = "taxilens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the trip jobs.

    Adaptive execution stays on so that Spark coalesces small shuffle
    partitions and splits skewed ones at run time; the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's persisted state.

    Reads ``spark.checkpoint.dir`` from the session.  A local-mode session
    without it gets a new temporary folder, registered as its checkpoint
    folder; a cluster session without it is an error, because a folder on
    one machine is not visible to the executors.
    """
    known = spark.conf.get(_WORK_DIR_KEY, None)
    if known:
        return known
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can reach (for example on HDFS or S3)"
            )
        base = tempfile.mkdtemp(prefix="taxilens-")
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    spark.conf.set(_WORK_DIR_KEY, base)
    return base


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for example ``results/<job>``."""
    return "/".join((work_dir(spark), "taxilens", *parts))


def keyed_name(name: str, *keys: str) -> str:
    """``name`` suffixed with a short digest of ``keys`` and the library version.

    Streaming progress and job output are kept per job, per input and per
    library version, so that rerunning a job on the same input resumes it,
    while another input, or a version that may keep different state, starts
    afresh.
    """
    digest = hashlib.sha1("\0".join((__version__, *keys)).encode()).hexdigest()[:12]
    return f"{name}-{digest}"
