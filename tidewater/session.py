"""Session settings the library relies on, and where it may write.

Nothing here creates a session for library callers; jobs receive the
session they run in.  :func:`prepare` applies the few SQL settings the
operators depend on, and :func:`work_dir` names the shared folder used for
checkpoints and landed tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# SQL settings the operators assume.  Duplicate JSON keys keep their last
# value (as message producers intend when they re-send a field), and adaptive
# execution re-plans joins and splits skewed partitions at run time.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, which
    run the Pandas functions of the HTTP and stateful streaming jobs.

    The package's modules are zipped once per application and added with
    ``addPyFile``; on a cluster, passing the same zip with ``--py-files``
    does the same.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tidewater-pkg-"), "tidewater.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings in :data:`REQUIRED_CONF` to ``spark`` and ship the
    package to its Python workers."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3,
    a shared mount), and callers configure it.  Only a local-mode session
    with no setting gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; use a
        # private folder for this session, as a test would.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running "
            "jobs that checkpoint or land tables"
        )
    return root.rstrip("/")


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and return a frame that
    reads it back, so later plans that use it more than once do not
    recompute it (for example, parse a message topic again)."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"
