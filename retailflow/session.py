"""Spark session settings and the shared work folder used by the jobs."""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution (runtime
# partition coalescing, skew-join splitting and size-checked broadcasts) and
# Arrow transfer for the few pandas-based operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "retailflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB; adaptive execution coalesces
    the small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stage tables, stream checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh temporary folder (tests and
    laptops); on a cluster the setting is required, because executors on
    other machines cannot see a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="retailflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextlib.contextmanager
def small_batches(spark: SparkSession, most: str = "4m") -> Iterator[None]:
    """What is run inside passes rows to Python in batches of few bytes.

    An executor holds several copies of each batch that its tasks work on, in the JVM
    and in Python.  Spark's own limits allow for 10,000 texts or 64 MB in each.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, most)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``retailflow`` importable in Python workers (once per application).

    Operators that run pandas code on executors call this; it zips the
    installed package and adds it with ``addPyFile``, as ``--py-files`` would.
    On a cluster the archive is first copied into the shared work folder.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIP_LOCK:
        if app in _SHIPPED:
            return
        _add_package(spark)
        _SHIPPED.add(app)


def _add_package(spark: SparkSession) -> None:
    import os
    import zipfile

    sc = spark.sparkContext
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="retailflow-pyfiles-"), "retailflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    if not sc.master.startswith("local"):
        shared = f"{work_dir(spark)}/pyfiles/{uuid.uuid4().hex}/retailflow.zip"
        jvm = sc._jvm
        target = jvm.org.apache.hadoop.fs.Path(shared)
        fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), target)
        archive = shared
    try:
        sc.addPyFile(archive)
    except Exception as exc:
        # A second copy under the same name (the module was imported again
        # in this application) is already on the workers' path.
        if "already registered" not in str(exc):
            raise
