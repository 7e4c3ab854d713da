"""Spark session helpers.

Library code never creates machine-local scratch folders: anything that must
outlive a stage (checkpoints, streaming state, written intermediate tables)
goes under the folder named by ``spark.checkpoint.dir``.  Only
:func:`local_session`, used by tests and command-line runs on one machine,
chooses such a folder itself, and only when the setting is unset.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "cleanforest") -> SparkSession:
    """A single-machine session with the settings the library expects."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CLEANFOREST_DRIVER_MEMORY", "16g"))
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _conf(spark, CHECKPOINT_KEY):
        folder = tempfile.mkdtemp(prefix="cleanforest-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables."""
    folder = _conf(spark, CHECKPOINT_KEY)
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str = "stage"):
    """``df`` written to the shared folder as Parquet and read again.

    For rows that are used several times: the copy outlives lost executors, and
    unlike a cached table it never answers another query in place of the files
    that it was made from.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED_KEY = "cleanforest.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Vectorised operators run library functions inside Python workers.  The
    package is zipped in memory, written into the shared folder (through the
    Hadoop file system API, so any cluster file system works) and added with
    ``addPyFile``.  Workers that can already import it are unaffected.
    """
    if spark.conf.get(_SHIPPED_KEY, "") == "true":
        return
    import io
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("cleanforest", os.path.relpath(full, root)))
    target = f"{scratch_path(spark, 'pyfiles')}/cleanforest.zip"
    write_bytes(spark, target, buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, "true")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).create(p, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder on any Hadoop-supported file system ([] if absent)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def table_version(spark: SparkSession, path: str) -> str:
    """A digest of a table's file names, sizes and times: it changes with the data."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p))
    return hashlib.sha1(repr(files).encode()).hexdigest()[:12]


def spread_for_compute(df):
    """Round-robin ``df`` over at least the cluster's default parallelism
    before a CPU-heavy Python stage, when it arrives in fewer partitions
    (small inputs coalesced by adaptive execution)."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
