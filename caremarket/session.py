"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "caremarket") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, AQE on)."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULTS.items():
        b = b.config(k, v)
    b = (b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.driver.memory", "8g"))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session names none and runs in local mode (a test run) is
    a fresh folder under the system temporary directory taken and set; a
    cluster session without the setting is an error, since a machine-local
    folder is not visible to executors.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for this cluster session")
    path = tempfile.mkdtemp(prefix="caremarket-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder for job outputs under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folder_version(spark: SparkSession, path: str) -> str:
    """A text that changes with the names, sizes or times of what a folder holds."""
    fs, p = _fs(spark, path)
    found = []
    for s in fs.listStatus(p):
        size = fs.getContentSummary(s.getPath()).getLength() if s.isDirectory() else s.getLen()
        found.append(f"{s.getPath().getName()} {size} {s.getModificationTime()}")
    return "\n".join(sorted(found))


def file_stamps(spark: SparkSession, path: str) -> dict[str, tuple[str, str]]:
    """Path and stamp (size and time) of every data file of a stored table, by its name in ``_metadata.file_path``."""
    jvm, out = spark.sparkContext._jvm, {}
    for name in spark.read.parquet(path).inputFiles():
        p = jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)).toString())
        found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
        out[p.toUri().toString()] = p.toString(), f"{found.getLen()} {found.getModificationTime()}"
    return out


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
