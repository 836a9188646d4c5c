"""Versioned table store for job outputs.

Each run writes every table into a new ``<root>/<name>/run=<id>`` folder and
never deletes or rewrites an earlier one.  Readers take the newest run that
committed (Spark writes ``_SUCCESS`` last), so a run that stopped half-way is
ignored and simply rerunning the job yields the same table.  Writing a table
and reading it back also cuts the lineage of what follows.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from caremarket.session import list_dirs, path_exists


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def table_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish(df: DataFrame, root: str, name: str, run_id: str,
            partition_by: list[str] | None = None, sort_by: list[str] | None = None, by_range: bool = False) -> str:
    """Write one version of a table; returns its folder.

    Rows are sorted by the partition columns first: a partitioned write needs
    that order, and would sort again and lose ``sort_by`` without it. With
    ``by_range`` each file holds its own range of that order, so that a filter
    on the first column opens few files. Give large tables a last sort column
    that tells the rows of a frequent key apart, or they all go to one task.
    """
    path = f"{table_root(root, name)}/run={run_id}"
    order = [*(partition_by or []), *(sort_by or [])]
    out = df.repartitionByRange(*order) if by_range else df
    out = out.sortWithinPartitions(*order) if sort_by else out
    w = out.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def finished_runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders of all committed versions of a table, oldest first."""
    base = table_root(root, name)
    return [d for d in list_dirs(spark, base) if d.startswith("run=") and path_exists(spark, f"{base}/{d}/_SUCCESS")]


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    base = table_root(root, name)
    runs = [d for d in list_dirs(spark, base) if d.startswith("run=")]
    for d in reversed(runs):
        if path_exists(spark, f"{base}/{d}/_SUCCESS"):
            return f"{base}/{d}"
    return None


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = latest_path(spark, root, name)
    return None if path is None else spark.read.parquet(path)


def read_run(spark: SparkSession, root: str, name: str, run_id: str) -> DataFrame:
    """The version of a table that one run wrote, whatever other runs do meanwhile."""
    return spark.read.parquet(f"{table_root(root, name)}/run={run_id}")
