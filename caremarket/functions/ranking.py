"""Row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremarket.session import checkpoint_dir


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds 1, 2, ... within each group in the given order; NULL is a group like any other.

    A window would bring a whole group to one task. Here rows are dealt by
    ranges of group and order, each task numbers its own, and a small table of
    rows for each group and task gives the number to start from. The sorted rows
    are checkpointed, so that a lost executor can't deal them another way.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in groups]
    placed = (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
              .withColumns({"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}).checkpoint())
    parts = placed.groupBy(*groups, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy(*groups).orderBy("_task")) - F.col("_rows")
    starts = parts.select(*(F.col(c).alias(f"_{c}") for c in groups), F.col("_task").alias("_in"),
                          (earlier - F.col("_first") + 1).alias("_shift"))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in groups), F.col("_task") == F.col("_in"))
    return placed.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).cast("int").alias(name))
