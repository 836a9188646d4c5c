"""Dataset provenance: one entry per (title, link, version year), first ingestion wins.

The stored log is append-only: a run writes only the entries the log lacks, as
a new batch folder, so rerunning with the same input appends nothing and no
earlier batch is ever rewritten.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["title", "link", "version_year"]
COLUMNS = ["id", "title", "link", "object_type", "version_year", "ingested_at", "listing"]


def record_provenance(log: DataFrame) -> DataFrame:
    """First entry per exact (title, link, version_year); NULL year equals NULL year.

    The earliest ``ingested_at`` wins, ties to the lowest id.  ``listing`` is the
    description followed by the year in parentheses when there is one.
    """
    best = log.groupBy(*KEY).agg(F.min(F.struct(
        "ingested_at", "id", "object_type", "description")).alias("b"))
    listing = F.when(F.col("version_year").isNull(), F.col("b.description")).otherwise(
        F.concat(F.col("b.description"), F.lit(" ("), F.col("version_year").cast("string"), F.lit(")")))
    return (best.select(F.col("b.id").alias("id"), "title", "link",
                        F.col("b.object_type").alias("object_type"), "version_year",
                        F.col("b.ingested_at").alias("ingested_at"), listing.alias("listing"))
            .orderBy(F.col("version_year").desc_nulls_last(), "title", "link"))


def _same_key(a: DataFrame, b: DataFrame):
    return (a["title"] == b["title"]) & (a["link"] == b["link"]) & a["version_year"].eqNullSafe(b["version_year"])


def read_stored_log(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The stored entries, one per key: two appends at once may both have stored a new one."""
    from caremarket.session import list_dirs
    if not any(n.startswith("batch=") for n in list_dirs(spark, folder)):
        return spark.createDataFrame([], schema)
    rest = [c for c in COLUMNS if c not in KEY]
    stored = spark.read.schema(schema).parquet(folder)
    return (stored.groupBy(*KEY).agg(F.min(F.struct("ingested_at", *(c for c in rest if c != "ingested_at"))).alias("e"))
            .select(*(F.col(f"e.{c}").alias(c) if c in rest else c for c in COLUMNS)))


def append_provenance(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Append the log's new entries to the stored log in ``folder``; return the whole log.

    Only keys absent from the stored log are written, as one new
    ``batch=<id>`` folder; a rerun finds nothing new and writes nothing.
    """
    entries = record_provenance(log)
    stored = read_stored_log(spark, folder, entries.schema)
    new = entries.join(stored, _same_key(entries, stored), "left_anti")
    if not new.isEmpty():
        batch = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        new.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/batch={batch}")
    return read_stored_log(spark, folder, entries.schema).orderBy(
        F.col("version_year").desc_nulls_last(), "title", "link")
