"""CSV folders whose broken records are set aside instead of being cut or filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremarket.plans.store import new_run_id, publish, read_run

TABLE = "csv_records"


def load_csv_records(spark: SparkSession, folder: str, out: str, run_id: str | None = None) -> str:
    """Store every record of the CSV files in ``folder`` as text, apart by whether it loads; returns the run.

    All files share one header. A record loads when it has as many fields as the
    header; one with fewer is ``short`` and one with more ``long``. Commas, quotes
    and line breaks inside quotes belong to the value. A file may also be a
    folder of parts, each with the header; each part is read by one task, since
    only the start of a file says which line breaks are quoted.
    """
    run_id = run_id or new_run_id()
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("lineSep", "\n")
              .option("recursiveFileLookup", True))
    names = reader.csv(folder).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, "_record"]])
    rows = reader.schema(schema).option("columnNameOfCorruptRecord", "_record").csv(folder)
    fields = F.length(F.regexp_replace(F.regexp_replace("_record", '"[^"]*"', ""), "[^,]", "")) + 1
    status = F.when(F.col("_record").isNull(), "loaded").when(fields < len(names), "short").otherwise("long")
    file = F.regexp_extract("_metadata.file_path", r"([^/]+\.csv)(/|$)", 1)
    publish(rows.select("*", file.alias("_file"), status.alias("_status")), out, TABLE, run_id, partition_by=["_status"])
    return run_id


def loaded_records(spark: SparkSession, out: str, run_id: str) -> DataFrame:
    """The records that loaded, as text, with ``source_file``."""
    rows = read_run(spark, out, TABLE, run_id).where("_status = 'loaded'")
    return rows.withColumnRenamed("_file", "source_file").drop("_status", "_record")


def rejected_records(spark: SparkSession, out: str, run_id: str) -> DataFrame:
    """The records set aside: file, reason (short or long) and their full text."""
    return read_run(spark, out, TABLE, run_id).where("_status != 'loaded'").select(
        F.col("_file").alias("source_file"), F.col("_status").alias("reason"), F.col("_record").alias("record"))


def count_records(spark: SparkSession, out: str, run_id: str) -> DataFrame:
    """One row per file: its records, and how many loaded or were short or long."""
    return read_run(spark, out, TABLE, run_id).groupBy(F.col("_file").alias("file_name")).agg(
        F.count("*").alias("records"), *(F.count_if(F.col("_status") == s).alias(s) for s in ("loaded", "short", "long")))
