"""A stored geography fact that follows its raw files by their changes alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremarket.operators.releases import added_up, additive_totals, signed
from caremarket.plans.store import new_run_id, publish, read_latest, read_run
from caremarket.session import file_stamps
from caremarket.sources.staging import stage_geo_services
from caremarket.sources.tables import RAW_SCHEMAS

#: The files that the stored totals stand for, with the runs that hold each file's share and the totals.
FILES = "geo_files"
FILE_SCHEMA = "file string, stamp string, run string, totals_run string"


def refresh_geo_totals(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Bring the stored totals to the geography files under ``path``; returns those before and after.

    Only files that are new or changed are read. Their sums are stored by file,
    so that a file that goes away later can be taken off without it; the totals
    then take the signed difference. Nothing is written when no file differs. The
    list of files is written last and names the totals that it belongs to, so a
    run that breaks off leaves the old state whole.
    """
    run_id, now = new_run_id(), file_stamps(spark, path)
    stored = read_latest(spark, out, FILES)
    known = {} if stored is None else {r.file: r for r in stored.collect()}
    new = {f: path for f, (path, stamp) in now.items() if f not in known or known[f].stamp != stamp}
    gone = [r for f, r in known.items() if f in new or f not in now]
    if known:
        before = read_run(spark, out, "geo_totals", next(iter(known.values())).totals_run)
    else:
        before = additive_totals(stage_geo_services(spark.createDataFrame([], RAW_SCHEMAS["geo_services"])))
    if not new and not gone:
        return before, before
    changes = []
    if new:
        raw = spark.read.schema(RAW_SCHEMAS["geo_services"]).parquet(*new.values())
        rows = stage_geo_services(raw, drop_blank=False).withColumn("file", F.col("_metadata.file_path"))
        publish(additive_totals(rows, "file"), out, "geo_file_totals", run_id, sort_by=["file", "code"])
        changes.append(signed(read_run(spark, out, "geo_file_totals", run_id), 1))
    for run in {r.run for r in gone}:
        share = read_run(spark, out, "geo_file_totals", run)
        changes.append(signed(share.where(F.col("file").isin([r.file for r in gone if r.run == run])), -1))
    after = added_up(reduce(DataFrame.unionByName, changes, signed(before, 1))).where("rows > 0")
    publish(after, out, "geo_totals", run_id, sort_by=["code"])
    kept = [(f, stamp, run_id if f in new else known[f].run, run_id) for f, (_, stamp) in now.items()]
    publish(spark.createDataFrame(kept, FILE_SCHEMA), out, FILES, run_id)
    return before, read_run(spark, out, "geo_totals", run_id)
