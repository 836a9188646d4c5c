"""A stored fact that follows its files, and column profiles that merge."""

import os
import statistics

from pyspark.sql import functions as F

from caremarket.operators.profiles import merge_sketches, profile_sketches, read_sketches
from caremarket.operators.releases import additive_totals, release_changes
from caremarket.plans.releases import refresh_geo_totals
from caremarket.plans.store import finished_runs, read_run
from caremarket.sources.registry import register_conditions
from caremarket.sources.staging import stage_geo_services
from helpers import geo_row, raw, requests


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_changed_files_are_read_and_the_totals_equal_a_rebuild(spark, scratch):
    folder, out = os.path.join(scratch, "a b", "geo"), os.path.join(scratch, "store")

    def write(name, *claims):
        raw(spark, "geo_services", list(claims)).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={name}"))

    def check(read):
        before, after = refresh_geo_totals(spark, folder, out)
        whole = stage_geo_services(spark.read.parquet(folder))
        assert rows(after.select("state", "code", "rows", "benes", "services", "allowed", "n_allowed")) == rows(
            additive_totals(whole).select("state", "code", "rows", "benes", "services", "allowed", "n_allowed"))
        assert len(finished_runs(spark, out, "geo_file_totals")) == read
        return before, after
    gone = geo_row(code="94010", geo="36", benes="7", allowed="3.5")
    write("one", geo_row(benes="10", allowed="1.25"), geo_row(benes="", services="2", allowed="2"), gone)
    write("two", geo_row(benes="1", allowed="9"), geo_row(level="National"))
    check(1)
    check(1)
    write("two", geo_row(benes="5", allowed="8"), geo_row(code="94060", allowed=""))
    before, after = check(2)
    read = read_run(spark, out, "geo_file_totals", finished_runs(spark, out, "geo_file_totals")[-1][4:])
    assert read.select("file").distinct().count() == 1
    registry = register_conditions(requests(spark))
    changes = {(r.state, r.code, r.change, r.prior_benes, r.benes) for r in release_changes(before, after, registry)
               .where("condition_name = 'COPD'").collect()}
    assert changes == {("CA", "94010", "changed", 11, 15), ("CA", "94060", "added", None, 10)}
    back = release_changes(after, before, registry)
    assert {(r.change, r.benes, r.prior_benes) for r in back.where("condition_name = 'COPD'").collect()} == {("changed", 11, 15), ("removed", None, 10)}


def test_merged_profiles_stay_within_their_bounds(spark):
    texts = spark.range(30_000).select(
        F.when(F.col("id") % 10 == 0, None).otherwise((F.col("id") % 7000).cast("string")).alias("count"),
        F.concat(F.lit(" "), (F.col("id") * F.col("id") % 9973 / 4).cast("string"), F.lit(" ")).alias("amount"), F.lit("").alias("blank"))
    halves = [texts.where(F.col("count") < 3000), texts.where(~(F.col("count") < 3000) | F.col("count").isNull())]
    merged = {r.column_name: r for r in read_sketches(merge_sketches(*map(profile_sketches, halves))).collect()}
    exact = {"count": 6300, "amount": texts.select("amount").distinct().count(), "blank": 1}
    for name, found in merged.items():
        values = [r[0] for r in texts.select(name).collect()]
        assert (found.rows, found.nulls) == (30_000, sum(v is None for v in values))
        assert abs(found.distinct_values - exact[name]) <= 0.05 * exact[name]
        if name == "blank":
            assert found.median is None
            continue
        numbers = sorted(float(v) for v in values if v is not None)
        assert sum(n < found.median for n in numbers) <= 0.51 * len(numbers)
        assert sum(n > found.median for n in numbers) <= 0.51 * len(numbers)
        assert abs(found.median - statistics.median(numbers)) < 0.05 * max(numbers)
