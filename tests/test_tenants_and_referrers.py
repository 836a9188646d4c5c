"""Tenants built alone, ranks numbered across tasks, and a warehouse build that goes on after a stop."""

import os
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caremarket.functions.ranking import number_rows
from caremarket.operators.providers import untapped_domains
from caremarket.plans import warehouse
from caremarket.plans.tenants import build_tenant_markets, read_tenants
from caremarket.sources.tables import RAW_SCHEMAS
from helpers import copy_store, raw


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_one_tenant_is_built_again_alone(spark, data_root, scratch):
    name = "tenant_conditions.parquet"
    base, out = copy_store(os.path.join(data_root, "sf0.001"), os.path.join(scratch, "raw"), without=name), os.path.join(scratch, "out")

    def ask(*rows):
        # Made-up submissions: (id, tenant, condition, tier, range, codes, day).
        table = [(i, t, f"tenant {t}", c, tier, None, None, *span, codes, None, None, None, datetime(2024, 1, day))
                 for i, t, c, tier, span, codes, day in rows]
        spark.createDataFrame(table, RAW_SCHEMAS["tenant_conditions"]).write.mode("overwrite").parquet(os.path.join(base, name))
    visits = ("99213", "99214")
    ask((1, 1, " Visits ", None, visits, [" 99213 ", "99213"], 2), (2, 1, "VISITS", 1, (None, None), ["94010"], 3),
        (3, 2, "visits", 1, (None, None), ["99213", "99214"], 1), (4, 2, "Nothing", 3, ("99999", "00000"), None, 1))
    first = {(r.tenant_id, r.condition_name): r for r in build_tenant_markets(spark, base, out).collect()}
    own, other, none = first[1, "Visits"], first[2, "visits"], first[2, "Nothing"]
    assert set(first) == {(1, "Visits"), (2, "visits"), (2, "Nothing")}
    assert (own.tier, own.sources, own.score) == (2, 1, 120.0) and own[4:8] == other[4:8] and own.benes > 0
    assert (none.sources, none.benes, none.score) == (0, None, None)

    stored = files(out)
    ask((1, 1, "Visits", 1, (None, None), ["94010"], 2), (3, 2, "visits", 1, (None, None), ["99213"], 1))
    second = {(r.tenant_id, r.condition_name): r for r in build_tenant_markets(spark, base, out, only=[1]).collect()}
    assert second[2, "visits"] == other and second[2, "Nothing"] == none and second[1, "Visits"].benes != own.benes
    now = files(out)
    assert {f: now.get(f) for f in stored} == stored
    assert not any("tenant_id=2" in f for f in set(now) - set(stored))
    assert {r.tenant_id for r in build_tenant_markets(spark, base, out, only=[2]).collect()} == {1, 2}
    assert read_tenants(spark, out, "tenant_fact").where("tenant_id = 2 and code = '99214'").isEmpty()


@pytest.mark.parametrize("partitions", [1, 5])
def test_numbers_across_tasks_equal_a_window(spark, partitions):
    made = spark.range(5000).select("id", F.when(F.col("id") % 5 < 3, "large").when(F.col("id") % 5 == 3, "small").alias("group"),
                                    (F.col("id") * 7919 % 40).alias("amount")).repartition(partitions)
    order = [F.col("amount").desc(), F.col("id")]
    want = made.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order)))
    assert number_rows(made, ["group"], order).exceptAll(want).isEmpty() and number_rows(made, ["group"], order).count() == 5000


def test_a_large_group_is_numbered_by_several_tasks(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else so few rows go to one task anyway
    try:
        placed = spark.range(4000).select("id", F.lit("all").alias("group")).repartitionByRange("group", "id")
        assert placed.groupBy(F.spark_partition_id()).count().count() > 1
        assert [r.rank for r in number_rows(placed, ["group"], [F.col("id")]).orderBy("id").collect()] == list(range(1, 4001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_untapped_states_lack_providers(spark):
    claims = [("Cardiovascular", "CA", 100, 10.0), ("Cardiovascular", "NY", 300, 20.0), ("Cardiovascular", "TX", 1, 5.5),
              ("Cardiovascular", None, 900, 1.0), ("Primary Care", "CA", None, None)]
    fact = spark.createDataFrame(claims, "domain string, state string, benes long, allowed double")

    def provider(npi, kind, state):
        return npi, "name", "", "", "", state, "", "", "", kind, ""
    people = raw(spark, "providers", [provider("1", "Cardiology", "ca"), provider("1", "Cardiology", "ca"), provider("2", " CARDIOLOGY", "36"),
                                      provider("3", "cardio", ""), provider("4", "", "TX")])
    # 1,301 patients over three cardiologists: 433.7 each; only Texas has none of them
    got = {r.domain: r for r in untapped_domains(fact, people).collect()}
    assert tuple(got["Cardiovascular"]) == ("Cardiovascular", 1301, 36.5, 3, 1, 5.5, 15.1, 1)
    assert tuple(got["Primary Care"]) == ("Primary Care", None, None, 0, 1, None, None, 2)


def test_a_stopped_build_repeats_only_unfinished_stages(spark, data_root, scratch, monkeypatch):
    base, out, ran = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "out"), []

    def noted(name, stage):
        def run(build):
            ran.append(name)
            if stops == name:
                raise RuntimeError("stopped for the test")
            return stage(build)
        return run
    monkeypatch.setattr(warehouse, "STAGES", {n: noted(n, s) for n, s in warehouse.STAGES.items()})
    stops = "provenance"
    with pytest.raises(RuntimeError):
        warehouse.prepare_warehouse(spark, base, out)
    stops = ""
    first = sorted(map(tuple, warehouse.prepare_warehouse(spark, base, out).collect()))
    assert ran == ["registry", "dimensions", "fact", "provenance", "provenance", "marts"]
    assert len(first) == 21 and all(r[3] > 0 for r in first)
    assert {(r[1], r[2], r[4]) for r in first} == {("table", "Dimensional Table", 5), ("table", "Core Fact", 1),
                                                  ("table", "Derived Table", 1), ("table", "Materialized Table", 7), ("view", "Analytical View", 7)}
    assert sorted(map(tuple, warehouse.prepare_warehouse(spark, base, out).collect())) == first
    assert ran[6:] == list(warehouse.STAGES)
