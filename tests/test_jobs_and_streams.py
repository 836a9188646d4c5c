"""Whole jobs, the append-only provenance log and the restartable stream."""

import os

from pyspark.sql import functions as F

from caremarket.plans import jobs
from caremarket.plans.store import read_latest
from caremarket.sources.provenance import append_provenance, record_provenance
from helpers import copy_store


def test_provenance_rerun_appends_nothing(spark, scratch):
    from datetime import datetime
    rows = [(1, "Geo Summary", "l1", "dataset", "Annual.", 2021, datetime(2024, 6, 1)),
            (2, "geo summary", "l1", "dataset", "Annual.", 2021, datetime(2024, 7, 1)),
            (3, "Geo Summary", "l1", "dataset", "Again.", 2021, datetime(2024, 8, 1)),
            (4, "Geo Summary", "l1", "dataset", "No year.", None, datetime(2024, 1, 1)),
            (5, "Geo Summary", "l1", "dataset", "No year later.", None, datetime(2024, 2, 1))]
    log = spark.createDataFrame(rows, "id bigint, title string, link string, object_type string, "
                                      "description string, version_year bigint, ingested_at timestamp")
    rec = record_provenance(log).collect()
    assert [(r["id"], r["listing"]) for r in rec] == [(1, "Annual. (2021)"), (2, "Annual. (2021)"),
                                                      (4, "No year.")]
    folder = os.path.join(scratch, "provenance")
    first = append_provenance(spark, log, folder).count()
    second = append_provenance(spark, log, folder).count()
    assert first == second == 3


def test_build_and_refresh_are_repeatable(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "store")
    jobs.build_unified_fact(spark, base, out)
    first = read_latest(spark, out, "fact_condition_utilization")
    a = sorted(map(tuple, first.collect()))
    jobs.build_unified_fact(spark, base, out)
    b = sorted(map(tuple, read_latest(spark, out, "fact_condition_utilization").collect()))
    assert a == b and a
    m = {r["table"]: r["rows"] for r in jobs.refresh_condition_marts(spark, base, out).collect()}
    assert m["mat_opportunity_score"] == spark.table("opportunity_score").count() > 0
    reg = read_latest(spark, out, "dim_condition_registry")
    assert reg.groupBy(F.lower("condition_name")).count().where("count > 1").count() == 0


def test_reports_from_store_equal_reports_from_raw(spark, data_root, scratch):
    from caremarket.operators import copd, marts
    from caremarket.plans.context import Warehouse
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "store")
    jobs.build_unified_fact(spark, base, out)
    stored = Warehouse.from_store(spark, base, out)
    raw = Warehouse(spark, base)
    a = marts.opportunity_score(stored.fact).orderBy("condition_name").collect()
    b = marts.opportunity_score(raw.fact).orderBy("condition_name").collect()
    assert a == b and a
    plan = copd.service_kpis(stored.geo_national)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(geo_level" in plan and "PushedFilters" in plan


def test_new_registry_row_reaches_every_mart(spark, data_root, scratch):
    """Adding a disease is adding a request row: it shows up in every condition mart."""
    import shutil
    from datetime import datetime
    from caremarket.sources.tables import RAW_SCHEMAS
    base = os.path.join(data_root, "sf0.001")
    copy = os.path.join(scratch, "raw")
    os.makedirs(copy)
    for name in os.listdir(base):
        if name != "condition_requests.parquet":
            shutil.copy(os.path.join(base, name), os.path.join(copy, name))
    # Made up for the test: a condition covering the two common office-visit codes.
    new = spark.createDataFrame(
        [("Made Up Condition", 3, "Test System", "Test Target", '["Z99"]', "99213", "99214", "[]",
          None, 0, 0, 0.05, 0, datetime(2030, 1, 1))], RAW_SCHEMAS["condition_requests"])
    requests = spark.read.parquet(os.path.join(base, "condition_requests.parquet"))
    requests.select(*new.columns).unionByName(new).coalesce(1).write.parquet(
        os.path.join(copy, "condition_requests.parquet"))

    out = os.path.join(scratch, "store")
    jobs.build_unified_fact(spark, base, out)
    jobs.refresh_condition_marts(spark, base, out)
    conditions_before = spark.table("executive_kpis").collect()[0]["conditions"]

    jobs.build_unified_fact(spark, copy, out)
    fact = read_latest(spark, out, "fact_condition_utilization")
    jobs.refresh_condition_marts(spark, copy, out)
    assert spark.table("executive_kpis").collect()[0]["conditions"] == conditions_before + 1
    for mart in ["opportunity_score", "condition_national_summary", "condition_source_breakdown",
                 "condition_hcpcs_detail", "condition_state_breakdown", "top_states_by_condition"]:
        assert spark.table(mart).where(F.col("condition_name") == "Made Up Condition").count() > 0, mart
    # Its rows are exactly the State rows of its two codes.
    mine = fact.where(F.col("condition_name") == "Made Up Condition")
    assert {r["code"] for r in mine.select("code").distinct().collect()} <= {"99213", "99214"}
    assert {r["source"] for r in mine.select("source").distinct().collect()} == {"CMS_GEO"}


def test_tenants_keep_their_views_and_changed_files_are_seen(spark, data_root, scratch):
    """Each tenant's marts stay as they were until its own refresh, which notices a new request."""
    base, name = os.path.join(data_root, "sf0.001"), "condition_requests.parquet"
    raw = copy_store(base, os.path.join(scratch, "raw"), without=name)
    requests = spark.read.parquet(os.path.join(base, name))
    requests.write.parquet(os.path.join(raw, name))

    def refresh(tenant):
        jobs.refresh_condition_marts(spark, raw, os.path.join(scratch, tenant), tenant=tenant)

    def conditions(tenant):
        return spark.table(f"{tenant}_executive_kpis").first()["conditions"]
    refresh("north")
    before = conditions("north")
    # Made up for the test: a condition covering the two common office-visit codes.
    (requests.limit(1).withColumns({"condition_name": F.lit("Made Up Condition"), "hcpcs_range_start": F.lit("99213"),
                                    "hcpcs_range_end": F.lit("99214")})
     .write.mode("append").parquet(os.path.join(raw, name)))
    refresh("south")
    assert (conditions("north"), conditions("south")) == (before, before + 1)
    refresh("north")
    assert conditions("north") == before + 1


def _same_rows(a, b):
    import math
    ra = sorted((tuple(r) for r in a.collect()), key=repr)
    rb = sorted((tuple(r) for r in b.collect()), key=repr)
    assert len(ra) == len(rb) and ra
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def test_study_jobs_write_the_reports(spark, data_root, scratch):
    """Each whole-study job stores the same tables the standalone reports return."""
    from caremarket.plans import queries as q
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "store")
    jobs.copd_market_study(spark, base, out)
    jobs.sleep_market_study(spark, base, out)
    jobs.specialty_analytics_build(spark, base, out)
    pairs = {"copd_state_market": q.state_market, "copd_dme_kpis": q.dme_kpis,
             "copd_market_stack": q.market_stack, "copd_visit_complexity": q.visit_complexity,
             "copd_composite_state_tier": q.composite_state_tier, "copd_findings": q.copd_findings,
             "sleep_device_billing": q.device_billing, "sleep_combined_market": q.combined_market,
             "sleep_referring_specialties": q.referring_specialties,
             "sleep_diagnostic_breakdown": q.diagnostic_breakdown,
             "specialty_activity_summary": q.specialty_activity,
             "specialty_market_concentration": q.market_concentration,
             "global_opportunity_matrix": q.opportunity_matrix}
    for table, report in pairs.items():
        want = report(spark, base)
        _same_rows(read_latest(spark, out, table).select(*want.columns), want)
