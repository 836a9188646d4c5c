"""The condition fact and its marts: grain, fan-out, laws and plans."""

import os

from pyspark.sql import functions as F

from caremarket.operators import marts
from caremarket.operators.facts import unified_fact
from caremarket.plans.context import Warehouse
from caremarket.sources import staging
from caremarket.sources.registry import register_conditions
from helpers import dme_row, geo_row, raw, requests

IP_COLS = ["Rndrng_Prvdr_CCN", "Rndrng_Prvdr_Org_Name", "Rndrng_Prvdr_St", "Rndrng_Prvdr_City",
           "Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_State_FIPS", "DRG_Cd", "DRG_Desc",
           "Tot_Dschrgs", "Avg_Submtd_Cvrd_Chrg", "Avg_Tot_Pymt_Amt", "Avg_Mdcr_Pymt_Amt"]


def _fact(spark, geo_rows, dme_rows=(), ip_rows=()):
    geo = staging.stage_geo_services(raw(spark, "geo_services", list(geo_rows)))
    dme = staging.stage_dme_referrals(raw(spark, "dme_referrals", list(dme_rows)))
    hosp = staging.stage_hospital_claims(raw(spark, "inpatient_drg", list(ip_rows)),
                                         raw(spark, "outpatient_apc", []))
    return unified_fact(geo, dme, hosp, register_conditions(requests(spark)))


def test_only_state_rows_enter_the_fact(spark):
    f = _fact(spark, [geo_row(level="National", code="94010", services="100", allowed="1"),
                      geo_row(geo="06", code="94010", services="10", allowed="1"),
                      geo_row(geo="California", code="94010", services="5", allowed="1")])
    rows = f.collect()
    assert len(rows) == 1
    assert rows[0]["state"] == "CA" and rows[0]["services"] == 15.0 and rows[0]["allowed"] == 15.0


def test_inpatient_drg_maps_to_its_condition(spark):
    ip = [("100001", "H", "1 Main St", "X", "", "06", "190", "copd", "7", "1", "10", "8")]
    f = _fact(spark, [], ip_rows=ip)
    rows = f.collect()
    assert [(r["source"], r["condition_name"], r["state"], r["benes"], r["allowed"]) for r in rows] == \
        [("CMS_HOSPITAL_INPT", "COPD", "CA", 7, 70.0)]


def test_dme_branch_and_code_shared_by_conditions(spark):
    f = _fact(spark, [geo_row(code="99214", services="2", allowed="10")],
              dme_rows=[dme_row(code="E1392", months="3", allowed="5")])
    got = sorted((r["source"], r["condition_name"], r["allowed"]) for r in f.collect())
    assert got == [("CMS_DME", "COPD", 15.0), ("CMS_GEO", "Hypertension", 20.0),
                   ("CMS_GEO", "Type 2 Diabetes", 20.0)]


def test_localities_and_modifiers_do_not_multiply_sums(spark):
    fact = _fact(spark, [geo_row(geo="06", code="94010", services="10", allowed="2")])
    gpci = raw(spark, "gpci_localities",
               [("05102", "California", str(i), f"L{i}", "", "1.0", "", "") for i in range(3)])
    hcpcs = raw(spark, "hcpcs_codes", [("94010", m, "spirometry", "A") for m in ("", "26", "TC")])
    from caremarket.operators import dimensions as dims
    st = marts.condition_states(fact, dims.geography_dim(gpci)).collect()
    pr = marts.condition_procedures(fact, dims.procedure_lookup(hcpcs)).collect()
    assert sum(r["allowed"] for r in st) == sum(r["allowed"] for r in pr) == 20.0 * 1


def test_registry_merge_is_idempotent(spark):
    req = requests(spark)
    once = register_conditions(req)
    twice = register_conditions(req, once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_registry_first_request_wins_and_defaults_fill(spark):
    from helpers import SEED_REQUESTS
    extra = [("  copd ", 3, "Respiratory", "X", None, "1", "2", None, None, 0, 0, 0.5, 1,
              "2024-06-01 00:00:00"),
             ("Asthma", None, "Respiratory & Sleep", "Pulmonology", "not json", "94010", "94060",
              None, None, None, None, None, None, "2024-05-01 00:00:00")]
    reg = {r["condition_name"]: r for r in register_conditions(requests(spark, SEED_REQUESTS + extra)).collect()}
    assert reg["COPD"]["tier"] == 1 and reg["COPD"]["condition_id"] == 2
    a = reg["Asthma"]
    assert (a["tier"], a["em_share_pct"], a["dme_cap_months"], a["has_dme_source"], a["icd_prefixes"]) == \
        (2, 0.05, 0, False, [])
    assert a["condition_id"] == 8


def test_marts_on_store(spark, data_root):
    w = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    fact = w.fact
    summary = marts.condition_summary(fact)
    sources = marts.condition_sources(fact)
    s = {r["condition_name"]: r["allowed"] for r in summary.collect()}
    agg = sources.groupBy("condition_name").agg(F.sum("allowed").alias("a")).collect()
    assert s and all(abs(s[r["condition_name"]] - r["a"]) < 1e-6 * max(1, abs(r["a"])) for r in agg)
    again = marts.opportunity_score(fact.repartition(7, "code")).orderBy("condition_name").collect()
    first = marts.opportunity_score(fact).orderBy("condition_name").collect()
    assert again == first


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_or_nested_loop(spark, data_root):
    w = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(marts.opportunity_score(w.fact))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns(spark, data_root):
    from caremarket.operators import copd
    from caremarket.sources import staging
    from helpers import scan_columns
    w = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    (read,) = scan_columns(copd.dme_kpis(w.dme))
    assert "Rfrg_Prvdr_Crdntls" not in read and len(read) <= 8
    # The staging report's blank-row test needs every column of the table.
    (every,) = scan_columns(staging.stage_dme_referrals(w.raw["dme_referrals"]).select("code"))
    assert len(every) == 27
