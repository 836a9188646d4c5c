"""Reports on small made-up rows, with the expected figures worked out by hand."""

import json
import os

from pyspark.sql import functions as F

from caremarket.operators import copd, specialty
from caremarket.plans import queries
from caremarket.plans.context import Warehouse
from caremarket.sources.staging import stage_dme_referrals
from helpers import copy_store, dme_row, raw

MON = ("specialty string, domain string, monitoring_services double, total_services double, "
       "monitoring_pct double")


def test_tied_clusters_score_alike_after_a_repartition(spark, data_root):
    w = Warehouse.of(spark, os.path.join(data_root, "sf0.001"))

    def scores(fact):
        found = specialty.cluster_score(spark, fact, w.signals, w.clusters, w.dynamics)
        return sorted(map(tuple, found.select("disease_state", "specialty", "volume_score", "score").collect()))
    assert scores(w.spec_fact) == scores(w.spec_fact.repartition(7, F.rand(1)))


def test_lung_tests_have_a_role_that_callers_may_replace(spark):
    code = "94010"
    rows = spark.createDataFrame([(code, 30, 10, "O"), (code, 10, 16, "F"), ("94799", 1, 1, "O")],
                                 "code string, services long, benes long, place string")
    services = rows.selectExpr("code", "'lung test' AS description", "cast(services AS decimal(14,1)) AS services", "benes",
                               "place", "1L AS providers", *(f"cast(2 AS decimal(18,9)) AS avg_{c}"
                                                             for c in ("submitted", "allowed", "payment", "standardized")))
    got = {r.code: r for r in copd.clinical_density(services, codes=None).collect()}
    assert tuple(got[code]) == (code, 40, 16, 2.5, "First-line screening") and got["94799"].role == "Other PFT"
    assert copd.clinical_density(services, {code: "Mine"}).first().role == "Mine"


def test_rental_years_stand_alone_and_channels_have_labels(spark):
    claims = [dme_row(code="E1392", allowed="100", submitted="150", specialty="Pulmonary Disease", state="CA", ruca="Urban"),
              dme_row(code="E1392", allowed="100", submitted="150", specialty="pulmonary disease", state="NY", ruca="Rural"),
              dme_row(code="E1392", allowed="100", submitted="150", specialty="Sleep Medicine", state="NY", ruca="Urban")]
    dme = stage_dme_referrals(raw(spark, "dme_referrals", claims))
    assert [tuple(r) for r in copd.rental_amortization(dme).collect()] == [
        ("Month 01-12 (Year 1)", 12, 1200, 1800, 600), ("Month 13-24 (Year 2)", 12, 1200, 1800, 600),
        ("Month 25-36 (Year 3)", 12, 1200, 1800, 600), ("Full 36-Month Cap", 36, 3600, 5400, 1800)]
    labels = {r.specialty: r.label for r in copd.referral_channels(dme).collect()}
    assert labels == {"Pulmonary Disease": "PRIMARY B2B", "pulmonary disease": "SECONDARY", "Sleep Medicine": "STRATEGIC BRIDGE"}
    rural = {r.state: (r.rural_months, r.rural_pct) for r in copd.dme_state_market(dme).collect()}
    assert rural == {"CA": (0.0, 0.0), "NY": (12.0, 50.0)}


def test_cohort_amounts_add_up(spark):
    rates = [("94060", "O", 50), ("99213", "O", 100), ("99214", "O", 130), ("99214", "F", 999)]
    services = spark.createDataFrame(rates, "code string, place string, avg_allowed int")
    oxygen = spark.createDataFrame([("E1392", 20)], "code string, avg_allowed int")
    got = copd.cohort_projection(services, oxygen, n=10, on_dme=0.5, test_price=99.0).first()
    # visits: 2.2 x 100 + 130 = 350 a patient and year; oxygen: 5 patients x 20 x 36 months
    assert (got.screening, got.lung_tests, got.yearly_visits, got.oxygen_36) == (990, 500, 3500, 3600)
    assert got.month_36 == 990 + 500 + 1300 + 3 * 3500 + 3600


def test_merging_twice_adds_nothing(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for report in (queries.register_conditions, queries.record_provenance):
        first = sorted(map(tuple, report(spark, base).collect()), key=str)
        assert first and sorted(map(tuple, report(spark, base).collect()), key=str) == first


def test_code_filters_reach_sorted_staged_files_and_new_input_is_seen(spark, data_root, scratch):
    claims = "dme_referrals.parquet"
    base = copy_store(os.path.join(data_root, "sf0.001"), os.path.join(scratch, "raw"), without=claims)
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", claims))
    rows.write.parquet(os.path.join(base, claims))
    before = queries.dme_kpis(spark, base)
    plan = before._jdf.queryExecution().executedPlan().toString()
    assert "In(code, [" in plan.split("PushedFilters", 1)[1]
    old = before.collect()
    ranges = []
    for file in Warehouse.of(spark, base).dme.inputFiles():
        codes = [r.code for r in spark.read.parquet(file).select("code").collect()]
        assert codes == sorted(codes)
        ranges.append((codes[0], codes[-1]))
    assert all(last <= first for (_, last), (first, _) in zip(sorted(ranges), sorted(ranges)[1:]))
    rows.write.mode("append").parquet(os.path.join(base, claims))
    assert queries.dme_kpis(spark, base).collect() != old
