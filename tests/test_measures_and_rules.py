"""Hand-computed cases for weighting, scoring, matching, bands and rules."""

import pytest
from pyspark.sql import functions as F

from caremarket.functions import codes
from caremarket.functions.measures import rnd
from caremarket.functions.states import to_postal
from caremarket.operators import copd, dimensions as dims, marts, specialty as sp
from caremarket.sources import staging
from caremarket.sources.registry import register_conditions
from helpers import dme_row, geo_row, raw, requests


def test_weighted_and_simple_rates(spark):
    geo = staging.stage_geo_services(raw(spark, "geo_services", [
        geo_row(level="National", code="94010", services="10", allowed="100"),
        geo_row(level="National", code="94010", services="30", allowed="20")]))
    k = copd.service_kpis(geo, ["94010"]).first()
    assert k["allowed"] == 1600.0
    assert k["weighted_rate"] == 40.0
    bench = copd.pricing_benchmark(spark, geo, picks=[("94010", "O")]).where(
        "benchmark = '94010-O'").first()
    assert bench["allowed_rate"] == 60.0


def test_rounding_half_away_from_zero(spark):
    r = spark.range(1).select(rnd(F.lit(1.005), 2).alias("a"), rnd(F.lit(-2.5), 0).alias("b"),
                              rnd(F.lit(None).cast("double"), 1).alias("c")).first()
    assert (r["a"], r["b"], r["c"]) == (1.01, -3.0, None)


def test_opportunity_score_example(spark):
    fact = spark.createDataFrame(
        [("A", 1, 100, 1000.0), ("B", 3, 200, 500.0)],
        "condition_name string, tier bigint, benes bigint, allowed double")
    got = {r["condition_name"]: r["score"] for r in marts.opportunity_score(fact).collect()}
    assert got == {"A": 120.0, "B": 80.0}


def test_score_is_null_when_maximum_is_zero(spark):
    fact = spark.createDataFrame([("A", 1, 0, 0.0)],
                                 "condition_name string, tier bigint, benes bigint, allowed double")
    assert marts.opportunity_score(fact).first()["score"] is None


def test_code_matching(spark):
    reg = register_conditions(requests(spark))
    c = spark.createDataFrame([("99214",), ("83036",), ("94200",), ("99999",)], "code string")
    pairs = codes.match_codes_to_conditions(c, reg).groupBy("code").agg(
        F.sort_array(F.collect_list("condition_name")).alias("n"))
    got = {r["code"]: r["n"] for r in pairs.collect()}
    assert got["99214"] == ["Hypertension", "Type 2 Diabetes"]
    assert got["83036"] == ["Hypertriglyceridaemia", "Type 2 Diabetes"]
    assert got["94200"] == ["COPD"]
    assert "99999" not in got


def test_string_ranges_compare_as_text(spark):
    df = spark.createDataFrame([("3074F",), ("99490",), ("A4253",), ("*",)], "code string")
    got = {r[0]: r[1] for r in df.select("code", codes.procedure_category("code")).collect()}
    assert got == {"3074F": "Surgery", "99490": "Evaluation & Management",
                   "A4253": "HCPCS Level II (DME / Drug / Other)", "*": "Unclassified"}


def test_state_keys_map_to_one_postal_code(spark):
    df = spark.createDataFrame([("06",), ("CA",), (" california ",), ("Atlantis",), ("",)], "k string")
    got = [r[0] for r in df.select(to_postal("k")).collect()]
    assert got == ["CA", "CA", "CA", "Atlantis", None]


def test_specialty_rules_keep_order(spark):
    df = spark.createDataFrame([("Neurology",), ("Urology",), ("NEUROPSYCHIATRY ",), ("Dentist",)],
                               "Rndrng_Prvdr_Type string")
    got = {r["provider_type"]: (r["canonical_specialty"], r["domain"])
           for r in dims.specialty_dim(df).collect()}
    assert got["Neurology"] == ("Neurology", "Neurological & Mental Health")
    assert got["Urology"] == ("Urology", "Renal & Urology")
    assert got["NEUROPSYCHIATRY"][0] == "Neuropsychiatry"
    assert got["Dentist"] == ("Dentist", "Other Clinical")


def test_code_specialty_and_domain_are_independent(spark):
    df = spark.createDataFrame([("99490",), ("95810",), ("G0238",)], "code string")
    got = {r[0]: (r[1], r[2]) for r in
           df.select("code", codes.code_specialty("code"), codes.code_domain("code")).collect()}
    assert got["99490"] == ("Cardiology", "Primary Care")
    assert got["95810"] == ("Sleep Medicine", "Respiratory & Sleep")
    assert got["G0238"] == ("Pulmonology", "Respiratory & Sleep")


def test_cost_tier_bands(spark):
    rows = [("m1", "Alabama", "0", "x", "", v, "", "") for v in ("1.1", "1.0", "0.99")]
    rows = [(f"m{i}", s, "0", "x", "", v, "", "") for i, (s, v) in
            enumerate([("Alabama", "1.1"), ("Alaska", "1.0"), ("Arizona", "0.99"), ("Arkansas", "")])]
    g = {r["state"]: r["cost_tier"] for r in dims.geography_dim(raw(spark, "gpci_localities", rows)).collect()}
    assert g == {"AL": "High", "AK": "Average", "AZ": "Low", "AR": "Low"}


def test_geography_is_one_row_per_state(spark):
    rows = [("05102", "California", str(i), f"L{i}", "", "1.2", "", "") for i in range(3)]
    rows.append(("05102", "CALIFORNIA ", "3", "L3", "", "1.0", "", ""))
    g = dims.geography_dim(raw(spark, "gpci_localities", rows)).collect()
    assert len(g) == 1 and g[0]["localities"] == 4 and abs(g[0]["gpci"] - 1.15) < 1e-12


def test_suppressed_beneficiaries_stay_null(spark):
    dme = staging.stage_dme_referrals(raw(spark, "dme_referrals", [
        dme_row(benes=""), dme_row(benes="12")]))
    assert copd.dme_kpis(dme).first()["benes"] == 12
    none = staging.stage_dme_referrals(raw(spark, "dme_referrals", [dme_row(benes="")]))
    k = copd.dme_kpis(none).first()
    assert k["benes"] is None


def test_lifetime_value_example(spark):
    geo = staging.stage_geo_services(raw(spark, "geo_services", [
        geo_row(level="National", code="94060", allowed="40"),
        geo_row(level="National", code="99213", allowed="90"),
        geo_row(level="National", code="99214", allowed="130"),
        geo_row(level="National", code="99214", place="F", allowed="999")]))
    dme = staging.stage_dme_referrals(raw(spark, "dme_referrals", [dme_row(allowed="50")]))
    r = copd.patient_ltv(staging.national(geo), dme).first()
    assert (r["year_1"], r["month_36"], r["month_36_no_oxygen"]) == (1197.0, 3053.0, 1253.0)


@pytest.mark.parametrize("base,ties,expected", [
    ("all", False, [40.0, 65.0, 90.0]),
    ("top", False, [44.44, 72.22, 100.0]),
    ("all", True, [40.0, 90.0, 90.0]),
])
def test_pareto_variants(spark, base, ties, expected):
    drugs = spark.createDataFrame(
        [("S", "General Medicine", c, float(v)) for c, v in
         [("J1", 40), ("J2", 25), ("J3", 25), ("J4", 10)]],
        "specialty string, domain string, code string, spend double")
    got = [r["share"] for r in sp.drug_pareto(drugs, k=3, base=base, ties=ties).collect()]
    assert got == expected
