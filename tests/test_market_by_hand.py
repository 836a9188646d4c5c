"""Lung, sleep and catalog reports on made-up rows, with the expected figures worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from caremarket.operators import copd, dashboard, facts, sleep
from caremarket.plans import queries
from caremarket.sources.registry import register_conditions
from helpers import requests, scan_columns

MONEY = "decimal(18,9)"


def services(spark, rows):
    typed = spark.createDataFrame(rows, "code string, place string, benes long, services int, allowed int, submitted int")
    return typed.selectExpr("code", "place", "benes", "CAST(services AS decimal(14,1)) AS services",
                            f"CAST(allowed AS {MONEY}) AS avg_allowed", f"CAST(submitted AS {MONEY}) AS avg_submitted")


def equipment(spark, rows):
    typed = spark.createDataFrame(rows, "code string, npi string, specialty string, ruca_category string, months int, "
                                        "allowed int, submitted int")
    return typed.selectExpr("code", "npi", "specialty", "ruca_category", "12L AS benes", "3L AS claims",
                            "CAST(months AS decimal(14,1)) AS months", f"CAST(allowed AS {MONEY}) AS avg_allowed",
                            f"CAST(submitted AS {MONEY}) AS avg_submitted", f"CAST(allowed AS {MONEY}) AS avg_payment")


@pytest.fixture(scope="module")
def lung(spark):
    return services(spark, [("94010", "O", 100, 120, 20, 60), ("94010", "F", 50, 80, 10, 40), ("94060", "O", 10, 10, 60, 100),
                            ("94729", "O", 30, 40, 50, 150), ("99213", "O", 500, 1000, 80, 160),
                            ("99214", "O", 600, 1000, 120, 240), ("00000", "O", 9, 9, 9, 9)])


@pytest.fixture(scope="module")
def oxygen(spark):
    return equipment(spark, [("E1392", "1", "Pulmonary Disease", "Urban", 100, 100, 200),
                             ("E0434", "2", "Cardiology", "Rural", 50, 20, 40),
                             ("E1392", "3", "Internal Medicine", "Rural", 40, 100, 200)])


def test_lung_findings(lung, oxygen):
    total = copd.market_total(copd.market_layers(lung, oxygen, 0.1))
    found = copd.copd_findings(total, copd.diagnosis_funnel(lung, 0.1, prevalence=1000), copd.dme_kpis(oxygen),
                               copd.patient_ltv(lung, oxygen), copd.urban_rural_split(oxygen),
                               copd.core_specialty_share(oxygen)).orderBy("position")
    assert [(r.value, r.display) for r in found.collect()] == [
        (40800, "$40,800"),  # tests 5,800, a tenth of the visits 20,000, oxygen 15,000
        (5.0, "5.0"),  # 200 visits for 40 office tests
        (86.0, "86.0%"),  # tested: 100 + 10 + 30
        (15000, "$15,000"),
        (4767, "$4,767"),  # once 279, a year 296, oxygen 1,200 a year
        (2.14, "2.14x"), (33.3, "33.3%"), (93.3, "93.3%")]


def test_funnel_without_tests(lung):
    found = copd.diagnosis_funnel(lung.where("code = '99213'"), 0.1).first()
    assert (found.visits, found.tests, found.tested, found.untested) == (100.0, None, None, None)


def test_key_findings(lung):
    assert [(r.value, r.display) for r in copd.key_findings(lung).orderBy("position").collect()] == [
        (5800, "$5,800"), (250, "250"), (3.0, "3.00x"), (11600, "$11,600"), (68.0, "68.0%"), (86.2, "86.2%")]


def test_screening_market(lung):
    found = copd.screening_market_size(lung).orderBy("capture_rate").collect()
    assert [(r.tested_patients, r.tests, r.revenue) for r in found] == [(30, 60000, 4740000), (30, 240000, 18960000)]


def test_sleep_density_evidence_and_market(spark):
    tests = services(spark, [("95810", "F", 10, 20, 100, 0), ("95811", "O", 10, 10, 200, 0), ("G0399", "O", 20, 60, 10, 0),
                             ("99213", "O", 99, 99, 99, 0)])
    devices = equipment(spark, [("E0601", "1", "Nurse Practitioner", "Urban", 10, 50, 125),
                                ("E0470", "1", "Nurse Practitioner", "Urban", 5, 100, 250),
                                ("E0470", "2", "Cardiology", "Urban", 0, 100, 250)])
    density = sleep.modality_density(tests).select("services", "benes", "density").collect()
    assert sorted(map(tuple, density)) == [(30.0, 20, 1.5), (60.0, 20, 3.0)]
    assert [(r.value, r.detail) for r in sleep.evidence_summary(tests, devices).collect()] == [
        (5600, "$5,600"), (2.5, "2.50x of $2,500 submitted"), (1, "1 referring NPIs")]
    market = sleep.combined_market(tests, devices).select("segment", "allowed", "benes", "share").collect()
    assert tuple(market[0]) == ("Diagnostics", 4600, 40, 82.1) and tuple(market[-1]) == ("Total", 5600, 76, 100.0)
    assert sorted(map(tuple, market[1:3])) == [("E0470", 500, 24, 8.9), ("E0601", 500, 12, 8.9)]


def test_portfolio_cards(spark):
    kpis = spark.createDataFrame([(2_500_000, 3.21e9, 2.5e9, 7, 50, 120)], "benes long, allowed double, payment double, "
                                 "conditions long, states long, codes long")
    scores = spark.createDataFrame([(1.0,), (None,)], "score double")
    log = spark.createDataFrame([("A",), (" a",), ("B",)], "title string")
    assert [r.display for r in dashboard.portfolio_cards(kpis, scores, log).collect()] == [
        "2.5M", "$3.2B", "$2.5B", "7", "1", "50", "120", "2"]


def test_hospital_groups_come_from_the_registry(spark):
    """A made-up condition's request names its groups; no code knows it."""
    asked = requests(spark, [("Made Up Joint", 2, "Bones", "Surgery", None, None, None, None, None, 0, 1, 0.05, 0,
                              "2024-01-01 00:00:00")])
    registry = register_conditions(asked.withColumns({"drg_codes": F.lit('["470"]'), "apc_codes": F.lit('["5115"]')}))
    hospital = spark.createDataFrame([("INPATIENT", "TX", "470", 10, 9), ("INPATIENT", "TX", "190", 10, 9),
                                      ("OUTPATIENT", "TX", "5115", 4, 7), ("OUTPATIENT", "TX", "5116", 4, 7)],
                                     "setting string, state string, group_code string, benes long, price int")
    hospital = hospital.selectExpr("setting", "state", "group_code", "benes", "CAST(benes AS decimal(14,1)) AS services",
                                   f"CAST(price AS {MONEY}) AS avg_allowed", f"CAST(price AS {MONEY}) AS avg_payment")
    found = facts.inpatient_facts(hospital, registry).unionByName(facts.outpatient_facts(hospital, registry))
    assert sorted(map(tuple, found.select("source", "code", "condition_name", "benes", "allowed").collect())) == [
        ("CMS_HOSPITAL_INPT", "470", "Made Up Joint", 10, 90), ("CMS_HOSPITAL_OP", "5115", "Made Up Joint", 4, 28)]


@pytest.mark.parametrize("report, scans", [(queries.diagnosis_funnel, 1), (queries.market_stack, 2),
                                           (queries.combined_market, 2)])
def test_each_table_is_scanned_once(spark, data_root, report, scans):
    assert len(scan_columns(report(spark, os.path.join(data_root, "sf0.001")))) == scans


def test_state_tiers_add_three_ranks(spark):
    services = spark.createDataFrame([
        ("CA", "94010", 10.0, 50.0), ("CA", "94060", 10.0, 10.0), ("NY", "94010", 12.0, 50.0), ("TX", "94010", 1.0, 5.0),
        (None, "94010", 1.0, 1.0), ("CA", "99213", 1.0, 80.0), ("NY", "99213", 1.0, 80.0), ("FL", "99214", 1.0, 90.0),
        (None, "99214", 1.0, 10.0), ("TX", "95810", 99.0, 99.0)],
        "state string, code string, services double, avg_allowed double")
    oxygen = spark.createDataFrame([("NY", 1), ("TX", 20), (None, 3)], "state string, rank int")
    ranks = copd.service_state_ranks(services)
    # Tests: CA and NY tie at 600. Visits: FL leads but has no tests, and CA and NY tie behind it.
    # Rows without a state match nothing.
    assert {tuple(r) for r in copd.composite_state_tier(ranks, oxygen).collect()} == {
        ("CA", 1, 2, 99, 102, 3), ("NY", 1, 2, 1, 4, 1), ("TX", 3, 99, 20, 122, 3), (None, 4, 99, 99, 202, 3)}
