"""Narrative report tables: one row per report, computed facts, shared marts built once."""

import json
import os
from caremarket.plans import queries as q

REPORTS = {"market_overview", "monitoring_insight", "dominance_insight", "business_model_insight",
           "intensity_insight", "site_mix_insight", "drug_supply_insight", "pareto_insight",
           "geography_insight", "market_structure_insight", "gatekeeper_insight"}


def test_one_row_per_report_with_facts(spark, data_root):
    rows = q.specialty_narratives(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sorted(r["report"] for r in rows) == sorted(REPORTS)
    for r in rows:
        assert isinstance(json.loads(r["facts"]), dict)
        assert r["sentence"] is None or len(r["sentence"]) > 0
