"""Ready-to-run reports: each function takes a session and the folder of raw
tables and returns the report as a DataFrame.

These are the entry points a scheduler or notebook calls.  Each builds its
inputs through ``Warehouse``, so it reads the whole raw tables and its work
grows with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremarket.functions.states import state_crosswalk as _state_crosswalk
from caremarket.operators import dashboard as db
from caremarket.operators import dimensions as dims
from caremarket.operators import copd, marts, sleep
from caremarket.operators import profiles, providers, releases, specialty as sp
from caremarket.plans.context import Warehouse
from caremarket.plans.releases import refresh_geo_totals
from caremarket.plans.store import new_run_id, publish, read_run
from caremarket.plans.tenants import build_tenant_markets
from caremarket.sources import staging
from caremarket.sources.registry import REGISTRY_COLUMNS
from caremarket.sources.tables import table_path


def _w(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse.of(spark, base)


# ---------------------------------------------------------------- staging

def stage_geo_services(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_geo_services(_w(spark, base).raw["geo_services"]).select(*staging.GEO_COLUMNS)


def stage_dme_referrals(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_dme_referrals(_w(spark, base).raw["dme_referrals"])


def stage_hospital_claims(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return staging.stage_hospital_claims(w.raw["inpatient_drg"], w.raw["outpatient_apc"])


def register_conditions(spark: SparkSession, base: str) -> DataFrame:
    """The stored registry after new condition names are merged in."""
    from caremarket.plans import jobs
    return jobs.merge_registry(spark, base, jobs.store_root(spark, base)).select(*REGISTRY_COLUMNS)


def state_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    names = ["geo_services", "dme_referrals", "providers", "inpatient_drg", "outpatient_apc",
             "gpci_localities"]
    return _state_crosswalk({n: w.raw[n] for n in names})


# ------------------------------------------------------------- dimensions

def diagnosis_dim(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return dims.diagnosis_dim(w.raw["icd10_codes"], w.registry)


def procedure_dim(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return dims.procedure_dim(w.raw["hcpcs_codes"], w.registry)


def specialty_dim(spark: SparkSession, base: str) -> DataFrame:
    return dims.specialty_dim(_w(spark, base).raw["providers"])


def geography_dim(spark: SparkSession, base: str) -> DataFrame:
    return _w(spark, base).geography


def procedure_signals(spark: SparkSession, base: str) -> DataFrame:
    return _w(spark, base).signals


def diagnosis_clusters(spark: SparkSession, base: str) -> DataFrame:
    return _w(spark, base).clusters


def anesthesia_by_state(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return dims.anesthesia_by_state(w.raw["anes_factors"], w.raw["gpci_localities"])


# ------------------------------------------------------- fact and marts

def opportunity_score(spark: SparkSession, base: str) -> DataFrame:
    return marts.opportunity_score(_w(spark, base).fact)


def condition_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.condition_summary(_w(spark, base).fact)


def condition_sources(spark: SparkSession, base: str) -> DataFrame:
    return marts.condition_sources(_w(spark, base).fact)


def condition_states(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return marts.condition_states(w.fact, w.geography)


def condition_procedures(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return marts.condition_procedures(w.fact, w.procedures)


def executive_kpis(spark: SparkSession, base: str) -> DataFrame:
    return marts.executive_kpis(_w(spark, base).fact)


def top_states(spark: SparkSession, base: str, k: int | None = None) -> DataFrame:
    w = _w(spark, base)
    return marts.top_states(marts.condition_states(w.fact, w.geography), k)


# -------------------------------------------------------------- dashboard

def tier_mix(spark: SparkSession, base: str) -> DataFrame:
    return db.tier_mix(marts.condition_summary(_w(spark, base).fact))


def care_setting_mix(spark: SparkSession, base: str) -> DataFrame:
    return db.care_setting_mix(marts.condition_sources(_w(spark, base).fact))


def condition_leaderboard(spark: SparkSession, base: str, by: str = "score",
                          k: int | None = None) -> DataFrame:
    return db.condition_leaderboard(marts.condition_summary(_w(spark, base).fact), by, k)


def realization_ratio(spark: SparkSession, base: str) -> DataFrame:
    return db.realization_ratio(marts.condition_summary(_w(spark, base).fact))


def score_components(spark: SparkSession, base: str) -> DataFrame:
    return db.score_components(marts.opportunity_score(_w(spark, base).fact))


def condition_profile(spark: SparkSession, base: str, condition: str = "COPD") -> DataFrame:
    f = _w(spark, base).fact
    return db.condition_profile(marts.condition_summary(f), marts.condition_sources(f), condition)


def procedure_page(spark: SparkSession, base: str, condition: str | None = None,
                   code: str | None = None, page: int = 1, size: int = 20) -> DataFrame:
    w = _w(spark, base)
    return db.procedure_page(marts.condition_procedures(w.fact, w.procedures), condition, code,
                             page, size)


def state_page(spark: SparkSession, base: str, condition: str = "COPD", page: int = 1,
               size: int = 10) -> DataFrame:
    w = _w(spark, base)
    return db.state_page(marts.condition_states(w.fact, w.geography), condition, page, size)


def top_procedures(spark: SparkSession, base: str, condition: str | None = None,
                   k: int = 10) -> DataFrame:
    w = _w(spark, base)
    return db.top_procedures(marts.condition_procedures(w.fact, w.procedures), condition, k)


def procedure_kpis(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return db.procedure_kpis(marts.condition_procedures(w.fact, w.procedures))


def geography_kpis(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return db.geography_kpis(marts.condition_states(w.fact, w.geography))


def state_leaderboard(spark: SparkSession, base: str, by: str = "allowed",
                      k: int = 20) -> DataFrame:
    w = _w(spark, base)
    return db.state_leaderboard(marts.condition_states(w.fact, w.geography), by, k)


def regional_matrix(spark: SparkSession, base: str, page: int = 1, size: int = 10) -> DataFrame:
    w = _w(spark, base)
    return db.regional_matrix(marts.condition_states(w.fact, w.geography), page, size)


def registry_portfolio(spark: SparkSession, base: str) -> DataFrame:
    return db.registry_portfolio(_w(spark, base).registry)


def portfolio_cards(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return db.portfolio_cards(marts.executive_kpis(w.fact), marts.opportunity_score(w.fact),
                              w.raw["provenance_log"])


# ------------------------------------------------------------ COPD study

def _em_share(w: Warehouse) -> float:
    return float(w.setting("COPD", "em_share_pct", 0.08))


def _cap(w: Warehouse) -> int:
    return int(w.setting("COPD", "dme_cap_months", 36))


STATE_MARKET_COLUMNS = ["state", "services", "benes", "providers", "allowed", "submitted",
                        "weighted_rate", "markup", "office_pct", "rank"]


def service_kpis(spark: SparkSession, base: str) -> DataFrame:
    return copd.service_kpis(_w(spark, base).geo_national)


def patient_reach(spark: SparkSession, base: str) -> DataFrame:
    return copd.patient_reach(_w(spark, base).geo_national)


def code_economics(spark: SparkSession, base: str) -> DataFrame:
    return copd.code_economics(_w(spark, base).geo_national)


def setting_rates(spark: SparkSession, base: str) -> DataFrame:
    return copd.setting_rates(_w(spark, base).geo_national)


def setting_distribution(spark: SparkSession, base: str) -> DataFrame:
    return copd.setting_distribution(_w(spark, base).geo_national)


def pricing_inefficiency(spark: SparkSession, base: str) -> DataFrame:
    return copd.pricing_inefficiency(_w(spark, base).geo_national)


def clinical_density(spark: SparkSession, base: str) -> DataFrame:
    return copd.clinical_density(_w(spark, base).geo_national)


def state_market(spark: SparkSession, base: str) -> DataFrame:
    return copd.state_market(_w(spark, base).geo_state).select(*STATE_MARKET_COLUMNS)


def top_state_share(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    tests = copd.state_market(w.geo_state).select("state", "allowed")
    oxygen = (w.dme.where(F.col("code").isin(copd.OXYGEN)).groupBy("state")
              .agg(copd.dsum("months", "avg_allowed").alias("allowed")))
    return copd.top_k_share(tests, 10, "Tests").unionByName(copd.top_k_share(oxygen, 5, "Oxygen"))


def provider_access_gap(spark: SparkSession, base: str) -> DataFrame:
    return copd.provider_access_gap(copd.state_market(_w(spark, base).geo_state))


def market_readiness(spark: SparkSession, base: str, min_services: float = 1000) -> DataFrame:
    return copd.market_readiness(copd.state_market(_w(spark, base).geo_state), min_services)


def visit_complexity(spark: SparkSession, base: str, floor: float = 1_000_000) -> DataFrame:
    return copd.visit_complexity(_w(spark, base).geo_state, floor)


def attributed_visits(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return copd.attributed_visits(w.geo_national, _em_share(w))


def screening_market_size(spark: SparkSession, base: str) -> DataFrame:
    return copd.screening_market_size(_w(spark, base).geo_national)


def pricing_benchmark(spark: SparkSession, base: str) -> DataFrame:
    return copd.pricing_benchmark(spark, _w(spark, base).geo_national)


def subscription_projection(spark: SparkSession, base: str) -> DataFrame:
    return copd.subscription_projection(_w(spark, base).geo_national)


def dme_kpis(spark: SparkSession, base: str) -> DataFrame:
    return copd.dme_kpis(_w(spark, base).dme)


def dme_code_economics(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return copd.dme_code_economics(w.dme, _cap(w))


def rental_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    return copd.rental_lifecycle(_w(spark, base).dme)


def rental_amortization(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return copd.rental_amortization(w.dme, cap=_cap(w))


def dme_state_market(spark: SparkSession, base: str) -> DataFrame:
    return copd.dme_state_market(_w(spark, base).dme)


def urban_rural_split(spark: SparkSession, base: str) -> DataFrame:
    return copd.urban_rural_split(_w(spark, base).dme)


def rural_burden(spark: SparkSession, base: str) -> DataFrame:
    return copd.rural_burden(_w(spark, base).dme)


def referral_channels(spark: SparkSession, base: str) -> DataFrame:
    return copd.referral_channels(_w(spark, base).dme)


def core_specialty_share(spark: SparkSession, base: str) -> DataFrame:
    return copd.core_specialty_share(_w(spark, base).dme)


def technology_transition(spark: SparkSession, base: str) -> DataFrame:
    return copd.technology_transition(_w(spark, base).dme)


def provider_segments(spark: SparkSession, base: str) -> DataFrame:
    return copd.provider_segments(_w(spark, base).dme)


def _layers(w: Warehouse) -> DataFrame:
    return copd.market_layers(w.geo_national, w.dme, _em_share(w))


def market_stack(spark: SparkSession, base: str) -> DataFrame:
    return copd.market_stack(_layers(_w(spark, base)))


def market_total(spark: SparkSession, base: str) -> DataFrame:
    return copd.market_total(_layers(_w(spark, base)))


def friction_severity(spark: SparkSession, base: str) -> DataFrame:
    return copd.friction_severity(_layers(_w(spark, base)))


def diagnosis_funnel(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return copd.diagnosis_funnel(w.geo_national, _em_share(w))


def patient_ltv(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return copd.patient_ltv(w.geo_national, w.dme)


def cohort_projection(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return copd.cohort_projection(w.geo_national, w.dme)


def composite_state_tier(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return copd.composite_state_tier(copd.service_state_ranks(w.geo_state), copd.dme_state_market(w.dme))


def copd_findings(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    services, oxygen, share = w.lung_services, w.oxygen, _em_share(w)
    return copd.copd_findings(copd.market_total(copd.market_layers(services, oxygen, share)),
                              copd.diagnosis_funnel(services, share),
                              copd.dme_kpis(oxygen), copd.patient_ltv(services, oxygen),
                              copd.urban_rural_split(oxygen), copd.core_specialty_share(oxygen))


# ----------------------------------------------------------- sleep study

def diagnostic_topline(spark: SparkSession, base: str) -> DataFrame:
    return sleep.diagnostic_topline(_w(spark, base).geo_national)


def diagnostic_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return sleep.diagnostic_breakdown(_w(spark, base).geo_national)


def lab_home_split(spark: SparkSession, base: str) -> DataFrame:
    return sleep.lab_home_split(_w(spark, base).geo_national)


def code_density(spark: SparkSession, base: str) -> DataFrame:
    return sleep.code_density(_w(spark, base).geo_national)


def diagnostic_states(spark: SparkSession, base: str) -> DataFrame:
    return sleep.diagnostic_states(_w(spark, base).geo_state)


def device_billing(spark: SparkSession, base: str) -> DataFrame:
    return sleep.device_billing(_w(spark, base).dme)


def device_friction(spark: SparkSession, base: str) -> DataFrame:
    return sleep.device_friction(sleep.device_billing(_w(spark, base).dme))


def device_rental_summary(spark: SparkSession, base: str) -> DataFrame:
    return sleep.device_rental_summary(_w(spark, base).dme)


def combined_market(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sleep.combined_market(w.geo_national, w.dme)


def referring_specialties(spark: SparkSession, base: str) -> DataFrame:
    return sleep.referring_specialties(_w(spark, base).dme)


def geographic_access(spark: SparkSession, base: str) -> DataFrame:
    return sleep.geographic_access(_w(spark, base).dme)


def sleep_evidence_summary(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sleep.evidence_summary(w.geo_national, w.dme)


# ------------------------------------------------------ specialty analytics

def specialty_fact(spark: SparkSession, base: str) -> DataFrame:
    return _w(spark, base).spec_fact


def market_dynamics(spark: SparkSession, base: str) -> DataFrame:
    return _w(spark, base).dynamics


def specialty_activity(spark: SparkSession, base: str) -> DataFrame:
    return sp.specialty_activity(_w(spark, base).spec_fact)


def economic_intensity(spark: SparkSession, base: str) -> DataFrame:
    return sp.economic_intensity(sp.specialty_activity(_w(spark, base).spec_fact))


def specialty_top_procedures(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.specialty_top_procedures(w.spec_fact, w.signals)


def market_concentration(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.market_concentration(w.dynamics, w.signals)


def chronic_density(spark: SparkSession, base: str) -> DataFrame:
    return sp.chronic_density(_w(spark, base).dynamics)


def monitoring_intensity(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.monitoring_intensity(w.spec_fact, w.signals)


def site_of_care_split(spark: SparkSession, base: str) -> DataFrame:
    return sp.site_of_care_split(_w(spark, base).spec_fact)


def geographic_opportunity(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.geographic_opportunity(w.spec_fact, w.geography)


def drug_intensity(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.drug_intensity(w.spec_fact, w.signals)


def drug_pareto(spark: SparkSession, base: str, k: int = 15, base_on: str = "all",
                ties: bool = False) -> DataFrame:
    w = _w(spark, base)
    return sp.drug_pareto(sp.drug_intensity(w.spec_fact, w.signals), k, base_on, ties)


def drug_pareto_series(spark: SparkSession, base: str) -> DataFrame:
    return drug_pareto(spark, base, base_on="top")


def drug_pareto_table(spark: SparkSession, base: str) -> DataFrame:
    return drug_pareto(spark, base, ties=True)


def refill_velocity(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.refill_velocity(w.geo, w.master)


def anesthesia_economics(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    f = dims.anesthesia_by_state(w.raw["anes_factors"], w.raw["gpci_localities"])
    return sp.anesthesia_economics(w.geo, f)


def icd_coverage(spark: SparkSession, base: str) -> DataFrame:
    return sp.icd_coverage(_w(spark, base).clusters)


def evidence_hub(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.evidence_hub(spark, w.spec_fact, w.signals, w.clusters)


def condition_deep_dive(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.condition_deep_dive(spark, w.spec_fact, w.signals, w.clusters, w.dynamics)


def cluster_score(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.cluster_score(spark, w.spec_fact, w.signals, w.clusters, w.dynamics)


def opportunity_matrix(spark: SparkSession, base: str) -> DataFrame:
    return sp.opportunity_matrix(cluster_score(spark, base))


def gatekeepers(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.gatekeepers(spark, w.dynamics, w.signals, w.clusters)


def monitoring_proxy(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.monitoring_proxy(w.spec_fact, w.signals, w.clusters)


def interaction_model_fit(spark: SparkSession, base: str) -> DataFrame:
    return sp.interaction_model_fit(monitoring_proxy(spark, base))


def disease_procedure_bridge(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return sp.disease_procedure_bridge(spark, w.spec_fact, w.signals, w.clusters)


# ------------------------------------------------------------- reports


def specialty_narratives(spark: SparkSession, base: str) -> DataFrame:
    from caremarket.plans.jobs import narratives
    w = _w(spark, base)
    return narratives(spark, w.spec_fact, w.signals, w.clusters, w.dynamics, w.geography, w.geo,
                      w.raw["hcpcs_codes"])


# ------------------------------------------------------ quality and catalog


def record_provenance(spark: SparkSession, base: str) -> DataFrame:
    """The stored provenance log after its new entries are appended."""
    from caremarket.plans import jobs
    from caremarket.sources.provenance import append_provenance
    log = _w(spark, base).raw["provenance_log"]
    return append_provenance(spark, log, f"{jobs.store_root(spark, base)}/provenance/log")


# -------------------------------------------------------------- whole jobs

def build_unified_fact(spark: SparkSession, base: str) -> DataFrame:
    from caremarket.plans import jobs
    out = jobs.store_root(spark, base)
    from caremarket.operators.facts import as_reported
    from caremarket.plans.store import new_run_id, read_run
    run_id = new_run_id()
    jobs.build_unified_fact(spark, base, out, run_id)
    return as_reported(read_run(spark, out, "fact_condition_utilization", run_id))


def refresh_condition_marts(spark: SparkSession, base: str) -> DataFrame:
    from caremarket.plans import jobs
    return jobs.refresh_condition_marts(spark, base, jobs.store_root(spark, base))


def copd_market_study(spark: SparkSession, base: str) -> DataFrame:
    from caremarket.plans import jobs
    return jobs.copd_market_study(spark, base, jobs.store_root(spark, base))


def sleep_market_study(spark: SparkSession, base: str) -> DataFrame:
    from caremarket.plans import jobs
    return jobs.sleep_market_study(spark, base, jobs.store_root(spark, base))


def specialty_analytics_build(spark: SparkSession, base: str) -> DataFrame:
    from caremarket.plans import jobs
    return jobs.specialty_analytics_build(spark, base, jobs.store_root(spark, base))


# ------------------------------------------------- further report tables

def key_findings(spark: SparkSession, base: str) -> DataFrame:
    return copd.key_findings(_w(spark, base).geo_national)


def modality_density(spark: SparkSession, base: str) -> DataFrame:
    return sleep.modality_density(_w(spark, base).geo_national)


# ------------------------------------- providers, releases and tenants

def condition_localities(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return marts.condition_localities(marts.condition_states(w.fact, w.geography), w.raw["gpci_localities"])


def referrer_targets(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return providers.referrer_targets(w.dme, w.raw["providers"], w.registry)


def untapped_domains(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return providers.untapped_domains(w.spec_fact, w.raw["providers"])


def underserved_demand(spark: SparkSession, base: str) -> DataFrame:
    w = _w(spark, base)
    return releases.underserved_demand(w.geo, w.geo_prior, w.registry)


def release_refresh(spark: SparkSession, base: str) -> DataFrame:
    """What changes in the condition fact when the stored totals go from the prior release to the current one."""
    from caremarket.plans import jobs
    out = f"{jobs.store_root(spark, base)}/geography"
    refresh_geo_totals(spark, table_path(base, "geo_services_prior"), out)
    before, after = refresh_geo_totals(spark, table_path(base, "geo_services"), out)
    return releases.release_changes(before, after, _w(spark, base).registry)


def release_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Column profiles of both releases, each stored, and of the two together, merged from the stored ones."""
    from caremarket.plans import jobs
    out, run_id, stored = f"{jobs.store_root(spark, base)}/profiles", new_run_id(), {}
    for scope, table in (("prior", "geo_services_prior"), ("current", "geo_services")):
        publish(profiles.profile_sketches(_w(spark, base).raw[table]), out, table, run_id)
        stored[scope] = read_run(spark, out, table, run_id)
    stored["both"] = profiles.merge_sketches(*stored.values())
    return reduce(DataFrame.unionByName, (profiles.read_sketches(p).select(F.lit(scope).alias("scope"), "*")
                                          for scope, p in stored.items()))


def tenant_market_build(spark: SparkSession, base: str) -> DataFrame:
    from caremarket.plans import jobs
    return build_tenant_markets(spark, base, f"{jobs.store_root(spark, base)}/tenants")


def prepare_warehouse(spark: SparkSession, base: str) -> DataFrame:
    from caremarket.plans import jobs, warehouse
    return warehouse.prepare_warehouse(spark, base, f"{jobs.store_root(spark, base)}/whole")
