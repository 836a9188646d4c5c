"""Whole jobs: build the fact, refresh the marts, run the market studies.

Every job reads the raw tables of ``base`` with their declared schemas, writes
its tables as a new version into the store folder ``out`` (see ``store``) and
reads that version back, so each stage starts from stored files rather than
from a long lineage, a lost executor only repeats its own stage, and two jobs
at once never mix their tables.  A job returns a
manifest: one row per table written, with its row count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremarket.operators import copd, dimensions as dims, marts, reports as rp
from caremarket.operators import sleep, specialty as sp
from caremarket.operators.facts import unified_fact
from caremarket.plans.context import STAGED, Warehouse
from caremarket.plans.store import new_run_id, publish, read_latest, read_run
from caremarket.session import checkpoint_dir, folder_version
from caremarket.sources import staging
from caremarket.sources.registry import register_conditions
from caremarket.sources.tables import RawTables


def store_root(spark: SparkSession, base: str, tenant: str = "default") -> str:
    """The store folder of one raw-table folder and tenant, under ``spark.checkpoint.dir``."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/warehouse/{tag}/{tenant}"


def _manifest(spark: SparkSession, out: str, names: list[str], run_id: str) -> DataFrame:
    parts = []
    for n in names:
        df = read_run(spark, out, n, run_id)
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                     .select(F.lit(n).alias("table"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def _write_all(spark: SparkSession, out: str, tables: dict[str, DataFrame], run_id: str,
               sort_by: dict[str, list[str]] | None = None, parallel: int = 8) -> DataFrame:
    """Write independent report tables, ``parallel`` Spark jobs at a time.

    The tables are small aggregates, so one job alone leaves most of the
    cluster idle; submitting several from driver threads lets the scheduler
    run them side by side.  Every table still goes to its own new version
    folder, so a failed write leaves the others committed and a rerun writes
    a complete new run.
    """
    sort_by = sort_by or {}
    publish_all(out, run_id, {name: (df, None, sort_by.get(name)) for name, df in tables.items()}, parallel)
    return _manifest(spark, out, list(tables), run_id)


def publish_all(out: str, run_id: str, tables: dict[str, tuple], parallel: int = 8) -> None:
    """Publish independent tables from driver threads; each is a frame with what ``publish`` takes behind the run."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = [pool.submit(publish, df, out, name, run_id, *how) for name, (df, *how) in tables.items()]
        for f in futures:
            f.result()


# One row for each finished build of the fact: its run and the raw files it read.
BUILDS = "build_log"
# The staged claim tables that the fact is made of.
CLAIMS = ["stg_geo_services", "stg_dme_referrals", "stg_hospital_claims"]


def merge_registry(spark: SparkSession, base: str, out: str, run_id: str | None = None) -> DataFrame:
    """Merge the condition requests into the stored registry, insert-if-new; writes only when names are new."""
    stored = read_latest(spark, out, "dim_condition_registry")
    merged = register_conditions(RawTables(spark, base)["condition_requests"], stored)
    if stored is None or merged.count() > stored.count():
        publish(merged, out, "dim_condition_registry", run_id or new_run_id())
    return read_latest(spark, out, "dim_condition_registry")


def build_unified_fact(spark: SparkSession, base: str, out: str,
                       run_id: str | None = None) -> DataFrame:
    """Stage the claim tables, merge the registry, match codes and write the fact.

    The registry is merged insert-if-new into the stored one; staged tables
    are partitioned by level or setting and sorted by code; the fact is
    computed from the stored staged tables.  The version of the raw files is
    stored last, so a later refresh knows whether the fact is still current.
    """
    version = folder_version(spark, base)
    run_id = run_id or new_run_id()
    raw = RawTables(spark, base)
    stored_registry = read_latest(spark, out, "dim_condition_registry")
    registry = register_conditions(raw["condition_requests"], stored_registry)
    # The registry and the three staged tables are independent: written side by side.
    publish_all(out, run_id, {
        "dim_condition_registry": (registry, None, None),
        **{name: (stage(raw), partition_by, sort_by, True) for name, (stage, partition_by, sort_by) in STAGED.items()
           if name in CLAIMS},
    })
    fact = unified_fact(*[read_run(spark, out, name, run_id) for name in (*CLAIMS, "dim_condition_registry")])
    publish(fact, out, "fact_condition_utilization", run_id, sort_by=["condition_name", "code"])
    publish(spark.createDataFrame([(run_id, base, version)], "run_id string, folder string, version string"),
            out, BUILDS, run_id)
    return _manifest(spark, out, ["dim_condition_registry", *CLAIMS, "fact_condition_utilization"], run_id)


def current_fact(spark: SparkSession, base: str, out: str) -> DataFrame:
    """The fact of the newest finished build, after a new build where the raw files have changed since."""
    def newest():
        builds = read_latest(spark, out, BUILDS)
        return None if builds is None else builds.first()
    build = newest()
    if build is None or (build.folder, build.version) != (base, folder_version(spark, base)):
        build_unified_fact(spark, base, out)
        build = newest()
    return read_run(spark, out, "fact_condition_utilization", build.run_id)


MART_VIEWS = {
    "mat_executive_kpis": "executive_kpis",
    "mat_opportunity_score": "opportunity_score",
    "mat_condition_national_summary": "condition_national_summary",
    "mat_condition_source_breakdown": "condition_source_breakdown",
    "mat_condition_hcpcs_detail": "condition_hcpcs_detail",
    "mat_condition_state_breakdown": "condition_state_breakdown",
    "mat_top_states_by_condition": "top_states_by_condition",
}


def condition_marts(fact: DataFrame, geography: DataFrame, procedures: DataFrame) -> dict[str, DataFrame]:
    """The seven condition marts of a fact, by the names they are stored under."""
    scores = marts.opportunity_score(fact)
    states = marts.condition_states(fact, geography)
    return {
        "mat_executive_kpis": marts.executive_kpis(fact),
        "mat_opportunity_score": scores,
        "mat_condition_national_summary": marts.condition_summary(fact, scores),
        "mat_condition_source_breakdown": marts.condition_sources(fact),
        "mat_condition_hcpcs_detail": marts.condition_procedures(fact, procedures),
        "mat_condition_state_breakdown": states,
        "mat_top_states_by_condition": marts.top_states(states),
    }


def refresh_condition_marts(spark: SparkSession, base: str, out: str,
                            run_id: str | None = None, tenant: str | None = None) -> DataFrame:
    """Rebuild the seven condition marts from the fact and register alias views.

    Each mart is a full refresh written as a new version, from a fact that is
    rebuilt first where the raw files have changed.  The alias views (the
    unprefixed names) point at this version; those of a ``tenant``, who has a
    store folder of their own, start with its name.
    """
    run_id = run_id or new_run_id()
    fact = current_fact(spark, base, out)
    raw = RawTables(spark, base)
    geography = dims.geography_dim(raw["gpci_localities"])
    procedures = dims.procedure_lookup(raw["hcpcs_codes"])
    tables = condition_marts(fact, geography, procedures)
    sort_by = {"mat_condition_hcpcs_detail": ["condition_name", "allowed"],
               "mat_condition_state_breakdown": ["condition_name", "state"]}
    manifest = _write_all(spark, out, tables, run_id, sort_by)
    register_views(spark, out, run_id, tenant)
    return manifest


def register_views(spark: SparkSession, out: str, run_id: str, tenant: str | None = None) -> None:
    """Temp views of one run's marts under both their stored and alias names, behind the tenant's name."""
    prefix = f"{tenant}_" if tenant else ""
    for stored, alias in MART_VIEWS.items():
        df = read_run(spark, out, stored, run_id)
        df.createOrReplaceTempView(prefix + stored)
        df.createOrReplaceTempView(prefix + alias)


def copd_market_study(spark: SparkSession, base: str, out: str, run_id: str | None = None,
                      em_share: float | None = None, cap: int | None = None) -> DataFrame:
    """Stage lung tests, office visits and oxygen equipment, then write every COPD table."""
    run_id = run_id or new_run_id()
    w = Warehouse.of(spark, base)
    em_share = float(w.setting("COPD", "em_share_pct", 0.08)) if em_share is None else em_share
    cap = int(w.setting("COPD", "dme_cap_months", 36)) if cap is None else cap
    codes = copd.LUNG_TESTS + copd.OFFICE_VISITS
    publish(w.geo.where(F.col("code").isin(codes)), out, "copd_stg_services", run_id,
            partition_by=["geo_level"], sort_by=["code"])
    publish(w.dme.where(F.col("code").isin(copd.OXYGEN)), out, "copd_stg_oxygen", run_id,
            sort_by=["code"])
    svc_all = read_run(spark, out, "copd_stg_services", run_id)
    svc = staging.national(svc_all)
    svc_state = staging.state_rows(svc_all)
    dme = read_run(spark, out, "copd_stg_oxygen", run_id)
    layers = copd.market_layers(svc, dme, em_share)
    tests_state = copd.state_market(svc_state)
    oxygen_state = copd.dme_state_market(dme)
    total = copd.market_total(layers)
    funnel = copd.diagnosis_funnel(svc, em_share)
    ltv = copd.patient_ltv(svc, dme)
    rural = copd.urban_rural_split(dme)
    core = copd.core_specialty_share(dme)
    dk = copd.dme_kpis(dme)
    tables = {
        "copd_service_kpis": copd.service_kpis(svc),
        "copd_patient_reach": copd.patient_reach(svc),
        "copd_code_economics": copd.code_economics(svc),
        "copd_setting_rates": copd.setting_rates(svc),
        "copd_setting_distribution": copd.setting_distribution(svc),
        "copd_pricing_inefficiency": copd.pricing_inefficiency(svc),
        "copd_state_market": tests_state.drop("_office_share"),
        "copd_provider_access_gap": copd.provider_access_gap(tests_state),
        "copd_market_readiness": copd.market_readiness(tests_state),
        "copd_visit_complexity": copd.visit_complexity(svc_state),
        "copd_attributed_visits": copd.attributed_visits(svc, em_share),
        "copd_screening_market_size": copd.screening_market_size(svc),
        "copd_pricing_benchmark": copd.pricing_benchmark(spark, svc),
        "copd_subscription_projection": copd.subscription_projection(svc),
        "copd_dme_kpis": dk,
        "copd_dme_code_economics": copd.dme_code_economics(dme, cap),
        "copd_rental_lifecycle": copd.rental_lifecycle(dme),
        "copd_rental_amortization": copd.rental_amortization(dme, cap=cap),
        "copd_dme_state_market": oxygen_state,
        "copd_urban_rural_split": rural,
        "copd_rural_burden": copd.rural_burden(dme),
        "copd_referral_channels": copd.referral_channels(dme),
        "copd_core_specialty_share": core,
        "copd_technology_transition": copd.technology_transition(dme),
        "copd_provider_segments": copd.provider_segments(dme),
        "copd_market_stack": copd.market_stack(layers),
        "copd_market_total": total,
        "copd_friction_severity": copd.friction_severity(layers),
        "copd_diagnosis_funnel": funnel,
        "copd_patient_ltv": ltv,
        "copd_cohort_projection": copd.cohort_projection(svc, dme),
        "copd_composite_state_tier": copd.composite_state_tier(copd.service_state_ranks(svc_state), oxygen_state),
        "copd_findings": copd.copd_findings(total, funnel, dk, ltv, rural, core),
    }
    return _write_all(spark, out, tables, run_id)


def sleep_market_study(spark: SparkSession, base: str, out: str,
                       run_id: str | None = None) -> DataFrame:
    """Stage sleep tests and CPAP devices, then write every sleep-apnea market table."""
    run_id = run_id or new_run_id()
    w = Warehouse.of(spark, base)
    publish(w.geo.where(F.col("code").isin(sleep.SLEEP_TESTS)), out, "sleep_stg_tests", run_id,
            partition_by=["geo_level"], sort_by=["code"])
    publish(w.dme.where(F.col("code").isin(sleep.DEVICES)), out, "sleep_stg_devices", run_id,
            sort_by=["code"])
    tests = read_run(spark, out, "sleep_stg_tests", run_id)
    svc = staging.national(tests)
    dev = read_run(spark, out, "sleep_stg_devices", run_id)
    billing = sleep.device_billing(dev)
    tables = {
        "sleep_diagnostic_topline": sleep.diagnostic_topline(svc),
        "sleep_diagnostic_breakdown": sleep.diagnostic_breakdown(svc),
        "sleep_lab_home_split": sleep.lab_home_split(svc),
        "sleep_code_density": sleep.code_density(svc),
        "sleep_diagnostic_states": sleep.diagnostic_states(staging.state_rows(tests)),
        "sleep_device_billing": billing,
        "sleep_device_friction": sleep.device_friction(billing),
        "sleep_device_rental_summary": sleep.device_rental_summary(dev),
        "sleep_combined_market": sleep.combined_market(svc, dev),
        "sleep_referring_specialties": sleep.referring_specialties(dev),
        "sleep_geographic_access": sleep.geographic_access(dev),
        "sleep_evidence_summary": sleep.evidence_summary(svc, dev),
    }
    return _write_all(spark, out, tables, run_id)


def specialty_analytics_build(spark: SparkSession, base: str, out: str,
                              run_id: str | None = None) -> DataFrame:
    """Build the specialty star schema, the market views and the one-row report tables."""
    run_id = run_id or new_run_id()
    raw = RawTables(spark, base)
    geo = Warehouse.of(spark, base).geo
    publish_all(out, run_id, {
        "dim_procedure_signal": (dims.procedure_signals(raw["hcpcs_codes"]), None, None),
        "dim_diagnosis_cluster": (dims.diagnosis_clusters(raw["icd10_codes"]), None, None),
        "dim_state_geography": (dims.geography_dim(raw["gpci_localities"]), None, None),
        "fact_specialty_utilization": (sp.specialty_fact(geo), None, ["specialty", "code"]),
    })
    signals = read_run(spark, out, "dim_procedure_signal", run_id)
    clusters = read_run(spark, out, "dim_diagnosis_cluster", run_id)
    geography = read_run(spark, out, "dim_state_geography", run_id)
    fact = read_run(spark, out, "fact_specialty_utilization", run_id)
    publish(sp.market_dynamics(fact, geo), out, "specialty_market_dynamics", run_id)
    dyn = read_run(spark, out, "specialty_market_dynamics", run_id)
    activity = sp.specialty_activity(fact)
    intensity = sp.economic_intensity(activity)
    scores = sp.cluster_score(spark, fact, signals, clusters, dyn)
    matrix = sp.opportunity_matrix(scores)
    proxy = sp.monitoring_proxy(fact, signals, clusters)
    fit = sp.interaction_model_fit(proxy)
    gk = sp.gatekeepers(spark, dyn, signals, clusters)
    geo_opp = sp.geographic_opportunity(fact, geography)
    drugs = sp.drug_intensity(fact, signals)
    pareto = sp.drug_pareto(drugs)
    refill = sp.refill_velocity(geo, dims.code_master(raw["hcpcs_codes"]))
    split = sp.site_of_care_split(fact)
    mon = sp.monitoring_intensity(fact, signals)
    anes = dims.anesthesia_by_state(raw["anes_factors"], raw["gpci_localities"])
    tables = {
        "specialty_activity_summary": activity,
        "specialty_economic_intensity": intensity,
        "specialty_top_procedures": sp.specialty_top_procedures(fact, signals),
        "specialty_market_concentration": sp.market_concentration(dyn, signals),
        "chronic_interaction_density": sp.chronic_density(dyn),
        "monitoring_procedure_intensity": mon,
        "facility_vs_office_split": split,
        "geographic_market_opportunity": geo_opp,
        "part_b_drug_intensity": drugs,
        "dme_supply_refill_metrics": refill,
        "surgical_economic_metrics": sp.anesthesia_economics(geo, anes),
        "disease_state_icd_coverage": sp.icd_coverage(clusters),
        "master_evidence_hub": sp.evidence_hub(spark, fact, signals, clusters),
        "condition_deep_dive": sp.condition_deep_dive(spark, fact, signals, clusters, dyn),
        "opportunity_scoring": scores,
        "global_opportunity_matrix": matrix,
        "condition_monitoring_proxy": proxy,
        "interaction_model_fit": fit,
        "specialty_gatekeepers": gk,
        "disease_procedure_bridge": sp.disease_procedure_bridge(spark, fact, signals, clusters),
        "summary_intensity_leaderboard": rp.intensity_leaderboard(intensity),
        "summary_state_spend_ranking": rp.state_spend_ranking(geo_opp),
        "summary_interaction_leaderboard": rp.interaction_leaderboard(fit),
        "summary_gatekeeper_leaderboard": rp.gatekeeper_leaderboard(gk),
        "summary_gatekeeper_reach": rp.gatekeeper_reach(gk),
        "summary_monitoring_leaderboard": rp.monitoring_leaderboard(mon),
        "summary_refill_leaderboard": rp.refill_leaderboard(refill),
        "summary_drug_pareto": pareto,
        "summary_site_benchmarks": rp.site_benchmarks(spark, split),
        "summary_site_mix_detail": rp.site_mix_detail(split),
        "summary_narratives": narratives(spark, fact, signals, clusters, dyn, geography, geo,
                                         raw["hcpcs_codes"]),
    }
    return _write_all(spark, out, tables, run_id)


def _cut(df: DataFrame) -> DataFrame:
    """A small mart computed once and checkpointed to the cluster's checkpoint
    folder, so the narratives that share it neither recompute it nor carry
    (and re-analyse) its whole plan."""
    return df.checkpoint(eager=True)


def _cut_all(builders: dict[str, Callable[[], DataFrame]], parallel: int = 8) -> dict[str, DataFrame]:
    """Build and checkpoint independent marts from driver threads, so their
    small jobs run side by side."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(builders)))) as pool:
        futures = {name: pool.submit(lambda b=b: _cut(b())) for name, b in builders.items()}
        return {name: f.result() for name, f in futures.items()}


def narratives(spark, fact, signals, clusters, dyn, geography, geo, hcpcs) -> DataFrame:
    """Every one-row narrative over the specialty marts.

    The marts read here are bounded by the specialty, code and state
    universe; each is built once and checkpointed before the eleven one-row
    reports that pick facts from them.
    """
    checkpoint_dir(spark)
    first = _cut_all({
        "activity": lambda: sp.specialty_activity(fact),
        "matrix": lambda: sp.opportunity_matrix(sp.cluster_score(spark, fact, signals, clusters, dyn)),
        "proxy": lambda: sp.monitoring_proxy(fact, signals, clusters),
        "gk": lambda: sp.gatekeepers(spark, dyn, signals, clusters),
        "geo_opp": lambda: sp.geographic_opportunity(fact, geography),
        "drugs": lambda: sp.drug_intensity(fact, signals),
        "refill": lambda: sp.refill_velocity(geo, dims.code_master(hcpcs)),
        "split": lambda: sp.site_of_care_split(fact),
        "mon": lambda: sp.monitoring_intensity(fact, signals),
        "concentration": lambda: sp.market_concentration(dyn, signals),
    })
    second = _cut_all({
        "intensity": lambda: sp.economic_intensity(first["activity"]),
        "fit": lambda: sp.interaction_model_fit(first["proxy"]),
    })
    activity, matrix, proxy, gk = first["activity"], first["matrix"], first["proxy"], first["gk"]
    geo_opp, drugs, refill, split = first["geo_opp"], first["drugs"], first["refill"], first["split"]
    mon, concentration = first["mon"], first["concentration"]
    intensity, fit = second["intensity"], second["fit"]
    return rp.specialty_narratives(
        rp.market_overview(matrix, fit),
        rp.monitoring_insight(mon, proxy),
        rp.dominance_insight(concentration),
        rp.business_model_insight(fit, refill, gk),
        rp.intensity_insight(intensity, activity),
        rp.site_mix_insight(split),
        rp.drug_supply_insight(drugs, refill),
        rp.pareto_insight(sp.drug_pareto(drugs)),
        rp.geography_insight(geo_opp),
        rp.market_structure_insight(matrix, intensity),
        rp.gatekeeper_insight(gk, geo_opp))
