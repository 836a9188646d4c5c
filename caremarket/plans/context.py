"""Shared inputs of one run: raw tables, staged tables, registry, fact.

``Warehouse`` builds each input lazily, once, from a folder of raw tables, so
a report that needs the fact, the registry and a dimension stages each raw
table a single time inside one plan.  Nothing is collected: every attribute is
a DataFrame.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremarket.operators import copd
from caremarket.operators import dimensions as dims
from caremarket.operators.facts import unified_fact
from caremarket.plans.store import new_run_id, publish, read_latest
from caremarket.session import checkpoint_dir, folder_version
from caremarket.sources import staging
from caremarket.sources.registry import register_conditions, with_hospital_groups
from caremarket.sources.tables import RawTables


# How each claim table is staged, partitioned and sorted. Files hold ranges of codes; the last
# column spreads a frequent code over several.
STAGED = {
    "stg_geo_services": (lambda raw: staging.stage_geo_services(raw["geo_services"]), ["geo_level"], ["code", "state"]),
    "stg_geo_services_prior": (lambda raw: staging.stage_geo_services(raw["geo_services_prior"]), ["geo_level"], ["code", "state"]),
    "stg_dme_referrals": (lambda raw: staging.stage_dme_referrals(raw["dme_referrals"]), None, ["code", "npi"]),
    "stg_hospital_claims": (lambda raw: staging.stage_hospital_claims(raw["inpatient_drg"], raw["outpatient_apc"]),
                            ["setting"], ["group_code", "ccn"]),
}

_OPEN: dict[tuple[str, str], "Warehouse"] = {}


class Warehouse:
    @classmethod
    def of(cls, spark: SparkSession, base: str) -> "Warehouse":
        """The session's warehouse over ``base``, shared by its reports.

        Claim tables are staged once per version of the raw files, typed and
        sorted by code, under the checkpoint folder, and reports read that: a
        code or level filter reaches the scan. Aggregated facts are kept in
        memory (spilling to disk). When a raw file changes, the next report
        stages and aggregates anew.
        """
        key = (spark.sparkContext.applicationId, base.rstrip("/"))
        version = folder_version(spark, base)
        if key not in _OPEN or _OPEN[key].version != version:
            cls.release(spark, base)
            tag = hashlib.sha1(f"{key[1]}\n{version}".encode()).hexdigest()[:16]
            _OPEN[key] = cls(spark, base, f"{checkpoint_dir(spark).rstrip('/')}/staged/{tag}", version)
        return _OPEN[key]

    @classmethod
    def release(cls, spark: SparkSession, base: str) -> None:
        w = _OPEN.pop((spark.sparkContext.applicationId, base.rstrip("/")), None)
        if w is not None:
            for name in ("registry", "fact", "spec_fact", "lung_services", "oxygen"):
                if name in w.__dict__:
                    w.__dict__[name].unpersist()

    def __init__(self, spark: SparkSession, base: str, store: str | None = None, version: str | None = None):
        self.spark = spark
        self.base = base
        self.store = store
        self.version = version  # of the raw files, where this warehouse fills its own store
        self.raw = RawTables(spark, base)
        self._settings: dict = {}

    @classmethod
    def from_store(cls, spark: SparkSession, base: str, store: str) -> "Warehouse":
        """A warehouse whose staged tables and registry come from a build's store.

        The stored staged tables are partitioned by level or setting and
        sorted by code, so a report's level and code filters prune partitions
        and row groups instead of re-staging the raw text files; any table the
        store lacks is staged from ``base`` as usual.
        """
        return cls(spark, base, store)

    def _stored(self, name: str) -> DataFrame | None:
        if self.store is None:
            return None
        stored = read_latest(self.spark, self.store, name)
        if stored is None and self.version is not None and name in STAGED:
            stage, partition_by, sort_by = STAGED[name]
            publish(stage(self.raw), self.store, name, new_run_id(), partition_by, sort_by, by_range=True)
            stored = read_latest(self.spark, self.store, name)
        return stored

    # staged inputs: reports reach these only through a level or code filter,
    # so blank raw rows need no separate test and scans keep column pruning
    @cached_property
    def geo(self) -> DataFrame:
        stored = self._stored("stg_geo_services")
        if stored is not None:
            return stored.select(*staging.GEO_COLUMNS, "geo_desc")
        return staging.stage_geo_services(self.raw["geo_services"], drop_blank=False)

    @cached_property
    def geo_prior(self) -> DataFrame:
        """The geography release of the year before."""
        stored = self._stored("stg_geo_services_prior")
        if stored is not None:
            return stored.select(*staging.GEO_COLUMNS, "geo_desc")
        return staging.stage_geo_services(self.raw["geo_services_prior"], drop_blank=False)

    @cached_property
    def geo_national(self) -> DataFrame:
        return staging.national(self.geo)

    @cached_property
    def geo_state(self) -> DataFrame:
        return staging.state_rows(self.geo)

    @cached_property
    def dme(self) -> DataFrame:
        stored = self._stored("stg_dme_referrals")
        if stored is not None:
            return stored
        return staging.stage_dme_referrals(self.raw["dme_referrals"], drop_blank=False)

    @cached_property
    def hospital(self) -> DataFrame:
        stored = self._stored("stg_hospital_claims")
        if stored is not None:
            return stored.select("setting", "ccn", "state", "group_code", "description", "benes",
                                 "services", "avg_allowed", "avg_payment")
        return staging.stage_hospital_claims(self.raw["inpatient_drg"], self.raw["outpatient_apc"],
                                             drop_blank=False)

    @cached_property
    def registry(self) -> DataFrame:
        # A curated list of conditions, read by every fact branch: kept in
        # memory so its small numbering windows run once per report.
        stored = self._stored("dim_condition_registry")
        if stored is not None:
            return with_hospital_groups(stored).persist()
        return register_conditions(self.raw["condition_requests"]).persist()

    # dimensions
    @cached_property
    def geography(self) -> DataFrame:
        return dims.geography_dim(self.raw["gpci_localities"])

    @cached_property
    def procedures(self) -> DataFrame:
        return dims.procedure_lookup(self.raw["hcpcs_codes"])

    @cached_property
    def signals(self) -> DataFrame:
        return dims.procedure_signals(self.raw["hcpcs_codes"])

    @cached_property
    def clusters(self) -> DataFrame:
        return dims.diagnosis_clusters(self.raw["icd10_codes"])

    @cached_property
    def master(self) -> DataFrame:
        return dims.code_master(self.raw["hcpcs_codes"])

    # rows of the lung study, for the report that reads them in several ways
    @cached_property
    def lung_services(self) -> DataFrame:
        return (self.geo_national.where(F.col("code").isin(copd.LUNG_TESTS + copd.OFFICE_VISITS))
                .select("code", "place", "benes", "services", "avg_allowed", "avg_submitted")
                .persist(StorageLevel.MEMORY_AND_DISK))

    @cached_property
    def oxygen(self) -> DataFrame:
        return (self.dme.where(F.col("code").isin(copd.OXYGEN))
                .select("code", "npi", "specialty", "ruca_category", "benes", "claims", "months",
                        "avg_allowed", "avg_submitted", "avg_payment").persist(StorageLevel.MEMORY_AND_DISK))

    # facts
    @cached_property
    def spec_fact(self) -> DataFrame:
        from caremarket.operators.specialty import specialty_fact
        return specialty_fact(self.geo).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def dynamics(self) -> DataFrame:
        from caremarket.operators.specialty import market_dynamics
        return market_dynamics(self.spec_fact, self.geo)

    @cached_property
    def fact(self) -> DataFrame:
        # Aggregated to source x state x code x condition: bounded by the code
        # and state universe, not by claim volume, so it is cheap to keep.
        return unified_fact(self.geo, self.dme, self.hospital, self.registry).persist(
            StorageLevel.MEMORY_AND_DISK)

    def setting(self, condition: str, column: str, default):
        """One registry value of one condition (a study parameter such as the
        COPD office-visit share), read as a scalar from the curated registry;
        ``default`` when the condition is not registered."""
        key = condition.strip().lower()
        if (condition, column) not in self._settings:
            row = (self.registry.where(F.lower(F.trim("condition_name")) == key)
                   .select(column).first())
            value = row[0] if row is not None and row[0] is not None else default
            self._settings[(condition, column)] = value
        return self._settings[(condition, column)]
