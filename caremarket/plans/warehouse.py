"""The whole warehouse in one job: registry, dimensions, fact, provenance, marts, views and their catalogue."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremarket.operators import dimensions as dims
from caremarket.operators.facts import unified_fact
from caremarket.plans.context import Warehouse
from caremarket.plans.jobs import MART_VIEWS, condition_marts, publish_all
from caremarket.plans.store import new_run_id, publish, read_latest, read_run
from caremarket.session import folder_version
from caremarket.sources.provenance import append_provenance
from caremarket.sources.registry import register_conditions

PROGRESS = "warehouse_progress"
PROGRESS_SCHEMA = "version string, stage string, name string, run string"

#: Kinds of stored objects by the start of their name.
CATEGORIES = {"dim_": "Dimensional Table", "fact_": "Core Fact", "mat_": "Materialized Table"}


class Build:
    """One build of the warehouse: which stages are done, and the run of every table they stored.

    The record is written after each stage. A build that stopped goes on behind
    its last finished stage, unless the raw files have changed since; after a
    finished one, the next build starts anew.
    """

    def __init__(self, spark: SparkSession, base: str, out: str):
        self.spark, self.base, self.out = spark, base, out
        self.version = folder_version(spark, base)
        self.inputs = Warehouse.of(spark, base)
        last = read_latest(spark, out, PROGRESS)
        rows = [] if last is None else [tuple(r) for r in last.collect()]
        stopped = rows and rows[0][0] == self.version and {r[1] for r in rows} != set(STAGES)
        self.done: list[tuple[str, str, str, str]] = rows if stopped else []

    def run(self, stage: str) -> None:
        if any(r[1] == stage for r in self.done):
            return
        run_id, tables = new_run_id(), STAGES[stage](self)
        publish_all(self.out, run_id, {name: (df, None, None) for name, df in tables.items()})
        self.done += [(self.version, stage, name, run_id) for name in tables]
        publish(self.spark.createDataFrame(self.done, PROGRESS_SCHEMA), self.out, PROGRESS, new_run_id())

    def table(self, name: str) -> DataFrame:
        return read_run(self.spark, self.out, name, next(r[3] for r in self.done if r[2] == name))


def _registry(build: Build) -> dict[str, DataFrame]:
    stored = read_latest(build.spark, build.out, "dim_condition_registry")
    return {"dim_condition_registry": register_conditions(build.inputs.raw["condition_requests"], stored)}


def _dimensions(build: Build) -> dict[str, DataFrame]:
    raw, registry = build.inputs.raw, build.table("dim_condition_registry")
    return {"dim_diagnosis": dims.diagnosis_dim(raw["icd10_codes"], registry),
            "dim_procedure": dims.procedure_dim(raw["hcpcs_codes"], registry),
            "dim_specialty": dims.specialty_dim(raw["providers"]), "dim_geography": dims.geography_dim(raw["gpci_localities"])}


def _fact(build: Build) -> dict[str, DataFrame]:
    w = build.inputs
    return {"fact_utilization_unified": unified_fact(w.geo, w.dme, w.hospital, build.table("dim_condition_registry"))}


def _provenance(build: Build) -> dict[str, DataFrame]:
    return {"data_provenance": append_provenance(build.spark, build.inputs.raw["provenance_log"], f"{build.out}/provenance_log")}


def _marts(build: Build) -> dict[str, DataFrame]:
    return condition_marts(build.table("fact_utilization_unified"), build.table("dim_geography"),
                           dims.procedure_lookup(build.inputs.raw["hcpcs_codes"]))


#: In this order: each stage reads what earlier ones stored.
STAGES: dict[str, Callable[[Build], dict[str, DataFrame]]] = {
    "registry": _registry, "dimensions": _dimensions, "fact": _fact, "provenance": _provenance, "marts": _marts}


def prepare_warehouse(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Build every table of the warehouse under ``out``, define the mart views and list all objects with their rows."""
    build = Build(spark, base, out)
    for stage in STAGES:
        build.run(stage)
    objects = {name: ("table", build.table(name)) for *_, name, _ in build.done}
    for mart, view in MART_VIEWS.items():
        objects[mart][1].createOrReplaceTempView(view)
        objects[view] = ("view", spark.table(view))
    return _catalogue(objects)


def _catalogue(objects: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    counted = reduce(DataFrame.unionByName, (
        df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "rows")
        for name, (kind, df) in objects.items()))
    category = F.when(F.col("object_type") == "view", "Analytical View").otherwise("Derived Table")
    for start, label in CATEGORIES.items():
        category = F.when(F.col("object_name").startswith(start), label).otherwise(category)
    return counted.select("object_name", "object_type", category.alias("category"), "rows").withColumn(
        "category_objects", F.count("*").over(Window.partitionBy("category")))
