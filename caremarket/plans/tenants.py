"""Registry, fact and marts of every tenant, stored apart so that one can be built again alone."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremarket.operators import tenants
from caremarket.plans.context import Warehouse
from caremarket.plans.store import finished_runs, new_run_id, publish, read_run, table_root
from caremarket.sources.tables import read_raw

BUILDS = "tenant_builds"
PARTITION = ["tenant_id"]


def build_tenant_markets(spark: SparkSession, base: str, out: str, only: Collection[int] | None = None) -> DataFrame:
    """Build the tables of all tenants, or of ``only`` some, and return everyone's market table.

    Every table has a folder for each tenant and build. A build adds folders for
    its tenants and touches no others; readers take each tenant's newest build
    that finished, so one that broke off changes nothing.
    """
    run_id, requests = new_run_id(), read_raw(spark, base, "tenant_conditions")
    if only is not None:
        requests = requests.where(F.col("tenant_id").isin(list(only)))
    w = Warehouse.of(spark, base)
    publish(tenants.tenant_registry(requests), out, "tenant_registry", run_id, PARTITION)
    registry = read_run(spark, out, "tenant_registry", run_id)
    # Rebalancing writes few files for each tenant, and splits a large tenant's.
    fact = tenants.tenant_fact(registry, tenants.shared_totals(w.geo, w.dme, w.hospital)).hint("rebalance", *PARTITION)
    publish(fact, out, "tenant_fact", run_id, PARTITION, ["condition_name", "code"])
    publish(tenants.tenant_market(registry, read_run(spark, out, "tenant_fact", run_id)), out, "tenant_market", run_id, PARTITION)
    built = registry.select("tenant_id").distinct()
    if only is not None:  # also those that have no conditions left
        built = spark.createDataFrame([(int(t),) for t in only], "tenant_id long")
    publish(built.select(F.col("tenant_id").cast("long"), F.lit(run_id).alias("run")), out, BUILDS, run_id)
    return read_tenants(spark, out, "tenant_market")


def read_tenants(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One table of all tenants, each from its newest finished build."""
    newest = (spark.read.parquet(*(f"{table_root(out, BUILDS)}/{run}" for run in finished_runs(spark, out, BUILDS)))
              .groupBy("tenant_id").agg(F.max("run").alias("run")))
    needed = [r.run for r in newest.select("run").distinct().collect()]
    root = table_root(out, name)
    table = spark.read.option("basePath", root).parquet(*(f"{root}/run={run}" for run in needed))
    columns = [c for c in table.columns if c not in ("run", "tenant_id")]
    return (table.withColumn("tenant_id", F.col("tenant_id").cast("long")).join(newest, ["tenant_id", "run"], "left_semi")
            .select("tenant_id", *columns))
