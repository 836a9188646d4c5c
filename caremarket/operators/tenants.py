"""Conditions of many tenants matched to the shared claims in one pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremarket.functions.codes import codes_in_ranges, norm_code
from caremarket.functions.measures import clean, ratio, rnd
from caremarket.operators.facts import MONEY_SUM, QTY_SUM, code_totals, hospital_totals
from caremarket.sources.staging import state_rows

#: The list of a condition that names a source's codes.
LISTS = {"CMS_GEO": "hcpcs_codes", "CMS_DME": "dme_codes", "CMS_HOSPITAL_OP": "apc_codes", "CMS_HOSPITAL_INPT": "drg_codes"}
CONDITION = ["tenant_id", "condition_name"]


def tenant_registry(requests: DataFrame) -> DataFrame:
    """One row per tenant and condition: of the submissions of a name (case and padding ignored) the first stands."""
    def codes(column: str):
        return F.coalesce(F.array_distinct(F.filter(F.transform(column, norm_code), lambda c: c != "")), F.array().cast("array<string>"))
    rules = F.struct(F.trim("condition_name").alias("condition_name"), F.coalesce("tier", F.lit(2)).alias("tier"),
                     clean("body_system").alias("body_system"), clean("b2b_target").alias("b2b_target"),
                     norm_code("hcpcs_range_start").alias("range_start"), norm_code("hcpcs_range_end").alias("range_end"),
                     *(codes(c).alias(c) for c in LISTS.values()))
    named = requests.where(clean("condition_name").isNotNull() & F.col("tenant_id").isNotNull())
    return (named.groupBy("tenant_id", F.lower(F.trim("condition_name")).alias("name"))
            .agg(F.min_by(rules, F.struct("requested_at", "request_id")).alias("c")).select("tenant_id", "c.*"))


def shared_totals(geo: DataFrame, dme: DataFrame, hospital: DataFrame) -> DataFrame:
    """Claims of all four sources summed per state and code: what every tenant's conditions are matched to."""
    parts = {"CMS_GEO": code_totals(state_rows(geo)), "CMS_DME": code_totals(dme, "months"),
             "CMS_HOSPITAL_OP": hospital_totals(hospital, "OUTPATIENT"), "CMS_HOSPITAL_INPT": hospital_totals(hospital, "INPATIENT")}
    return reduce(DataFrame.unionByName, (
        t.select(F.lit(source).alias("source"), "state", "code", F.col("benes").cast("bigint").alias("benes"),
                 F.col("services").cast(QTY_SUM).alias("services"), F.col("allowed").cast(MONEY_SUM).alias("allowed"),
                 F.col("payment").cast(MONEY_SUM).alias("payment")) for source, t in parts.items()))


def tenant_fact(registry: DataFrame, totals: DataFrame) -> DataFrame:
    """Claims of each tenant's conditions by source, state and code.

    Listed codes match by equality. Each different range is compared with the
    different procedure codes once, however many tenants name it.
    """
    def of(source: str, column: str):
        return F.transform(column, lambda code: F.struct(F.lit(source).alias("source"), code.alias("code")))
    listed = F.explode(F.flatten(F.array(*(of(*rule) for rule in LISTS.items()))))
    ranges = codes_in_ranges(totals.where(F.col("source") == "CMS_GEO"), registry)
    pairs = (registry.select(*CONDITION, listed.alias("l")).select(*CONDITION, "l.*")
             .unionByName(registry.join(ranges, ["range_start", "range_end"]).select(*CONDITION, F.lit("CMS_GEO").alias("source"), "code"))
             .distinct())
    return pairs.join(totals, ["source", "code"]).select(*CONDITION, "source", "state", "code", "benes", "services", "allowed", "payment")


def tenant_market(registry: DataFrame, fact: DataFrame) -> DataFrame:
    """Each tenant's conditions with their totals and their score among that tenant's own conditions."""
    sums = fact.groupBy(*CONDITION).agg(
        F.countDistinct("source").alias("sources"), F.sum("benes").cast("bigint").alias("benes"),
        *(F.sum(c).cast("double").alias(c) for c in ("services", "allowed", "payment")))
    own = Window.partitionBy("tenant_id")
    score = (40 * ratio("benes", F.max("benes").over(own)) + 40 * ratio("allowed", F.max("allowed").over(own))
             + 20 * (4 - F.col("tier")))
    return registry.select(*CONDITION, "tier").join(sums, CONDITION, "left").select(
        *CONDITION, F.col("tier").cast("bigint").alias("tier"), F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"),
        "benes", "services", "allowed", "payment", rnd(score, 1).alias("score"))
