"""Condition marts over the unified fact.

The fact is already aggregated to source x state x code x condition, so these
are small second-level aggregates.  Windows without a partition key
(``Window.partitionBy()``) only ever run on per-condition results, a bounded
set of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremarket.functions.measures import band, clean, dbl, lsum, ratio, rnd, tcast
from caremarket.functions.states import to_postal

def totals() -> list:
    """benes, services, allowed and payment sums (NULL when all inputs are NULL)."""
    return [F.sum("benes").cast("bigint").alias("benes"),
            F.sum("services").cast("double").alias("services"),
            F.sum("allowed").cast("double").alias("allowed"),
            F.sum("payment").cast("double").alias("payment")]


def opportunity_score(fact: DataFrame, reach_weight: float = 40.0, spend_weight: float = 40.0,
                      tier_weight: float = 20.0) -> DataFrame:
    """Score per condition: reach and spend against the largest condition, plus tier.

    ``round(40 * benes / max benes + 40 * allowed / max allowed + 20 * (4 - tier), 1)``;
    NULL when a maximum is 0 or NULL.  With these weights the score can reach
    140, since tier 1 alone earns 60 points.
    """
    per = fact.groupBy("condition_name", "tier").agg(
        lsum("benes").alias("benes"), F.sum("allowed").cast("double").alias("allowed"))
    everything = Window.partitionBy()
    mb = F.max("benes").over(everything)
    ma = F.max("allowed").over(everything)
    score = (F.lit(reach_weight) * ratio("benes", mb) + F.lit(spend_weight) * ratio("allowed", ma)
             + F.lit(tier_weight) * (F.lit(4) - F.col("tier")))
    return per.select("condition_name", "tier", "benes", dbl("allowed").alias("allowed"),
                      rnd(score, 1).alias("score"))


def condition_summary(fact: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """National summary per condition with score, reach and per-patient ratios."""
    scores = opportunity_score(fact) if scores is None else scores
    per = fact.groupBy("condition_name").agg(
        F.first("body_system", ignorenulls=True).alias("body_system"),
        F.first("tier", ignorenulls=True).alias("tier"),
        F.first("b2b_target", ignorenulls=True).alias("b2b_target"),
        F.countDistinct("source").alias("sources"),
        F.countDistinct("state").alias("states"),
        *totals())
    return (per.join(scores.select("condition_name", "score"), "condition_name", "left")
            .select("condition_name", "body_system", F.col("tier").cast("bigint").alias("tier"),
                    "b2b_target", "score",
                    F.col("sources").cast("bigint").alias("sources"),
                    F.col("states").cast("bigint").alias("states"),
                    "benes", "services", "allowed", "payment",
                    rnd(ratio("allowed", "benes"), 2).alias("allowed_per_patient"),
                    rnd(ratio("services", "benes"), 2).alias("services_per_patient")))


def condition_sources(fact: DataFrame) -> DataFrame:
    """Four totals per condition and data source."""
    return fact.groupBy("condition_name", "source").agg(*totals())


def condition_states(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Per condition and state: totals, allowed per patient, the state's tier and GPCI.

    ``geography`` has one row per state, so the left join cannot change a sum.
    """
    per = fact.groupBy("condition_name", "state").agg(*totals())
    geo = geography.select("state", "cost_tier", "gpci")
    return (per.join(geo, per["state"].eqNullSafe(geo["state"]) & per["state"].isNotNull(), "left")
            .select("condition_name", per["state"].alias("state"), "cost_tier", "gpci",
                    "benes", "services", "allowed", "payment",
                    rnd(ratio("allowed", "benes"), 2).alias("allowed_per_patient")))


def condition_localities(states: DataFrame, gpci: DataFrame) -> DataFrame:
    """``condition_states`` with a row for each payment locality of the state and its own cost index and tier.

    The totals are the state's and stand on each of its rows: don't add them up
    over localities. A state without localities keeps one row.
    """
    index = tcast(clean("pw_gpci_with_floor"), "decimal(18,9)")
    localities = gpci.where(clean("state").isNotNull()).select(
        to_postal("state").alias("of"), clean("mac").alias("mac"), clean("locality_number").alias("locality_number"),
        clean("locality_name").alias("locality_name"), index.cast("double").alias("gpci"),
        band(index, [(1.1, "High"), (1.0, "Average")], "Low").alias("cost_tier"))
    return states.drop("gpci", "cost_tier").join(localities, F.col("state") == F.col("of"), "left").select(
        "condition_name", "state", "mac", "locality_number", "locality_name", "gpci", "cost_tier",
        "benes", "services", "allowed", "payment", "allowed_per_patient")


def condition_procedures(fact: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per condition, code and source: volume, allowed and weighted rate.

    ``procedures`` holds one row per code (description, category); a code it
    lacks is labelled as an inpatient DRG.
    """
    per = fact.groupBy("condition_name", "code", "source").agg(
        F.sum("benes").cast("bigint").alias("benes"),
        F.sum("services").cast("double").alias("services"),
        F.sum("allowed").cast("double").alias("allowed"))
    p = procedures.select("code", F.col("description").alias("_d"),
                          F.col("category").alias("_c"), F.lit(True).alias("_known"))
    j = per.join(p, "code", "left")
    return j.select(
        "condition_name", "code", "source",
        F.when(F.col("_known").isNull(), F.concat(F.lit("Inpatient DRG "), F.col("code")))
        .otherwise(F.col("_d")).alias("description"),
        F.when(F.col("_known").isNull(), F.lit("Hospital Inpatient"))
        .otherwise(F.col("_c")).alias("category"),
        "benes", "services", "allowed",
        rnd(ratio("allowed", "services"), 2).alias("weighted_rate"))


def executive_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline counts and totals over the whole fact."""
    return fact.agg(
        F.countDistinct("condition_name").cast("bigint").alias("conditions"),
        F.countDistinct("state").cast("bigint").alias("states"),
        F.countDistinct("code").cast("bigint").alias("codes"),
        F.countDistinct("source").cast("bigint").alias("sources"),
        F.sum("benes").cast("bigint").alias("benes"),
        F.sum("allowed").cast("double").alias("allowed"),
        F.sum("payment").cast("double").alias("payment"))


def top_states(states: DataFrame, k: int | None = None) -> DataFrame:
    """States ranked by allowed spend within each condition (row number, ties by state)."""
    w = Window.partitionBy("condition_name").orderBy(
        F.col("allowed").desc_nulls_last(), F.col("state").asc_nulls_last())
    out = states.select("condition_name", "state", "allowed", "benes",
                        F.row_number().over(w).cast("int").alias("rank"))
    return out if k is None else out.where(F.col("rank") <= k)
