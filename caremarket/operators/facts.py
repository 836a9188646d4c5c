"""The condition utilization fact: one row per source, state, code and condition.

Each source branch first aggregates its claim rows per (state, code) — a
partial, map-side aggregate, so a hot code such as a common device is
combined inside every task before the shuffle — and only then joins the
small registry (or code-to-condition pairs) on the code, reading the
aggregate once.  The join is an equi-join whose small
side Spark may broadcast after checking its size at run time (AQE), with a
sort-merge join beyond that size.  A code may count for several conditions;
totals are therefore not additive across conditions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremarket.functions.codes import attach_conditions
from caremarket.functions.measures import wsum
from caremarket.sources.registry import active
from caremarket.sources.staging import state_rows

FACT_COLUMNS = ["source", "state", "code", "condition_name", "tier", "body_system", "b2b_target",
                "benes", "services", "providers", "allowed", "payment"]

CONDITION_ATTRS = ["condition_name", "tier", "body_system", "b2b_target"]

# The fact keeps exact decimals so that every later sum is independent of
# partitioning; ``as_reported`` turns the measures into doubles for output.
QTY_SUM = "decimal(24,1)"
MONEY_SUM = "decimal(38,10)"


def as_reported(fact: DataFrame) -> DataFrame:
    """The fact with services, allowed and payment as doubles."""
    return fact.select(*[F.col(c).cast("double").alias(c) if c in ("services", "allowed", "payment")
                         else F.col(c) for c in FACT_COLUMNS])


def code_totals(rows: DataFrame, quantity: str = "services") -> DataFrame:
    """Staged claim rows summed per state and code; NULL without values."""
    return rows.groupBy("state", "code").agg(
        F.sum("benes").alias("benes"), F.sum(quantity).alias("services"),
        *([F.sum("providers").alias("providers")] if "providers" in rows.columns else []),
        wsum(quantity, "avg_allowed").alias("allowed"), wsum(quantity, "avg_payment").alias("payment"))


def _finish(agg: DataFrame, pairs: DataFrame | None, source: str, with_providers: bool) -> DataFrame:
    joined = agg if pairs is None else agg.join(pairs.select("code", *CONDITION_ATTRS), "code")
    return joined.select(
        F.lit(source).alias("source"), "state", "code", *CONDITION_ATTRS,
        F.col("benes").cast("bigint").alias("benes"),
        F.col("services").cast(QTY_SUM).alias("services"),
        (F.col("providers").cast("bigint") if with_providers else F.lit(None).cast("bigint"))
        .alias("providers"),
        F.col("allowed").cast(MONEY_SUM).alias("allowed"),
        F.col("payment").cast(MONEY_SUM).alias("payment"),
    )


def geo_facts(geo: DataFrame, registry: DataFrame, source: str = "CMS_GEO") -> DataFrame:
    """State geo-service rows whose code is in a condition's range or exact list."""
    agg = code_totals(state_rows(geo))
    reg = active(registry).filter(F.col("has_geo_source"))
    return _finish(attach_conditions(agg, reg, keep=CONDITION_ATTRS), None, source, with_providers=True)


def dme_facts(dme: DataFrame, registry: DataFrame, source: str = "CMS_DME") -> DataFrame:
    """Equipment rows whose code is in the DME list of a DME-flagged condition."""
    agg = code_totals(dme, "months")
    reg = active(registry).filter(F.col("has_dme_source"))
    # array_distinct keeps one pair per code and condition without a shuffle.
    pairs = reg.withColumn("code", F.explode(F.array_distinct(
        F.transform("dme_codes", lambda x: F.upper(F.trim(x))))))
    return _finish(agg, pairs, source, with_providers=False)


def hospital_totals(hospital: DataFrame, setting: str) -> DataFrame:
    """:func:`code_totals` of the hospital claims of one setting, by DRG or APC."""
    return code_totals(hospital.filter(F.col("setting") == setting).withColumnRenamed("group_code", "code"))


def outpatient_facts(hospital: DataFrame, registry: DataFrame,
                     source: str = "CMS_HOSPITAL_OP") -> DataFrame:
    """Outpatient APC rows whose APC is in a hospital-flagged condition's range or list."""
    agg = hospital_totals(hospital, "OUTPATIENT")
    reg = active(registry).filter(F.col("has_hospital_source"))
    matched = attach_conditions(agg, reg, extra_list="apc_codes", keep=CONDITION_ATTRS)
    return _finish(matched, None, source, with_providers=False)


def inpatient_facts(hospital: DataFrame, registry: DataFrame,
                    source: str = "CMS_HOSPITAL_INPT") -> DataFrame:
    """Inpatient rows whose DRG is in a hospital-flagged condition's list.

    Discharges stand for beneficiaries and services; the average total
    payment is the allowed amount.
    """
    agg = hospital_totals(hospital, "INPATIENT")
    reg = active(registry).filter(F.col("has_hospital_source"))
    pairs = reg.withColumn("code", F.explode(F.array_distinct("drg_codes")))
    return _finish(agg, pairs, source, with_providers=False)


def unified_fact(geo: DataFrame, dme: DataFrame, hospital: DataFrame,
                 registry: DataFrame) -> DataFrame:
    """Bag union of the four source branches, in ``FACT_COLUMNS`` order."""
    parts = [geo_facts(geo, registry), dme_facts(dme, registry),
             outpatient_facts(hospital, registry), inpatient_facts(hospital, registry)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*FACT_COLUMNS)
