"""Two yearly releases of the geography file side by side, and what the change from one to the other adds up to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremarket.functions.codes import attach_conditions
from caremarket.functions.measures import pct, ratio, rnd
from caremarket.operators.facts import MONEY_SUM, QTY_SUM, geo_facts
from caremarket.sources.registry import active
from caremarket.sources.staging import state_rows

#: Additive measures of the geography rows and the types of their sums.
MEASURES: dict[str, tuple[str, str]] = {
    "benes": ("benes", "bigint"), "services": ("services", QTY_SUM), "providers": ("providers", "bigint"),
    "allowed": ("services * avg_allowed", MONEY_SUM), "payment": ("services * avg_payment", MONEY_SUM)}
SUMS = ["rows", *MEASURES, *(f"n_{m}" for m in MEASURES)]


def underserved_demand(geo: DataFrame, prior: DataFrame, registry: DataFrame) -> DataFrame:
    """Conditions whose patients grow from the prior release while their spending per patient stays below average.

    Each release is matched to the conditions by itself, so a code that only one
    of them has counts there. Every active condition has a row.
    """
    now = geo_facts(geo, registry).groupBy("condition_name").agg(F.sum("benes").alias("benes"), F.sum("allowed").alias("allowed"))
    then = geo_facts(prior, registry).groupBy("condition_name").agg(F.sum("benes").alias("prior_benes"))
    per = (active(registry).select("condition_name", "tier").join(now, "condition_name", "left").join(then, "condition_name", "left")
           .withColumn("each", ratio("allowed", "benes")))
    average = F.avg("each").over(Window.partitionBy())  # over one row for each condition
    return per.select(
        "condition_name", F.col("tier").cast("bigint").alias("tier"), "prior_benes", "benes",
        pct(F.col("benes") - F.col("prior_benes"), "prior_benes", 1).alias("growth_pct"), F.col("allowed").cast("double").alias("allowed"),
        rnd("each", 2).alias("allowed_per_patient"), rnd(average, 2).alias("average_per_patient"),
        F.coalesce((F.col("benes") > F.col("prior_benes")) & (F.col("each") < average), F.lit(False)).alias("underserved"))


def additive_totals(geo: DataFrame, *keys: str) -> DataFrame:
    """State rows summed per state and code, with the number of values behind each sum, so that sums can be taken off again."""
    return state_rows(geo).groupBy(*keys, "state", "code").agg(
        F.count("*").alias("rows"), *(F.coalesce(F.sum(F.expr(v)), F.lit(0)).cast(t).alias(m) for m, (v, t) in MEASURES.items()),
        *(F.count(F.expr(v)).alias(f"n_{m}") for m, (v, _) in MEASURES.items()))


def signed(totals: DataFrame, sign: int) -> DataFrame:
    return totals.select("state", "code", *((sign * F.col(c)).alias(c) for c in SUMS))


def added_up(totals: DataFrame) -> DataFrame:
    """Signed totals summed per state and code, in the types of :func:`additive_totals`."""
    kinds = {m: t for m, (_, t) in MEASURES.items()}
    return totals.groupBy("state", "code").agg(*(F.sum(c).cast(kinds.get(c, "bigint")).alias(c) for c in SUMS))


def release_changes(before: DataFrame, after: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows of the condition fact that differ between two sets of :func:`additive_totals`, old values beside new ones."""
    def side(totals: DataFrame, name: str) -> DataFrame:
        values = F.struct(*(F.when(F.col(f"n_{m}") > 0, F.col(m)).alias(m) for m in MEASURES))
        return totals.select("state", "code", F.lit(name).alias("side"), values.alias("v"))
    both = side(before, "old").unionByName(side(after, "new")).groupBy("state", "code").agg(
        *(F.max(F.when(F.col("side") == s, F.col("v"))).alias(s) for s in ("old", "new")))
    differ = both.where(~F.col("old").eqNullSafe(F.col("new")))
    reported = {m: "bigint" if t == "bigint" else "double" for m, (_, t) in MEASURES.items()}
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return attach_conditions(differ, active(registry).where("has_geo_source"), keep=["condition_name"]).select(
        "state", "code", "condition_name", change.alias("change"),
        *(F.col(f"{s}.{m}").cast(t).alias(name) for m, t in reported.items() for s, name in (("old", f"prior_{m}"), ("new", m))))
