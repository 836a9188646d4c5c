"""Data behind the dashboard pages, over the condition marts.

Pages are sorted explicitly with the natural key as the last sort column, so
page boundaries are stable.  A page is a ``row_number`` window over an
already-aggregated mart (conditions, states or condition x code rows), never
over raw claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremarket.functions.measures import combine_rows, dbl, pct, ratio, rnd

TIER_LABELS = {1: "Flagship", 2: "Core", 3: "Baseline"}

LEADERBOARD_MEASURES = ("score", "allowed", "benes", "allowed_per_patient",
                        "services_per_patient")


def _match_name(c: str, name: str):
    return F.lower(F.trim(F.col(c))) == F.lit(name.strip().lower())


def tier_label(c: str = "tier"):
    expr = None
    for t, label in TIER_LABELS.items():
        cond = F.col(c) == t
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.concat(F.lit("Tier "), F.col(c).cast("string")))


def tier_mix(summary: DataFrame) -> DataFrame:
    """Allowed spend and condition count per registry tier, with its label."""
    return (summary.groupBy("tier")
            .agg(F.count(F.lit(1)).cast("bigint").alias("conditions"),
                 F.sum("allowed").alias("allowed"))
            .select("tier", tier_label().alias("label"), "conditions", "allowed"))


def care_setting_mix(sources: DataFrame) -> DataFrame:
    """Allowed spend and patients per data source with a care-setting label."""
    s = F.upper(F.col("source"))
    setting = (F.when(s.contains("DME"), F.lit("Home Equipment"))
               .when(s.contains("GEO"), F.lit("Physician Office"))
               .when(s.contains("HOSP"), F.lit("Hospital"))
               .otherwise(F.lit("Diagnostics")))
    return (sources.groupBy("source")
            .agg(F.sum("allowed").alias("allowed"), F.sum("benes").cast("bigint").alias("benes"))
            .select("source", setting.alias("setting"), "allowed",
                    rnd(F.col("allowed") / F.lit(1e9), 2).alias("allowed_billions"), "benes"))


def condition_leaderboard(summary: DataFrame, by: str = "score", k: int | None = None) -> DataFrame:
    """Conditions ranked by a measure (descending, NULL last, ties by name)."""
    if by not in LEADERBOARD_MEASURES:
        raise ValueError(f"by must be one of {LEADERBOARD_MEASURES}")
    w = Window.orderBy(F.col(by).desc_nulls_last(), F.col("condition_name").asc())
    out = summary.select(F.row_number().over(w).cast("int").alias("position"),
                         "condition_name", "tier", dbl(by).alias("measure"))
    return out if k is None else out.where(F.col("position") <= k)


def realization_ratio(summary: DataFrame) -> DataFrame:
    """Payment as a percentage of allowed per condition."""
    return summary.select("condition_name", "allowed", "payment",
                          pct("payment", "allowed", 1).alias("ratio"))


def score_components(scores: DataFrame) -> DataFrame:
    """The two 40-point parts of the opportunity score per condition, long form."""
    everything = Window.partitionBy()
    reach = rnd(F.lit(40.0) * ratio("benes", F.max("benes").over(everything)), 1)
    spend = rnd(F.lit(40.0) * ratio("allowed", F.max("allowed").over(everything)), 1)
    wide = scores.select("condition_name", reach.alias("reach"), spend.alias("spend"))
    return wide.select("condition_name", F.inline(F.array(
        F.struct(F.lit("Patient Reach").alias("component"), F.col("reach").alias("points")),
        F.struct(F.lit("Spend").alias("component"), F.col("spend").alias("points")))))


def condition_profile(summary: DataFrame, sources: DataFrame, condition: str) -> DataFrame:
    """One condition's headline figures beside each of its sources' spend."""
    c = summary.where(_match_name("condition_name", condition)).select(
        "condition_name", "score", F.col("benes").alias("condition_benes"),
        F.col("allowed").alias("condition_allowed"), "allowed_per_patient")
    s = sources.select("condition_name", "source", F.col("allowed").alias("source_allowed"),
                       F.col("benes").alias("source_benes"))
    return (c.join(s, "condition_name")
            .select("condition_name", "score", "condition_benes", "condition_allowed",
                    "allowed_per_patient", "source", "source_allowed", "source_benes",
                    pct("source_allowed", "condition_allowed", 1).alias("share"))
            .orderBy(F.col("source_allowed").desc_nulls_last(), "source"))


def _page(df: DataFrame, order, page: int, size: int) -> DataFrame:
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    w = Window.orderBy(*order)
    total = Window.partitionBy()
    ranked = (df.withColumn("position", F.row_number().over(w).cast("bigint"))
              .withColumn("total_rows", F.count(F.lit(1)).over(total).cast("bigint")))
    lo, hi = (page - 1) * size + 1, page * size
    return (ranked.where(F.col("position").between(lo, hi))
            .withColumn("total_pages",
                        F.ceil(F.col("total_rows") / F.lit(float(size))).cast("bigint")))


def procedure_page(detail: DataFrame, condition: str | None = None, code: str | None = None,
                   page: int = 1, size: int = 20) -> DataFrame:
    """One page of condition-procedure rows by allowed spend, with row and page totals.

    The totals count the filtered rows.  When no row passes the filters the
    page is empty (there are no rows to carry a total of 0).
    """
    d = detail
    if condition is not None:
        d = d.where(_match_name("condition_name", condition))
    if code is not None:
        d = d.where(F.col("code") == F.lit(code.strip().upper()))
    order = [F.col("allowed").desc_nulls_last(), F.col("condition_name").asc(),
             F.col("code").asc(), F.col("source").asc()]
    return _page(d, order, page, size).select(
        "position", "condition_name", "code", "source", "description", "allowed", "services",
        "total_rows", "total_pages").orderBy("position")


def state_page(states: DataFrame, condition: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of one condition's states by allowed spend."""
    d = states.where(_match_name("condition_name", condition))
    order = [F.col("allowed").desc_nulls_last(), F.col("state").asc_nulls_last()]
    return _page(d, order, page, size).select(
        "position", "state", F.lit("Statewide").alias("locality"),
        F.coalesce("cost_tier", F.lit("Unknown")).alias("cost_tier"), "benes", "allowed",
        "allowed_per_patient", "total_pages").orderBy("position")


def top_procedures(detail: DataFrame, condition: str | None = None, k: int = 10) -> DataFrame:
    """The k codes with the most allowed spend, labelled with their description."""
    d = detail if condition is None else detail.where(_match_name("condition_name", condition))
    per = d.groupBy("code").agg(F.sum("allowed").alias("allowed"),
                                F.first("description", ignorenulls=True).alias("description"))
    label = F.when(F.col("description").isNull(), F.col("code")).otherwise(
        F.concat(F.col("code"), F.lit(" - "), F.substring("description", 1, 40)))
    w = Window.orderBy(F.col("allowed").desc_nulls_last(), F.col("code").asc())
    return (per.select(F.row_number().over(w).cast("int").alias("rank"), "code",
                       label.alias("label"), "allowed")
            .where(F.col("rank") <= k))


def procedure_kpis(detail: DataFrame) -> DataFrame:
    """Distinct codes and total allowed, services and patients of the procedure detail."""
    return detail.agg(F.countDistinct("code").cast("bigint").alias("codes"),
                      F.sum("allowed").alias("allowed"), F.sum("services").alias("services"),
                      F.sum("benes").cast("bigint").alias("benes"))


def geography_kpis(states: DataFrame) -> DataFrame:
    """States, conditions, the largest state total and mean positive allowed per patient."""
    counts = states.agg(
        F.countDistinct("state").cast("bigint").alias("states"),
        F.countDistinct("condition_name").cast("bigint").alias("conditions"),
        F.avg(F.when(F.col("allowed_per_patient") > 0, F.col("allowed_per_patient")))
        .alias("mean_allowed_per_patient"))
    top = (states.where(F.col("state").isNotNull()).groupBy("state")
           .agg(F.sum("allowed").alias("a")).agg(F.max("a").alias("top_state_allowed")))
    return combine_rows(counts, top).select("states", "conditions", "top_state_allowed",
                                            "mean_allowed_per_patient")


def state_leaderboard(states: DataFrame, by: str = "allowed", k: int = 20) -> DataFrame:
    """States across all conditions: the k largest by allowed spend or patients."""
    if by not in ("allowed", "benes"):
        raise ValueError("by must be 'allowed' or 'benes'")
    per = states.groupBy("state").agg(F.sum("allowed").alias("allowed"),
                                      F.sum("benes").cast("bigint").alias("benes"))
    w = Window.orderBy(F.col(by).desc_nulls_last(), F.col("state").asc_nulls_last())
    return (per.select(F.row_number().over(w).cast("int").alias("rank"), "state", "allowed",
                       "benes").where(F.col("rank") <= k))


def regional_matrix(states: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """Per state: cost tier, GPCI, distinct conditions, patients and allowed, paged."""
    per = states.groupBy("state").agg(
        F.max("cost_tier").alias("cost_tier"), F.max("gpci").alias("gpci"),
        F.countDistinct("condition_name").cast("bigint").alias("conditions"),
        F.sum("benes").cast("bigint").alias("benes"), F.sum("allowed").alias("allowed"))
    order = [F.col("allowed").desc_nulls_last(), F.col("state").asc_nulls_last()]
    return _page(per, order, page, size).select(
        "position", "state", "cost_tier", "gpci", "conditions", "benes", "allowed"
    ).orderBy("position")


def registry_portfolio(registry: DataFrame) -> DataFrame:
    """Active conditions by tier and name, with code range, source flags and counts."""
    act = registry.where(F.col("is_active"))
    return (act.select(
        "condition_name", "tier", "body_system",
        F.concat_ws("-", F.col("range_start"), F.col("range_end")).alias("code_range"),
        "has_dme_source", "has_hospital_source",
        F.count(F.lit(1)).over(Window.partitionBy("tier")).cast("bigint").alias("tier_count"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint").alias("total"))
        .orderBy("tier", "condition_name"))


def _scaled(c: str, scale: float, suffix: str):
    v = rnd(F.col(c) / F.lit(scale), 1)
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(
        F.concat(F.format_string("%,.1f", v), F.lit(suffix)))


def portfolio_cards(kpis: DataFrame, scores: DataFrame, provenance: DataFrame) -> DataFrame:
    """Headline cards: fact totals scaled to millions or billions, with counts.

    Long form, one row per card: a numeric value and its formatted text.  The
    source count is the number of distinct datasets in the provenance log;
    scored conditions are those with a non-NULL score.
    """
    base = combine_rows(
        kpis.select("benes", "allowed", "payment", "conditions", "states", "codes"),
        scores.agg(F.count("score").cast("bigint").alias("scored_conditions")),
        provenance.agg(F.countDistinct(F.lower(F.trim("title"))).cast("bigint")
                       .alias("external_sources")))
    cards = F.array(
        F.struct(F.lit("Beneficiaries").alias("card"), dbl("benes").alias("value"),
                 _scaled("benes", 1e6, "M").alias("display")),
        F.struct(F.lit("Allowed spend").alias("card"), dbl("allowed").alias("value"),
                 F.concat(F.lit("$"), _scaled("allowed", 1e9, "B")).alias("display")),
        F.struct(F.lit("Medicare payment").alias("card"), dbl("payment").alias("value"),
                 F.concat(F.lit("$"), _scaled("payment", 1e9, "B")).alias("display")),
        F.struct(F.lit("Conditions").alias("card"), dbl("conditions").alias("value"),
                 F.col("conditions").cast("string").alias("display")),
        F.struct(F.lit("Scored conditions").alias("card"), dbl("scored_conditions").alias("value"),
                 F.col("scored_conditions").cast("string").alias("display")),
        F.struct(F.lit("States").alias("card"), dbl("states").alias("value"),
                 F.col("states").cast("string").alias("display")),
        F.struct(F.lit("Procedure codes").alias("card"), dbl("codes").alias("value"),
                 F.col("codes").cast("string").alias("display")),
        F.struct(F.lit("External sources").alias("card"), dbl("external_sources").alias("value"),
                 F.col("external_sources").cast("string").alias("display")),
    )
    return base.select(F.inline(cards))
