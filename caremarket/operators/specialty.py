"""Specialty market analytics over a code-derived specialty fact.

``fact`` is ``specialty_fact`` (code x state x place with a specialty and a
domain derived from the code), ``signals`` is ``procedure_signals`` and
``clusters`` is ``diagnosis_clusters``.  An *anchor* pairs a disease with a
procedure signal (or category); anchors are small literal tables, joined by
equality, so no theta join on raw rows is needed.  Diseases enter only as
distinct (disease_state, body_system) pairs, so a disease's number of ICD
codes never multiplies a sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremarket.functions.codes import code_domain, code_specialty, norm_code
from caremarket.functions.measures import band, col, dbl, dsum, pct, ratio, rnd
from caremarket.sources.staging import national, state_rows

CATCH_ALL = "Other Chronic / Clinical"

# (disease_state, match on, value): match on a procedure 'signal' or 'category'.
BASE_ANCHORS: list[tuple[str, str, str]] = [
    ("Sleep Apnea", "signal", "Sleep Lab (High Intensity)"),
    ("COPD", "signal", "Respiratory Rehab (High Freq)"),
    ("Parkinsons Disease", "signal", "Neuro Assessment"),
    ("Heart Failure", "signal", "Chronic Care Management"),
    ("Hypertension", "signal", "Standard E/M Visit"),
]
DEEP_DIVE_ANCHORS = BASE_ANCHORS + [
    ("Type 2 Diabetes", "signal", "Lab Screening (A1C)"),
    ("Alzheimers Disease", "signal", "Cognitive Assessment"),
    ("Depression", "signal", "Standard E/M Visit"),
    ("Oncology", "category", "Oncology Administration"),
]
SCORE_ANCHORS = BASE_ANCHORS[:4] + [
    ("Opioid Use Disorder", "signal", "SUD/Opioid Treatment"),
    ("Hypertension", "signal", "Standard E/M Visit"),
    ("Type 2 Diabetes", "signal", "Lab Screening (A1C)"),
]
GATEKEEPER_ANCHORS = BASE_ANCHORS + [
    ("Type 2 Diabetes", "signal", "Lab Screening (A1C)"),
    ("Alzheimers Disease", "signal", "Cognitive Assessment"),
    ("Opioid Use Disorder", "signal", "SUD/Opioid Treatment"),
]

# Body systems linked to the specialty domain of the same name by the bridge.
BRIDGE_SYSTEMS: list[tuple[str, str]] = [
    ("Endocrine & Metabolic", "Endocrine & Metabolic"),
    ("Cardiovascular", "Cardiovascular"),
    ("Renal", "Renal"),
    ("Respiratory & Sleep", "Respiratory & Sleep"),
    ("Oncology", "Oncology"),
    ("Neurological & Mental Health", "Neurological & Mental Health"),
    ("Musculoskeletal", "Musculoskeletal"),
]


def _everything():
    return Window.partitionBy()


def specialty_fact(geo: DataFrame) -> DataFrame:
    """State rows summed per code, state and place, with code-derived specialty and domain."""
    agg = state_rows(geo).groupBy("code", "state", "place").agg(
        F.sum("benes").cast("bigint").alias("benes"),
        F.sum("services").cast("double").alias("services"),
        F.sum("providers").cast("bigint").alias("providers"),
        dsum("services", "avg_allowed").alias("allowed"),
        dsum("services", "avg_payment").alias("payment"))
    return agg.select("code", "state", "place", code_specialty("code").alias("specialty"),
                      code_domain("code").alias("domain"), "benes", "services", "providers",
                      "allowed", "payment")


def _total(column: Column | str):
    """Sum of a double column that doesn't depend on the order of its rows."""
    return F.sum(col(column).cast("decimal(38,6)")).cast("double")


def _per_code(fact: DataFrame) -> DataFrame:
    """Fact summed per code and specialty, with the number of fact rows."""
    return fact.groupBy("code", "specialty", "domain").agg(
        F.sum("benes").alias("benes"), _total("services").alias("services"),
        _total("allowed").alias("allowed"), _total("payment").alias("payment"),
        F.count(F.lit(1)).alias("rows"))


def market_dynamics(fact: DataFrame, geo: DataFrame) -> DataFrame:
    """State-row patients of a specialty and code as a share of national patients, capped at 1."""
    spec = fact.groupBy("specialty", "domain", "code").agg(
        _total("services").alias("services"), F.sum("benes").cast("bigint").alias("state_benes"))
    nat = national(geo).groupBy("code").agg(F.sum("benes").cast("bigint").alias("national_benes"))
    r = rnd(ratio("state_benes", "national_benes"), 4)
    return (spec.join(nat, "code", "left")
            .select("specialty", "domain", "code", "services", "state_benes", "national_benes",
                    F.when(r > 1, F.lit(1.0)).otherwise(r).alias("dominance")))


def specialty_activity(fact: DataFrame) -> DataFrame:
    """Totals, spend per patient and density per specialty and domain."""
    per = fact.groupBy("specialty", "domain").agg(
        F.countDistinct("code").cast("bigint").alias("codes"),
        _total("services").alias("services"), F.sum("benes").cast("bigint").alias("benes"),
        _total("allowed").alias("allowed"), _total("payment").alias("payment"))
    return per.select("*", rnd(ratio("payment", "benes"), 2).alias("spend_per_patient"),
                      rnd(ratio("services", "benes"), 2).alias("density"))


def economic_intensity(activity: DataFrame, min_benes: int = 50) -> DataFrame:
    """Specialties above a patient floor ranked within their domain by spend per patient x density."""
    w = Window.partitionBy("domain").orderBy(F.col("intensity").desc_nulls_last())
    return (activity.where(F.col("benes") > min_benes)
            .withColumn("intensity", rnd(F.col("spend_per_patient") * F.col("density"), 2))
            .select("specialty", "domain", "spend_per_patient", "density", "intensity",
                    rnd(ratio("payment", "services"), 2).alias("cost_per_service"),
                    F.rank().over(w).cast("int").alias("rank")))


def specialty_top_procedures(fact: DataFrame, signals: DataFrame, k: int = 10) -> DataFrame:
    """Each specialty's codes ranked by services and by spend; keep service rank <= k (ties kept)."""
    per = fact.groupBy("specialty", "code").agg(_total("services").alias("services"),
                                                _total("payment").alias("payment"))
    ws = Window.partitionBy("specialty").orderBy(F.col("services").desc_nulls_last())
    wp = Window.partitionBy("specialty").orderBy(F.col("payment").desc_nulls_last())
    ranked = (per.join(signals.select("code", "description"), "code", "left")
              .select("specialty", "code", "description", "services", "payment",
                      F.rank().over(ws).cast("int").alias("service_rank"),
                      F.rank().over(wp).cast("int").alias("spend_rank")))
    return ranked.where(F.col("service_rank") <= k)


def market_concentration(dynamics: DataFrame, signals: DataFrame, min_benes: int = 10) -> DataFrame:
    """Dominance percent and dominance-weighted services per code, ranked within specialty."""
    d = dynamics.where(F.col("state_benes") > min_benes).join(
        signals.select("code", "category"), "code", "left")
    ws = rnd(F.col("services") * F.col("dominance"), 0)
    w = Window.partitionBy("specialty").orderBy(F.col("weighted_services").desc_nulls_last())
    return (d.select("specialty", "code", "category",
                     rnd(F.lit(100.0) * F.col("dominance"), 2).alias("dominance_pct"),
                     ws.alias("weighted_services"))
            .withColumn("rank", F.rank().over(w).cast("int")))


def chronic_density(dynamics: DataFrame, min_benes: int = 10) -> DataFrame:
    """Band codes above a patient floor by services per patient into business models."""
    dens = ratio("services", "state_benes")
    model = (F.when(dens >= 12, F.lit("SaaS / Continuous Monitoring"))
             .when(dens < 4, F.lit("Diagnostic / Episodic")).otherwise(F.lit("Maintenance")))
    return (dynamics.where(F.col("state_benes") > min_benes)
            .select("specialty", "code", rnd(dens, 2).alias("density"), model.alias("model")))


def monitoring_intensity(fact: DataFrame, signals: DataFrame, min_services: float = 1000) -> DataFrame:
    """Monitoring services and spend against totals per specialty and domain."""
    j = fact.join(signals.select("code", "monitoring"), "code", "left")
    mon = F.coalesce(F.col("monitoring"), F.lit(False))
    per = j.groupBy("specialty", "domain").agg(
        _total(F.when(mon, F.col("services")).otherwise(F.lit(0.0))).alias("monitoring_services"),
        _total("services").alias("total_services"),
        _total(F.when(mon, F.col("payment")).otherwise(F.lit(0.0))).alias("monitoring_spend"),
        _total("payment").alias("total_spend"))
    return (per.where(F.col("total_services") > min_services)
            .select("specialty", "domain", "monitoring_services", "total_services",
                    "monitoring_spend", "total_spend",
                    pct("monitoring_services", "total_services", 1).alias("monitoring_pct")))


def site_of_care_split(fact: DataFrame) -> DataFrame:
    """Facility against office services and spend per specialty and domain."""
    fac = F.col("place") == "F"
    per = fact.groupBy("specialty", "domain").agg(
        _total(F.when(fac, F.col("services")).otherwise(F.lit(0.0))).alias("facility_services"),
        _total(F.when(~fac | F.col("place").isNull(), F.col("services")).otherwise(F.lit(0.0))).alias("office_services"),
        _total(F.when(fac, F.col("payment")).otherwise(F.lit(0.0))).alias("facility_spend"),
        _total(F.when(~fac | F.col("place").isNull(), F.col("payment")).otherwise(F.lit(0.0))).alias("office_spend"),
        _total("services").alias("_services"))
    return per.select("specialty", "domain", "facility_services", "office_services",
                      "facility_spend", "office_spend",
                      pct("office_services", "_services", 1).alias("office_pct"))


def geographic_opportunity(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Per state, cost tier, MAC, specialty and domain: patients, spend and GPCI-adjusted spend."""
    g = geography.select("state", "cost_tier", "mac", "gpci")
    per = fact.groupBy("state", "specialty", "domain").agg(
        F.sum("benes").cast("bigint").alias("benes"), _total("payment").alias("spend"))
    j = per.join(g, "state", "left")
    return j.select("state", "cost_tier", "mac", "specialty", "domain", "benes", "spend",
                    rnd(ratio("spend", "benes"), 2).alias("spend_per_patient"),
                    rnd(F.col("spend") * F.coalesce("gpci", F.lit(1.0)), 2).alias("adjusted_spend"))


def drug_intensity(fact: DataFrame, signals: DataFrame) -> DataFrame:
    """Part B drug codes (J and Q) per specialty: administrations, patients, spend, spend per patient."""
    drugs = fact.where(F.col("code").startswith("J") | F.col("code").startswith("Q"))
    per = drugs.groupBy("specialty", "domain", "code").agg(
        _total("services").alias("administrations"), F.sum("benes").cast("bigint").alias("patients"),
        _total("payment").alias("spend"))
    return (per.join(signals.select("code", "description"), "code")
            .select("specialty", "domain", "code", "description", "administrations", "patients",
                    "spend", rnd(ratio("spend", "patients"), 2).alias("spend_per_patient")))


def drug_pareto(drugs: DataFrame, k: int = 15, base: str = "all", ties: bool = False,
                domain: str = "General Medicine") -> DataFrame:
    """Cumulative spend share of the leading drugs of one domain.

    ``base='all'`` divides by all the domain's drug spend, ``'top'`` by the
    kept rows' spend (the last row is 100).  With ``ties`` rows of equal
    spend are accumulated together and share one cumulative value.
    """
    if base not in ("all", "top"):
        raise ValueError("base must be 'all' or 'top'")
    per = (drugs.where(F.col("domain") == domain).groupBy("code")
           .agg(_total("spend").alias("spend")))
    order = Window.orderBy(F.col("spend").desc_nulls_last(), F.col("code").asc())
    ranked = (per.withColumn("rank", F.row_number().over(order).cast("int"))
              .withColumn("_all", F.sum("spend").over(_everything())))
    kept = ranked.where(F.col("rank") <= k)
    if ties:
        frame = (Window.orderBy(F.col("spend").desc_nulls_last())
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        frame = (Window.orderBy(F.col("rank"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = kept.withColumn("cumulative", F.sum("spend").over(frame))
    den = F.col("_all") if base == "all" else F.sum("spend").over(_everything())
    return (kept.withColumn("_den", den)
            .select("rank", "code", "spend", "cumulative",
                    rnd(F.lit(100.0) * ratio("cumulative", "_den"), 2).alias("share"))
            .orderBy("rank"))


def refill_velocity(geo: DataFrame, master: DataFrame, min_units: float = 1000) -> DataFrame:
    """Units per patient of Level II codes (leading letter) above a unit floor, with a supply category."""
    from caremarket.functions.codes import supply_category
    nat = national(geo).where(F.col("code").rlike("^[A-Z]"))
    per = nat.groupBy("code").agg(F.sum("services").cast("double").alias("units"),
                                  F.sum("benes").cast("bigint").alias("patients"))
    return (per.join(master.select("code", F.col("description").alias("item")), "code")
            .where(F.col("units") > min_units)
            .select("code", "item", "units", "patients",
                    rnd(ratio("units", "patients"), 2).alias("refill_velocity"),
                    supply_category("code").alias("category")))


def anesthesia_economics(geo: DataFrame, factors: DataFrame,
                         low: str = "00100", high: str = "01999") -> DataFrame:
    """Anesthesia code volume, patients and cost at the mean conversion factor of its states.

    The per-state factor table is joined to the state rows, then summed per
    code; the mean factor is taken over the joined rows.
    """
    rows = state_rows(geo).where(F.col("code").between(low, high))
    j = rows.join(factors.select("state", "factor"), "state")
    per = j.groupBy("code").agg(F.sum("services").cast("double").alias("volume"),
                                F.sum("benes").cast("bigint").alias("patients"),
                                F.avg("factor").alias("mean_factor"))
    return per.select("code", "volume", "patients", "mean_factor",
                      rnd(F.col("volume") * F.col("mean_factor"), 2).alias("cost"))


def icd_coverage(clusters: DataFrame) -> DataFrame:
    """Code count and sorted, comma-joined code list per disease state and body system.

    Codes are first joined into sorted chunks per three-character category,
    then the chunks are joined in order, so no single step gathers a
    group's raw rows.
    """
    distinct = clusters.select("disease_state", "body_system", "icd10_code").distinct()
    chunks = (distinct.groupBy("disease_state", "body_system",
                               F.substring("icd10_code", 1, 3).alias("_cat"))
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.array_join(F.array_sort(F.collect_list("icd10_code")), ", ").alias("_list")))
    return (chunks.groupBy("disease_state", "body_system")
            .agg(F.sum("_n").cast("bigint").alias("codes"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_cat", "_list"))),
                                          lambda s: s["_list"]), ", ").alias("code_list")))


# ------------------------------------------------------------- anchors

def _anchors(spark: SparkSession, anchors: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(anchors), "disease_state string, kind string, value string")


def _diseases(clusters: DataFrame) -> DataFrame:
    return clusters.select("disease_state", "body_system").distinct()


def _signal_keys(signals: DataFrame) -> DataFrame:
    """Each code under both of its keys: ('signal', signal) and ('category', category)."""
    return signals.select("code", "description", "category", "signal", F.inline(F.array(
        F.struct(F.lit("signal").alias("kind"), F.col("signal").alias("value")),
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("value")))))


def _anchored(spark, fact_per_code: DataFrame, signals: DataFrame, clusters: DataFrame,
              anchors: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per-code fact rows attached to the anchored (disease, body system) pairs."""
    a = _anchors(spark, anchors).join(_diseases(clusters), "disease_state")
    keyed = _signal_keys(signals).join(a, ["kind", "value"])
    return fact_per_code.join(keyed, "code")


def evidence_hub(spark, fact: DataFrame, signals: DataFrame, clusters: DataFrame,
                 anchors: Sequence[tuple[str, str, str]] = BASE_ANCHORS) -> DataFrame:
    """Anchor diseases paired with their procedure signal: services, patients, density, allowed."""
    j = _anchored(spark, _per_code(fact), signals, clusters, anchors)
    per = j.groupBy("disease_state", "body_system", "category", "signal", "specialty").agg(
        _total("services").alias("services"), F.sum("benes").cast("bigint").alias("benes"),
        _total("allowed").alias("allowed"))
    return per.select("disease_state", "body_system", "category", "signal", "specialty",
                      "services", "benes", rnd(ratio("services", "benes"), 2).alias("density"),
                      "allowed")


def _with_dominance(fact: DataFrame, dynamics: DataFrame) -> DataFrame:
    """Per code and specialty sums with the dominance weighted by fact rows."""
    d = dynamics.select("specialty", "code", "dominance")
    return (_per_code(fact).join(d, ["specialty", "code"], "left")
            .withColumn("dom_rows", F.coalesce("dominance", F.lit(0.0)) * F.col("rows")))


def condition_deep_dive(spark, fact: DataFrame, signals: DataFrame, clusters: DataFrame,
                        dynamics: DataFrame,
                        anchors: Sequence[tuple[str, str, str]] = DEEP_DIVE_ANCHORS) -> DataFrame:
    """Anchor diseases per specialty: patients, services, allowed per patient, density and
    mean dominance percent over fact rows (missing dominance counts 0)."""
    j = _anchored(spark, _with_dominance(fact, dynamics), signals, clusters, anchors)
    per = j.groupBy("disease_state", "body_system", "specialty").agg(
        F.sum("benes").cast("bigint").alias("patients"), _total("services").alias("services"),
        _total("allowed").alias("allowed"), F.sum("dom_rows").alias("_dr"), F.sum("rows").alias("_r"))
    return per.select("disease_state", "body_system", "specialty", "patients", "services",
                      rnd(ratio("allowed", "patients"), 2).alias("allowed_per_patient"),
                      rnd(ratio("services", "patients"), 2).alias("density"),
                      rnd(F.lit(100.0) * ratio("_dr", "_r"), 1).alias("dominance_pct"))


def cluster_score(spark, fact: DataFrame, signals: DataFrame, clusters: DataFrame,
                  dynamics: DataFrame, anchors: Sequence[tuple[str, str, str]] = SCORE_ANCHORS,
                  scale: str = "ntile") -> DataFrame:
    """Disease x specialty clusters scored 35% volume, 35% intensity, 30% spend plus a dominance bonus.

    Each part is a percentile tile (``ntile(100)``) over the clusters, or
    ``percent_rank`` x 100 with ``scale='percent_rank'``, which spreads a
    small number of clusters over the whole 0-100 range.  The bonus is
    ``round(10 x mean dominance, 1)``.  Tiers: at least 75 High, at least 50
    Moderate, else Low.
    """
    j = _anchored(spark, _with_dominance(fact, dynamics), signals, clusters, anchors)
    per = (j.groupBy("disease_state", "body_system", "specialty", "domain").agg(
        F.sum("benes").cast("bigint").alias("patients"), _total("services").alias("services"),
        _total("payment").alias("spend"), F.sum("dom_rows").alias("_dr"), F.sum("rows").alias("_r"))
        .where(F.col("patients") >= 1)
        .withColumn("density", rnd(ratio("services", "patients"), 2))
        .withColumn("_dom", ratio("_dr", "_r")))

    def tile(c):
        # equal values are told apart by name, so a tile never depends on partitioning
        ties = [] if scale == "percent_rank" else ["disease_state", "body_system", "specialty", "domain"]
        w = Window.orderBy(F.col(c).asc_nulls_first(), *ties)
        if scale == "percent_rank":
            return F.percent_rank().over(w) * F.lit(100.0)
        return F.ntile(100).over(w).cast("double")

    scored = (per.withColumn("volume_score", tile("patients"))
              .withColumn("intensity_score", tile("density"))
              .withColumn("economics_score", tile("spend"))
              .withColumn("score", rnd(F.lit(0.35) * F.col("volume_score") + F.lit(0.35) * F.col("intensity_score")
                                       + F.lit(0.30) * F.col("economics_score") + rnd(F.lit(10.0) * F.col("_dom"), 1), 1)))
    return scored.select(
        "disease_state", "body_system", "specialty", "patients", "services", "density",
        rnd(F.col("spend") / F.lit(1e6), 2).alias("spend_millions"),
        "volume_score", "intensity_score", "economics_score",
        rnd(F.lit(100.0) * F.col("_dom"), 1).alias("dominance_pct"), "score",
        band("score", [(75, "High"), (50, "Moderate")], "Low").alias("tier"))


def opportunity_matrix(scores: DataFrame) -> DataFrame:
    """Cluster scores without the catch-all disease, highest score first."""
    return (scores.where(F.col("disease_state") != CATCH_ALL)
            .select("disease_state", "specialty", "tier", "score", "patients", "density",
                    "spend_millions", "dominance_pct")
            .orderBy(F.col("score").desc_nulls_last(), "disease_state", "specialty"))


def gatekeepers(spark, dynamics: DataFrame, signals: DataFrame, clusters: DataFrame,
                anchors: Sequence[tuple[str, str, str]] = GATEKEEPER_ANCHORS) -> DataFrame:
    """The leading specialty (rank 1 by dominance) per code of the anchor diseases."""
    w = Window.partitionBy("code").orderBy(F.col("dominance").desc_nulls_last())
    lead = (dynamics.withColumn("dominance_rank", F.rank().over(w).cast("int"))
            .where(F.col("dominance_rank") == 1))
    a = _anchors(spark, anchors).join(_diseases(clusters).select("disease_state").distinct(),
                                      "disease_state")
    keyed = _signal_keys(signals).join(a, ["kind", "value"]).select("code", "description",
                                                                    "disease_state")
    return (lead.join(keyed, "code")
            .select("disease_state", "specialty", "code", "description",
                    rnd(F.lit(100.0) * F.col("dominance"), 1).alias("share_pct"),
                    F.col("state_benes").alias("reach"), "dominance_rank")
            .distinct())


# Disease-to-monitoring-code rules: (rule, disease or body system test, code test).
def _monitoring_rules():
    code = F.col("code")
    return [
        (1, F.col("disease_state") == "Sleep Apnea", code.isin("95810", "95811")),
        (2, F.col("disease_state") == "COPD", code == "G0238"),
        (3, F.col("body_system") == "Cardiovascular", code.startswith("93")),
        (4, F.col("body_system") == "Neurological & Mental Health", code.between("95812", "95999")),
        (5, F.col("disease_state") == "Hypertension", code == "99214"),
    ]


def _rule_ids(tests) -> F.Column:
    return F.filter(F.array(*[F.when(t, F.lit(i)) for i, t in tests]), lambda x: x.isNotNull())


def monitoring_proxy(fact: DataFrame, signals: DataFrame, clusters: DataFrame) -> DataFrame:
    """Monitoring codes matched to diseases by five rules: volume, spend, density, rank.

    Each side computes the rule ids it satisfies, and the two sides meet in
    an equi-join on the rule id.
    """
    rules = _monitoring_rules()
    base = (fact.join(signals.where("monitoring").select("code"), "code")
            .groupBy("specialty", "domain", "code")
            .agg(_total("services").alias("services"), F.sum("benes").alias("benes"),
                 _total("payment").alias("spend")))
    base = base.withColumn("rule", F.explode(_rule_ids([(i, c) for i, _, c in rules])))
    dis = (_diseases(clusters).where(F.col("disease_state") != CATCH_ALL)
           .withColumn("rule", F.explode(_rule_ids([(i, d) for i, d, _ in rules]))))
    m = dis.join(base, "rule").dropDuplicates(["disease_state", "body_system", "specialty", "code"])
    per = m.groupBy("disease_state", "body_system").agg(
        F.countDistinct("code").cast("bigint").alias("monitoring_codes"),
        _total("services").alias("monitoring_services"),
        F.sum("benes").cast("bigint").alias("monitoring_benes"),
        _total("spend").alias("monitoring_spend"),
        F.sum(F.when(ratio("services", "benes") >= 4, 1).otherwise(0)).cast("bigint")
        .alias("high_frequency_codes"))
    dens = ratio("monitoring_services", "monitoring_benes")
    w = Window.orderBy(dens.desc_nulls_last())
    return per.select("disease_state", "body_system", "monitoring_codes", "monitoring_services",
                      "monitoring_benes", rnd(dens, 3).alias("density"), "monitoring_spend",
                      rnd(ratio("monitoring_spend", "monitoring_benes"), 2).alias("spend_per_bene"),
                      "high_frequency_codes", F.rank().over(w).cast("int").alias("interaction_rank"))


def interaction_model_fit(proxy: DataFrame) -> DataFrame:
    """Monitoring density per disease banded: at least 12 SaaS, under 4 diagnostic, else review."""
    d = F.col("density")
    model = (F.when(d >= 12, F.lit("SaaS Model")).when(d < 4, F.lit("Diagnostic Model"))
             .otherwise(F.lit("Review Case")))
    return (proxy.select("disease_state", "body_system", "density", "interaction_rank",
                         model.alias("model"))
            .orderBy(F.col("density").desc_nulls_last(), "disease_state"))


def disease_procedure_bridge(spark, fact: DataFrame, signals: DataFrame, clusters: DataFrame,
                             systems: Sequence[tuple[str, str]] = BRIDGE_SYSTEMS) -> DataFrame:
    """Each mapped disease with every code of its domain or Primary Care: totals and density."""
    m = spark.createDataFrame(list(systems), "body_system string, mapped string")
    d = (_diseases(clusters).where(F.col("disease_state") != CATCH_ALL).join(m, "body_system")
         .select("disease_state", "body_system",
                 F.explode(F.array_distinct(F.array("mapped", F.lit("Primary Care")))).alias("domain")))
    per = _per_code(fact).join(signals.select("code", "description", "category"), "code", "left")
    j = d.join(per, "domain")
    return (j.where(F.col("benes") >= 1)
            .select("disease_state", "body_system", "code", "description", "category", "specialty",
                    "domain", F.col("benes").cast("bigint").alias("patients"),
                    F.col("services").alias("services"), F.col("payment").alias("payment"),
                    rnd(ratio("services", "benes"), 2).alias("density")))
