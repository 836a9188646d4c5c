"""Condition market study, with COPD defaults: lung tests, office visits, oxygen.

``svc`` is a staged geo-service frame (National rows unless stated) and
``dme`` a staged equipment frame.  Every output is an aggregate: per code,
per state, per class or a single row.  Shares of a whole use a window over
the aggregated rows (bounded by codes, states or classes) or a grouping-sets
aggregate when the whole is a distinct count.  Scalars from different inputs
are lined up with ``combine_rows`` rather than cross joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremarket.functions.measures import (band, combine_rows, dbl, dsum, lookup, pct, ratio, rnd,
                                           with_whole)

LUNG_TESTS = ["94010", "94060", "94726", "94729"]
OFFICE_VISITS = ["99213", "99214"]
OXYGEN = ["E0434", "E1392"]
CORE_SPECIALTIES = ["Pulmonary Disease", "Internal Medicine", "Family Practice"]
HIGH_BURDEN_STATES = ["TN", "KY", "MS", "WV"]
# Clinical role of each lung test, and what referring specialties are to the seller of oxygen equipment.
TEST_ROLES = {"94010": "First-line screening", "94060": "Diagnostic confirmation",
              "94726": "Severity classification", "94729": "Ongoing monitoring"}
OTHER_ROLE = "Other PFT"
CHANNELS = {"Pulmonary Disease": "PRIMARY B2B", "Internal Medicine": "PRIMARY B2B", "Family Practice": "PRIMARY B2B",
            "Nurse Practitioner": "KEY CHANNEL", "Sleep Medicine": "STRATEGIC BRIDGE"}
OTHER_CHANNEL = "SECONDARY"


def _everything():
    """A window over all rows of an already-aggregated (bounded) result."""
    return Window.partitionBy()


def _codes(df: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    return df if codes is None else df.where(F.col("code").isin([c.upper() for c in codes]))


def _office(c: str = "place"):
    return F.coalesce(F.col(c) != "F", F.lit(True))


# ------------------------------------------------------------ services

def service_totals(svc: DataFrame) -> dict:
    return {
        "allowed": dsum("services", "avg_allowed"),
        "submitted": dsum("services", "avg_submitted"),
        "payment": dsum("services", "avg_payment"),
        "services": F.sum("services").cast("double"),
        "providers": F.sum("providers").cast("bigint"),
    }


def service_kpis(svc: DataFrame, codes: Sequence[str] | None = LUNG_TESTS) -> DataFrame:
    """One row: allowed (and in billions), submitted, payment, services, providers,
    markup, friction and weighted rate."""
    t = service_totals(svc)
    a = _codes(svc, codes).agg(*[c.alias(n) for n, c in t.items()])
    return a.select(
        "allowed", rnd(F.col("allowed") / F.lit(1e9), 2).alias("allowed_billions"), "submitted",
        "payment", "services", "providers", rnd(ratio("submitted", "allowed"), 2).alias("markup"),
        rnd(F.col("submitted") - F.col("allowed"), 2).alias("friction"),
        rnd(ratio("allowed", "services"), 2).alias("weighted_rate"))


def patient_reach(svc: DataFrame, codes: Sequence[str] | None = LUNG_TESTS) -> DataFrame:
    """Peak beneficiaries summed over codes (a distinct-patient proxy) and services per such patient."""
    per = _codes(svc, codes).groupBy("code").agg(F.max("benes").alias("peak"),
                                                 F.sum("services").alias("services"))
    return (per.agg(F.sum("peak").cast("bigint").alias("peak_benes"),
                    F.sum("services").cast("double").alias("services"))
            .select("peak_benes", "services", rnd(ratio("services", "peak_benes"), 2).alias("density")))


def code_economics(svc: DataFrame, codes: Sequence[str] | None = LUNG_TESTS) -> DataFrame:
    """Per code: volume and share, peak patients, allowed, submitted, both rates, markup, density."""
    per = _codes(svc, codes).groupBy("code").agg(
        F.max("description").alias("description"),
        F.sum("services").cast("double").alias("services"),
        F.max("benes").cast("bigint").alias("peak_benes"),
        dsum("services", "avg_allowed").alias("allowed"),
        dsum("services", "avg_submitted").alias("submitted"))
    return per.select(
        "code", "description", "services",
        pct("services", F.sum("services").over(_everything()), 1).alias("volume_pct"),
        "peak_benes", "allowed", "submitted",
        rnd(ratio("allowed", "services"), 2).alias("allowed_rate"),
        rnd(ratio("submitted", "services"), 2).alias("submitted_rate"),
        rnd(ratio("submitted", "allowed"), 2).alias("markup"),
        rnd(ratio("services", "peak_benes"), 2).alias("density"))


def setting_rates(svc: DataFrame, codes: Sequence[str] | None = LUNG_TESTS) -> DataFrame:
    """Row-level simple rates and markup per code and place (repeated rows repeat)."""
    return _codes(svc, codes).select(
        "code", "place", rnd("avg_allowed", 2).alias("allowed_rate"),
        rnd("avg_submitted", 2).alias("submitted_rate"),
        rnd(ratio("avg_submitted", "avg_allowed"), 2).alias("markup"))


def setting_distribution(svc: DataFrame, codes: Sequence[str] | None = LUNG_TESTS) -> DataFrame:
    """Facility against office: services, allowed and patients with shares."""
    setting = F.when(F.col("place") == "F", F.lit("Facility")).otherwise(F.lit("Office"))
    per = _codes(svc, codes).groupBy(setting.alias("setting")).agg(
        F.sum("services").cast("double").alias("services"),
        dsum("services", "avg_allowed").alias("allowed"),
        F.sum("benes").cast("bigint").alias("benes"))
    return per.select(
        "setting", "services", pct("services", F.sum("services").over(_everything()), 1).alias("services_pct"),
        "allowed", pct("allowed", F.sum("allowed").over(_everything()), 1).alias("allowed_pct"),
        "benes", rnd(ratio("allowed", "services"), 2).alias("weighted_rate"))


def pricing_inefficiency(svc: DataFrame, codes: Sequence[str] | None = LUNG_TESTS) -> DataFrame:
    """Per code: weighted submitted and allowed rates, markup and friction, by markup."""
    per = _codes(svc, codes).groupBy("code").agg(
        F.sum("services").alias("services"), dsum("services", "avg_allowed").alias("allowed"),
        dsum("services", "avg_submitted").alias("submitted"))
    return (per.select("code", rnd(ratio("submitted", "services"), 2).alias("submitted_rate"),
                       rnd(ratio("allowed", "services"), 2).alias("allowed_rate"),
                       rnd(ratio("submitted", "allowed"), 2).alias("markup"),
                       rnd(F.col("submitted") - F.col("allowed"), 2).alias("friction"))
            .orderBy(F.col("markup").desc_nulls_last(), "code"))


def clinical_density(svc: DataFrame, roles: dict[str, str] = TEST_ROLES,
                     codes: Sequence[str] | None = LUNG_TESTS) -> DataFrame:
    """Services per peak patient for each code, with its clinical role."""
    ce = code_economics(svc, codes)
    return ce.select("code", "services", "peak_benes",
                     rnd(ratio("services", "peak_benes"), 2).alias("density"),
                     lookup("code", roles, OTHER_ROLE).alias("role"))


def state_market(svc_state: DataFrame, codes: Sequence[str] | None = LUNG_TESTS) -> DataFrame:
    """Per state: volume, patients, providers, spend, rate, markup, office share, rank."""
    per = _codes(svc_state, codes).groupBy("state").agg(
        F.sum("services").cast("double").alias("services"),
        F.sum("benes").cast("bigint").alias("benes"),
        F.sum("providers").cast("bigint").alias("providers"),
        dsum("services", "avg_allowed").alias("allowed"),
        dsum("services", "avg_submitted").alias("submitted"),
        F.sum(F.when(_office(), F.col("services"))).cast("double").alias("office_services"))
    w = Window.orderBy(F.col("allowed").desc_nulls_last())
    return per.select(
        "state", "services", "benes", "providers", "allowed", "submitted",
        rnd(ratio("allowed", "services"), 2).alias("weighted_rate"),
        rnd(ratio("submitted", "allowed"), 2).alias("markup"),
        pct(F.coalesce("office_services", F.lit(0.0)), "services", 1).alias("office_pct"),
        (F.lit(100.0) * ratio(F.coalesce("office_services", F.lit(0.0)), "services")).alias("_office_share"),
        F.rank().over(w).cast("int").alias("rank"))


def top_k_share(per_state: DataFrame, k: int, variant: str) -> DataFrame:
    """Share of allowed spend held by the k states with most allowed (ties by state)."""
    w = Window.orderBy(F.col("allowed").desc_nulls_last(), F.col("state").asc_nulls_last())
    ranked = per_state.select("state", "allowed", F.row_number().over(w).alias("_rn"))
    a = ranked.agg(F.sum(F.when(F.col("_rn") <= k, F.col("allowed"))).alias("top_allowed"),
                   F.sum("allowed").alias("total_allowed"))
    return a.select(F.lit(variant).alias("variant"), F.lit(k).cast("int").alias("k"),
                    "top_allowed", "total_allowed",
                    pct("top_allowed", "total_allowed", 1).alias("share_pct"),
                    rnd(F.col("top_allowed") / F.lit(1e6), 2).alias("top_millions"))


def provider_access_gap(markets: DataFrame) -> DataFrame:
    """Per state: services per provider and a provider-supply band."""
    p = F.col("providers")
    bands = (F.when(p < 30, "Critical").when(p < 100, "High").when(p < 250, "Moderate")
             .otherwise("Adequate"))
    return (markets.where(F.col("services").isNotNull() & p.isNotNull())
            .select("state", "providers", "services",
                    rnd(ratio("services", "providers"), 1).alias("services_per_provider"),
                    bands.alias("band")))


def market_readiness(markets: DataFrame, min_services: float = 1000) -> DataFrame:
    """States above a volume floor banded by office share of services (unrounded)."""
    return (markets.where(F.col("services") > min_services)
            .select("state", "services", "office_pct",
                    band("_office_share", [(80, "Highest"), (70, "High"), (60, "Moderate")],
                         "Transitioning").alias("readiness")))


def visit_complexity(svc_state: DataFrame, floor: float = 1_000_000,
                     low: str = "99213", high: str = "99214") -> DataFrame:
    """Per state: level-3 and level-4 visits, the level-4 share and a priority band."""
    # A state with visits of only one level has 0 of the other, not NULL.
    per = _codes(svc_state, [low, high]).groupBy("state").agg(
        F.coalesce(F.sum(F.when(F.col("code") == low, F.col("services"))).cast("double"),
                   F.lit(0.0)).alias("s13"),
        F.coalesce(F.sum(F.when(F.col("code") == high, F.col("services"))).cast("double"),
                   F.lit(0.0)).alias("s14"),
        dsum("services", "avg_allowed").alias("allowed"))
    total = F.col("s13") + F.col("s14")
    share = F.lit(100.0) * ratio("s14", "total")
    w = Window.orderBy(F.col("allowed").desc_nulls_last())
    return (per.withColumn("total", total)
            .select("state", "s13", "s14", "total", rnd(share, 1).alias("pct_99214"), "allowed",
                    F.rank().over(w).cast("int").alias("rank"),
                    F.when(F.col("total") > floor,
                           band(share, [(62, "High"), (60, "Strong")], "Standard")).alias("priority")))


def office_visit_layer(svc: DataFrame, share: float, codes: Sequence[str] = OFFICE_VISITS) -> DataFrame:
    """Office visits attributed to a condition by a share of their volume and spend."""
    a = _codes(svc, codes).agg(dsum("services", "avg_allowed").alias("allowed"),
                               dsum("services", "avg_submitted").alias("submitted"),
                               F.sum("services").cast("double").alias("services"))
    return a.select((F.col("services") * F.lit(share)).alias("visits"),
                    (F.col("allowed") * F.lit(share)).alias("allowed"),
                    (F.col("submitted") * F.lit(share)).alias("submitted"),
                    F.col("allowed").alias("all_allowed"))


def attributed_visits(svc: DataFrame, share: float = 0.08) -> DataFrame:
    """Visits and visit spend attributed by ``share``; all visit spend against test spend."""
    v = office_visit_layer(svc, share).select("visits", "allowed", "all_allowed")
    t = _codes(svc, LUNG_TESTS).agg(dsum("services", "avg_allowed").alias("test_allowed"))
    return combine_rows(v, t).select(
        F.lit(float(share)).alias("share"), "visits", "allowed",
        rnd(ratio("all_allowed", "test_allowed"), 1).alias("ratio"))


def screening_market_size(svc: DataFrame, code: str = "94729", undiagnosed: int = 12_000_000,
                          price: float = 79.0, captures: Sequence[float] = (0.005, 0.02)) -> DataFrame:
    """Tested patients (peak office beneficiaries of ``code``) beside screening assumptions.

    One row per capture rate: tests = undiagnosed x rate, revenue = tests x price.
    """
    tested = (svc.where((F.col("code") == code) & _office())
              .agg(F.max("benes").cast("bigint").alias("tested_patients")))
    rates = F.array(*[F.lit(float(r)) for r in captures])
    return tested.select(
        "tested_patients", F.lit(undiagnosed).cast("bigint").alias("undiagnosed"),
        F.lit(float(price)).alias("price"), F.explode(rates).alias("capture_rate")
    ).select("tested_patients", "undiagnosed", "price", "capture_rate",
             rnd(F.col("undiagnosed") * F.col("capture_rate"), 0).alias("tests"),
             rnd(F.col("undiagnosed") * F.col("capture_rate") * F.col("price"), 0).alias("revenue"))


def pricing_benchmark(spark, svc: DataFrame,
                      picks: Sequence[tuple[str, str]] = (("94010", "F"), ("94010", "O"), ("94060", "O")),
                      price: float = 99.0) -> DataFrame:
    """Simple rates and markup of chosen (code, place) pairs beside a fixed-price offer."""
    p = spark.createDataFrame([(f"{c}-{pl}", c, pl, i) for i, (c, pl) in enumerate(picks)],
                              "benchmark string, code string, place string, ord int")
    rates = (svc.groupBy("code", "place")
             .agg(F.avg("avg_allowed").alias("a"), F.avg("avg_submitted").alias("s")))
    j = p.join(rates, ["code", "place"], "left").select(
        "benchmark", rnd("a", 2).alias("allowed_rate"), rnd("s", 2).alias("submitted_rate"))
    j = j.select("benchmark", "allowed_rate", "submitted_rate",
                 rnd(ratio("submitted_rate", "allowed_rate"), 2).alias("markup"))
    fixed = spark.createDataFrame([("Fixed price", float(price), float(price), 1.0)],
                                  "benchmark string, allowed_rate double, submitted_rate double, markup double")
    return j.unionByName(fixed).orderBy(F.col("allowed_rate").asc_nulls_last(), "benchmark")


def subscription_projection(svc: DataFrame, code: str = "94010", reach: float = 0.60,
                            adoptions: Sequence[float] = (0.005, 0.02), price: float = 299.0,
                            months: int = 12) -> DataFrame:
    """Yearly subscription revenue from office providers of ``code`` at adoption rates."""
    prov = svc.where((F.col("code") == code) & _office()).agg(
        F.sum("providers").cast("bigint").alias("providers"))
    return (prov.select(F.explode(F.array(*[F.lit(float(a)) for a in adoptions])).alias("adoption"),
                        "providers")
            .withColumn("_subs", F.col("providers") * F.lit(reach) * F.col("adoption"))
            .select("adoption", "providers", rnd("_subs", 0).alias("subscribers"),
                    rnd(F.col("_subs") * F.lit(price * months), 0).alias("revenue")))


# ------------------------------------------------------------ equipment

def dme_totals() -> dict:
    return {
        "months": F.sum("months").cast("double"),
        "claims": F.sum("claims").cast("bigint"),
        "benes": F.sum("benes").cast("bigint"),
        "referrers": F.countDistinct("npi").cast("bigint"),
        "allowed": dsum("months", "avg_allowed"),
        "submitted": dsum("months", "avg_submitted"),
        "payment": dsum("months", "avg_payment"),
    }


def dme_kpis(dme: DataFrame, codes: Sequence[str] | None = OXYGEN) -> DataFrame:
    """One row of equipment totals: months, claims, patients, referrers, money, markup, rate."""
    a = _codes(dme, codes).agg(*[c.alias(n) for n, c in dme_totals().items()])
    return a.select("months", "claims", "benes", "referrers", "allowed", "submitted", "payment",
                    rnd(ratio("submitted", "allowed"), 2).alias("markup"),
                    rnd(F.col("submitted") - F.col("allowed"), 2).alias("friction"),
                    rnd(ratio("allowed", "months"), 2).alias("weighted_rate"))


def dme_code_economics(dme: DataFrame, cap: int = 36, codes: Sequence[str] | None = OXYGEN) -> DataFrame:
    """Per code: months and share, claims, patients, referrers, spend, markup, rates over 1, 12, cap months."""
    t = dme_totals()
    per = _codes(dme, codes).groupBy("code").agg(*[t[n].alias(n) for n in
                                                   ("months", "claims", "benes", "referrers", "allowed", "submitted")])
    return per.select(
        "code", "months", pct("months", F.sum("months").over(_everything()), 1).alias("months_pct"),
        "claims", "benes", "referrers", "allowed", "submitted",
        rnd(ratio("submitted", "allowed"), 2).alias("markup"),
        rnd(ratio("allowed", "months"), 2).alias("rate"),
        rnd(F.lit(12.0) * ratio("allowed", "months"), 2).alias("rate_12"),
        rnd(F.lit(float(cap)) * ratio("allowed", "months"), 2).alias("rate_cap"))


def simple_rates(dme: DataFrame, code: str) -> DataFrame:
    """Unweighted mean allowed (a) and submitted (s) over one code's rows."""
    return (dme.where(F.col("code") == code.upper())
            .agg(F.avg("avg_allowed").cast("double").alias("a"),
                 F.avg("avg_submitted").cast("double").alias("s")))


def rental_lifecycle(dme: DataFrame, code: str = "E1392") -> DataFrame:
    """Six rows of one rental code's simple-rate economics over 1, 12 and 36 months."""
    r = simple_rates(dme, code)
    rows = [("allowed_1", F.col("a")), ("allowed_12", F.col("a") * 12),
            ("allowed_36", F.col("a") * 36), ("submitted_1", F.col("s")),
            ("submitted_36", F.col("s") * 36), ("friction_36", (F.col("s") - F.col("a")) * 36)]
    return r.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), rnd(v, 2).alias("value")) for m, v in rows])))


def rental_amortization(dme: DataFrame, code: str = "E1392", cap: int = 36) -> DataFrame:
    """Paid, billed and friction for one rental code in each of three years, and over the full cap."""
    r = simple_rates(dme, code)
    periods = [(f"Month {12 * y - 11:02d}-{12 * y} (Year {y})", 12) for y in (1, 2, 3)] + [(f"Full {cap}-Month Cap", int(cap))]
    out = r.select("a", "s", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.lit(m).cast("int").alias("months")) for p, m in periods])))
    return (out.withColumn("paid", rnd(F.col("a") * F.col("months"), 2))
            .withColumn("billed", rnd(F.col("s") * F.col("months"), 2))
            .select("period", "months", "paid", "billed",
                    rnd(F.col("billed") - F.col("paid"), 2).alias("friction")))


def dme_state_market(dme: DataFrame, codes: Sequence[str] | None = OXYGEN) -> DataFrame:
    """Per referrer state: months, patients, referrers, spend, rate, markup, rural share, rank, tier."""
    t = dme_totals()
    per = _codes(dme, codes).groupBy("state").agg(
        *[t[n].alias(n) for n in ("months", "benes", "referrers", "allowed", "submitted")],
        F.coalesce(F.sum(F.when(F.col("ruca_category") == "Rural", F.col("months"))), F.lit(0)).cast("double")
        .alias("rural_months"))
    w = Window.orderBy(F.col("allowed").desc_nulls_last())
    rank = F.rank().over(w)
    return (per.select("state", "months", "benes", "referrers", "allowed", "submitted",
                       rnd(ratio("allowed", "months"), 2).alias("weighted_rate"),
                       rnd(ratio("submitted", "allowed"), 2).alias("markup"),
                       "rural_months", pct("rural_months", "months", 1).alias("rural_pct"),
                       rank.cast("int").alias("rank"))
            .withColumn("tier", F.when(F.col("rank") <= 4, 1).when(F.col("rank") <= 10, 2)
                        .otherwise(3).cast("int")))


def urban_rural_split(dme: DataFrame, codes: Sequence[str] | None = OXYGEN) -> DataFrame:
    """Months, referrers and spend per rural-urban class, with shares of the whole market."""
    t = dme_totals()
    g = with_whole(_codes(dme, codes), ["ruca_category"],
                   {n: t[n] for n in ("months", "referrers", "allowed", "benes")})
    return (g.where(F.col("ruca_category").isNotNull())
            .select("ruca_category", "months", pct("months", "whole_months", 1).alias("months_pct"),
                    "referrers", pct("referrers", "whole_referrers", 1).alias("referrers_pct"),
                    "allowed", pct("allowed", "whole_allowed", 1).alias("allowed_pct"), "benes"))


def rural_burden(dme: DataFrame, high_burden: Sequence[str] = HIGH_BURDEN_STATES,
                 codes: Sequence[str] | None = OXYGEN) -> DataFrame:
    """Rural months, spend and referrers per state, flagging fixed high-burden states."""
    t = dme_totals()
    per = (_codes(dme, codes).where(F.col("ruca_category") == "Rural").groupBy("state")
           .agg(*[t[n].alias(n) for n in ("months", "allowed", "referrers")]))
    return per.select("state", "months", "allowed", "referrers",
                      F.coalesce(F.col("state").isin(list(high_burden)), F.lit(False)).alias("high_burden"))


def referral_channels(dme: DataFrame, labels: dict[str, str] = CHANNELS,
                      codes: Sequence[str] | None = OXYGEN) -> DataFrame:
    """Per referring specialty: months, spend, share of the whole market, referrers, rank and sales channel."""
    t = dme_totals()
    g = with_whole(_codes(dme, codes), ["specialty"],
                   {n: t[n] for n in ("months", "allowed", "referrers")})
    named = g.where(F.col("specialty").isNotNull())
    w = Window.orderBy(F.col("allowed").desc_nulls_last())
    return named.select("specialty", "months", "allowed",
                        pct("allowed", "whole_allowed", 2).alias("share_pct"), "referrers",
                        F.rank().over(w).cast("int").alias("rank"),
                        lookup("specialty", labels, OTHER_CHANNEL).alias("label"))


def core_specialty_share(dme: DataFrame, specialties: Sequence[str] = CORE_SPECIALTIES,
                         codes: Sequence[str] | None = OXYGEN) -> DataFrame:
    """Allowed share and referrers of a fixed set of core referring specialties."""
    core = F.lower(F.trim("specialty")).isin([s.strip().lower() for s in specialties])
    a = _codes(dme, codes).agg(
        F.sum(F.when(core, F.col("months") * F.col("avg_allowed"))).cast("double").alias("core_allowed"),
        dsum("months", "avg_allowed").alias("total_allowed"),
        F.countDistinct(F.when(core, F.col("npi"))).cast("bigint").alias("core_referrers"))
    return a.select("core_allowed", "total_allowed",
                    pct("core_allowed", "total_allowed", 1).alias("share_pct"), "core_referrers")


def technology_transition(dme: DataFrame, legacy: str = "E0434", min_months: float = 100,
                          codes: Sequence[str] | None = OXYGEN) -> DataFrame:
    """States above a months floor banded by the legacy code's share of months."""
    per = _codes(dme, codes).groupBy("state").agg(
        F.sum("months").cast("double").alias("months"),
        F.sum(F.when(F.col("code") == legacy, F.col("months"))).cast("double").alias("legacy_months"))
    share = F.lit(100.0) * ratio(F.coalesce("legacy_months", F.lit(0.0)), "months")
    return (per.where(F.col("months") > min_months)
            .select("state", "months", F.coalesce("legacy_months", F.lit(0.0)).alias("legacy_months"),
                    rnd(share, 2).alias("legacy_pct"),
                    band(share, [(5, "Legacy"), (2, "Transitioning")], "Concentrator").alias("status")))


SEGMENTS = [(10, "1-10"), (30, "11-30"), (100, "31-100"), (300, "101-300")]


def provider_segments(dme: DataFrame, code: str = "E1392") -> DataFrame:
    """Referrers of one code bucketed by their months: counts, share, months and spend.

    The per-referrer sums are a partial aggregate keyed by NPI; only the five
    bucket rows reach the final share window.
    """
    per = (dme.where(F.col("code") == code.upper()).groupBy("npi")
           .agg(F.sum("months").alias("m"), dsum("months", "avg_allowed").alias("a")))
    m = F.col("m")
    bucket = None
    for edge, label in SEGMENTS:
        bucket = F.when(m <= edge, label) if bucket is None else bucket.when(m <= edge, label)
    bucket = bucket.otherwise("300+")
    seg = per.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("providers"),
        F.sum("m").cast("double").alias("months"), F.sum("a").alias("allowed"))
    return seg.select("bucket", "providers",
                      pct("providers", F.sum("providers").over(_everything()), 1).alias("providers_pct"),
                      "months", "allowed")


# ----------------------------------------------------- integrated market

def market_layers(svc: DataFrame, dme: DataFrame, em_share: float = 0.08) -> DataFrame:
    """Unrounded allowed and submitted of the three layers: tests, attributed visits, equipment."""
    def layer(name: str, codes: Sequence[str], share: float):
        services = F.when(F.col("code").isin(list(codes)), F.col("services"))
        return F.struct(F.lit(name).alias("layer"),
                        *((dsum(services, f"avg_{c}") * F.lit(share)).alias(c) for c in ("allowed", "submitted")))
    s = _codes(svc, LUNG_TESTS + OFFICE_VISITS).agg(
        F.array(layer("Diagnostics", LUNG_TESTS, 1.0), layer("Office Visits", OFFICE_VISITS, em_share)).alias("layers"))
    e = dme_kpis(dme).select(F.lit("Equipment").alias("layer"), "allowed", "submitted")
    return s.select(F.inline("layers")).unionByName(e)


def market_stack(layers: DataFrame) -> DataFrame:
    """Per layer: spend, markup, friction and an all-payer range (x3 to x5), money to 0 places."""
    return layers.select("layer", rnd("allowed", 0).alias("allowed"), rnd("submitted", 0).alias("submitted"),
                         rnd(ratio("submitted", "allowed"), 2).alias("markup"),
                         rnd(F.col("submitted") - F.col("allowed"), 0).alias("friction"),
                         rnd(F.col("allowed") * 3, 0).alias("payer_low"),
                         rnd(F.col("allowed") * 5, 0).alias("payer_high"))


def market_total(layers: DataFrame) -> DataFrame:
    """Sum of the unrounded layers with the all-payer range and blended markup."""
    a = layers.agg(F.sum("allowed").alias("allowed"), F.sum("submitted").alias("submitted"))
    return a.select(rnd("allowed", 0).alias("allowed"), rnd("submitted", 0).alias("submitted"),
                    rnd(F.col("allowed") * 3, 0).alias("payer_low"),
                    rnd(F.col("allowed") * 5, 0).alias("payer_high"),
                    rnd(ratio("submitted", "allowed"), 2).alias("blended_markup"))


def friction_severity(layers: DataFrame) -> DataFrame:
    """Band each layer by its (unrounded) markup."""
    m = ratio("submitted", "allowed")
    return layers.select("layer", rnd(m, 2).alias("markup"),
                         band(m, [(5, "Extreme"), (3.5, "High"), (2.5, "Moderate")], "Low").alias("severity"))


def diagnosis_funnel(svc: DataFrame, share: float = 0.08, prevalence: int = 6_200_000,
                     test_code: str = "94729") -> DataFrame:
    """Attributed visits per office test, and patients untested against prevalence.

    Tested patients are the peak beneficiaries of each lung test, added up.
    """
    def of(codes: Sequence[str], column: str):
        return F.when(F.col("code").isin(list(codes)), F.col(column))
    peaks = F.array_compact(F.array(*[F.max(of([c], "benes")) for c in LUNG_TESTS]))
    a = _codes(svc, [*LUNG_TESTS, *OFFICE_VISITS, test_code]).agg(
        (F.sum(of(OFFICE_VISITS, "services")).cast("double") * F.lit(share)).alias("visits"),
        F.sum(F.when(_office(), of([test_code], "services"))).cast("double").alias("tests"), peaks.alias("peaks"))
    tested = F.aggregate("peaks", F.lit(0).cast("bigint"), lambda total, peak: total + peak)
    c = a.select("visits", "tests", F.when(F.size("peaks") > 0, tested).alias("tested"))
    untested = F.lit(prevalence).cast("bigint") - F.col("tested")
    return c.select("visits", "tests", rnd(ratio("visits", "tests"), 1).alias("visits_per_test"),
                    "tested", untested.alias("untested"),
                    pct(untested, F.lit(float(prevalence)), 1).alias("untested_pct"))


def ltv_rates(svc: DataFrame, dme: DataFrame, rounded: bool = True) -> DataFrame:
    """Simple rates used by the lifetime-value model: office rows of 94060, 99213, 99214
    and all rows of E1392 (rounded to cents when ``rounded``)."""
    office = svc.where(_office())
    r = office.agg(*[F.avg(F.when(F.col("code") == c, F.col("avg_allowed"))).cast("double").alias(f"r{c}")
                     for c in ("94060", "99213", "99214")])
    o = dme.where(F.col("code") == "E1392").agg(F.avg("avg_allowed").cast("double").alias("rE1392"))
    c = combine_rows(r, o)
    if rounded:
        c = c.select(*[rnd(n, 2).alias(n) for n in c.columns])
    return c


def _ltv_terms(test_price: float):
    once = F.lit(test_price) + F.col("r94060") + F.col("r99214")
    yearly = F.lit(2.2) * F.col("r99213") + F.col("r99214")
    oxygen = F.lit(12.0) * F.col("rE1392")
    return once, yearly, oxygen


def patient_ltv(svc: DataFrame, dme: DataFrame, test_price: float = 99.0) -> DataFrame:
    """Lifetime value of one patient over year one, later years and 36 months."""
    once, yearly, oxygen = _ltv_terms(test_price)
    r = ltv_rates(svc, dme, rounded=True)
    y1 = once + yearly + oxygen
    later = yearly + oxygen
    return r.select(rnd(y1, 0).alias("year_1"), rnd(later, 0).alias("later_year"),
                    rnd(y1 + F.lit(2.0) * later, 0).alias("month_36"),
                    rnd(once + yearly + F.lit(2.0) * yearly, 0).alias("month_36_no_oxygen"))


def cohort_projection(svc: DataFrame, dme: DataFrame, n: int = 10_000, on_dme: float = 0.30,
                      test_price: float = 99.0) -> DataFrame:
    """Lifetime value of a cohort of ``n`` patients, a share ``on_dme`` on oxygen.

    Screening and lung tests are paid once, visits each year, and oxygen over
    36 months.  Uses the unrounded rates; money to 0 places.
    """
    once, yearly, oxygen = _ltv_terms(test_price)
    r = ltv_rates(svc, dme, rounded=False)
    nn = F.lit(float(n))
    ox = F.lit(float(n) * on_dme) * oxygen
    y1 = nn * (once + yearly) + ox
    later = nn * yearly + ox
    return r.select(F.lit(n).cast("bigint").alias("cohort"), F.lit(float(on_dme)).alias("on_oxygen"),
                    rnd(nn * F.lit(test_price), 0).alias("screening"),
                    rnd(nn * F.col("r94060"), 0).alias("lung_tests"),
                    rnd(nn * yearly, 0).alias("yearly_visits"),
                    rnd(F.lit(3.0) * ox, 0).alias("oxygen_36"),
                    rnd(y1, 0).alias("year_1"), rnd(later, 0).alias("later_year"),
                    rnd(y1 + F.lit(2.0) * later, 0).alias("month_36"),
                    rnd(ratio(y1 + F.lit(2.0) * later, nn), 2).alias("per_patient_36"))


def service_state_ranks(svc_state: DataFrame, tests: Sequence[str] = LUNG_TESTS,
                        visits: Sequence[str] = OFFICE_VISITS) -> DataFrame:
    """Each test state's ranks by allowed spend on tests and on visits, from one read of the services.

    A state without visits has a NULL rank there, and so has the group of rows without a state.
    """
    kind = F.when(F.col("code").isin(list(tests)), "tests").otherwise("visits")
    per = (_codes(svc_state, [*tests, *visits]).groupBy("state", kind.alias("kind"))
           .agg(dsum("services", "avg_allowed").alias("allowed")))
    ranked = per.withColumn("rank", F.rank().over(
        Window.partitionBy("kind").orderBy(F.col("allowed").desc_nulls_last())))
    return ranked.groupBy("state").agg(
        F.max(F.when(F.col("kind") == "tests", F.col("rank"))).alias("rank_tests"),
        F.max(F.when((F.col("kind") == "visits") & F.col("state").isNotNull(), F.col("rank"))).alias("rank_visits")
    ).where("rank_tests is not null")


def composite_state_tier(services: DataFrame, oxygen: DataFrame, missing: int = 99) -> DataFrame:
    """Sum of three allowed-spend ranks per test state; low sums are the best markets.

    ``services`` comes from ``service_state_ranks``, ``oxygen`` from ``dme_state_market``.
    """
    j = services.join(oxygen.select("state", F.col("rank").alias("rank_oxygen")), "state", "left")
    r = [F.coalesce(F.col(c), F.lit(missing)).cast("int").alias(c)
         for c in ("rank_tests", "rank_visits", "rank_oxygen")]
    j = j.select("state", *r)
    total = F.col("rank_tests") + F.col("rank_visits") + F.col("rank_oxygen")
    return (j.withColumn("total", total.cast("int"))
            .withColumn("tier", F.when(F.col("total") <= 12, 1).when(F.col("total") <= 25, 2)
                        .otherwise(3).cast("int")))


def copd_findings(total: DataFrame, funnel: DataFrame, dme: DataFrame, ltv: DataFrame,
                  rural: DataFrame, core: DataFrame) -> DataFrame:
    """Eight headline findings, numeric value and formatted text, one row each."""
    c = combine_rows(
        total.select(F.col("allowed").alias("market"), F.col("blended_markup").alias("markup")),
        funnel.select("visits_per_test", "untested_pct"),
        dme.select(F.col("allowed").alias("dme_allowed")),
        ltv.select(F.col("month_36").alias("ltv_36")),
        rural.where(F.col("ruca_category") == "Rural").select(F.col("allowed_pct").alias("rural_share")),
        core.select(F.col("share_pct").alias("core_share")))

    def money(x):
        return F.concat(F.lit("$"), F.format_string("%,.0f", F.col(x)))

    def num(x, fmt):
        return F.format_string(fmt, F.col(x))

    items = [
        ("Total market allowed", "market", money("market")),
        ("Attributed visits per office test", "visits_per_test", num("visits_per_test", "%.1f")),
        ("Patients untested (%)", "untested_pct", num("untested_pct", "%.1f%%")),
        ("Oxygen equipment allowed", "dme_allowed", money("dme_allowed")),
        ("Patient 36-month value", "ltv_36", money("ltv_36")),
        ("Blended markup", "markup", num("markup", "%.2fx")),
        ("Rural share of oxygen spend (%)", "rural_share", num("rural_share", "%.1f%%")),
        ("Core specialty share of oxygen spend (%)", "core_share", num("core_share", "%.1f%%")),
    ]
    return c.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("finding"),
                 dbl(colname).alias("value"),
                 F.when(F.col(colname).isNotNull(), fmt).alias("display"))
        for i, (name, colname, fmt) in enumerate(items)])))


def key_findings(svc: DataFrame, codes: Sequence[str] | None = LUNG_TESTS) -> DataFrame:
    """Six headline rows, raw and formatted: allowed, services, markup, friction and the
    office share of services and of allowed."""
    a = _codes(svc, codes).agg(
        dsum("services", "avg_allowed").alias("allowed"),
        dsum("services", "avg_submitted").alias("submitted"),
        F.sum("services").cast("double").alias("services"),
        F.sum(F.when(_office(), F.col("services"))).cast("double").alias("office_services"),
        F.sum(F.when(_office(), F.col("services") * F.col("avg_allowed"))).cast("double")
        .alias("office_allowed"))
    items = [
        ("Total allowed", F.col("allowed"), "$%,.0f"),
        ("Total services", F.col("services"), "%,.0f"),
        ("Markup (submitted / allowed)", rnd(ratio("submitted", "allowed"), 2), "%.2fx"),
        ("Friction (submitted - allowed)", rnd(F.col("submitted") - F.col("allowed"), 2), "$%,.0f"),
        ("Office share of services (%)", pct(F.coalesce("office_services", F.lit(0.0)), "services", 1), "%.1f%%"),
        ("Office share of allowed (%)", pct(F.coalesce("office_allowed", F.lit(0.0)), "allowed", 1), "%.1f%%"),
    ]
    return a.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("finding"), dbl(v).alias("value"),
                 F.when(v.isNotNull(), F.format_string(fmt, dbl(v))).alias("display"))
        for i, (name, v, fmt) in enumerate(items)])))
