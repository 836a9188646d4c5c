"""Diagnostic-and-device market study, with sleep-apnea defaults.

Tests are geo-service rows (National unless stated); devices are equipment
rows.  Lab tests are 95810 and 95811; home tests G0398-G0400, 95800 and
95806; devices E0601, E0470 and E0471.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremarket.functions.measures import combine_rows, dbl, dsum, lookup, pct, ratio, rnd
from caremarket.operators.copd import _codes, _everything

LAB_TESTS = ["95810", "95811"]
HOME_TESTS = ["G0398", "G0399", "G0400", "95800", "95806"]
SLEEP_TESTS = LAB_TESTS + HOME_TESTS
DEVICES = ["E0601", "E0470", "E0471"]
# Published 13-month rental caps per device code.
DEVICE_CAPS = {"E0601": 671, "E0470": 1655, "E0471": 4008}


def diagnostic_topline(svc: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Allowed, services, patients and submitted charges (all codes unless listed)."""
    return _codes(svc, codes).agg(
        dsum("services", "avg_allowed").alias("allowed"),
        F.sum("services").cast("double").alias("services"),
        F.sum("benes").cast("bigint").alias("benes"),
        dsum("services", "avg_submitted").alias("submitted"))


def diagnostic_breakdown(svc: DataFrame, codes: Sequence[str] | None = SLEEP_TESTS) -> DataFrame:
    """Per code and description: services, patients, simple and weighted rates, allowed."""
    per = _codes(svc, codes).groupBy("code", "description").agg(
        F.sum("services").cast("double").alias("services"),
        F.sum("benes").cast("bigint").alias("benes"),
        F.avg("avg_allowed").cast("double").alias("_simple"),
        dsum("services", "avg_allowed").alias("allowed"))
    return per.select("code", "description", "services", "benes",
                      rnd("_simple", 2).alias("simple_rate"),
                      rnd(ratio("allowed", "services"), 2).alias("weighted_rate"), "allowed")


def modality(c: str = "code"):
    return (F.when(F.col(c).isin(LAB_TESTS), F.lit("In-Lab"))
            .when(F.col(c).isin(HOME_TESTS), F.lit("HST")).otherwise(F.lit("Other")))


def lab_home_split(svc: DataFrame, codes: Sequence[str] | None = SLEEP_TESTS) -> DataFrame:
    """Allowed, services, patients and density for in-lab, home and other tests."""
    per = _codes(svc, codes).groupBy(modality().alias("modality")).agg(
        dsum("services", "avg_allowed").alias("allowed"),
        F.sum("services").cast("double").alias("services"),
        F.sum("benes").cast("bigint").alias("benes"))
    return per.select("modality", "allowed", "services", "benes",
                      rnd(ratio("services", "benes"), 2).alias("density"))


def code_density(svc: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Services per summed patients per code."""
    per = _codes(svc, codes).groupBy("code").agg(
        F.sum("services").cast("double").alias("services"),
        F.sum("benes").cast("bigint").alias("benes"))
    return per.select("code", "services", "benes", rnd(ratio("services", "benes"), 2).alias("density"))


def diagnostic_states(svc_state: DataFrame, codes: Sequence[str] | None = SLEEP_TESTS) -> DataFrame:
    """Test services, patients and allowed per state, by allowed descending."""
    per = _codes(svc_state, codes).groupBy("state").agg(
        F.max("geo_desc").alias("state_name"),
        F.sum("services").cast("double").alias("services"),
        F.sum("benes").cast("bigint").alias("benes"),
        dsum("services", "avg_allowed").alias("allowed"))
    return per.orderBy(F.col("allowed").desc_nulls_last(), "state")


def device_billing(dme: DataFrame, codes: Sequence[str] = DEVICES) -> DataFrame:
    """Per device code: rentals (months), patients, submitted, allowed, payment."""
    return _codes(dme, codes).groupBy("code").agg(
        F.sum("months").cast("double").alias("rentals"),
        F.sum("benes").cast("bigint").alias("benes"),
        dsum("months", "avg_submitted").alias("submitted"),
        dsum("months", "avg_allowed").alias("allowed"),
        dsum("months", "avg_payment").alias("payment"))


def device_friction(billing: DataFrame) -> DataFrame:
    """Grand totals of device billing with friction and allowed as a share of submitted."""
    a = billing.agg(F.sum("submitted").alias("submitted"), F.sum("allowed").alias("allowed"),
                    F.sum("payment").alias("payment"))
    return a.select("submitted", "allowed", "payment",
                    rnd(F.col("submitted") - F.col("allowed"), 2).alias("friction"),
                    pct("allowed", "submitted", 1).alias("allowed_pct"))


def device_rental_summary(dme: DataFrame, codes: Sequence[str] = DEVICES,
                          caps: dict[str, int] | None = None) -> DataFrame:
    """Rental rows per device: patients, allowed, weighted rate and cap, plus a total row.

    The total row (code NULL) comes from the same ``rollup`` as the code rows.
    """
    caps = DEVICE_CAPS if caps is None else caps
    cap_map = F.create_map(*[x for k, v in caps.items() for x in (F.lit(k), F.lit(v))])
    r = _codes(dme, codes).where(F.col("rental"))
    g = r.rollup("code").agg(F.sum("benes").cast("bigint").alias("benes"),
                             dsum("months", "avg_allowed").alias("allowed"),
                             F.sum("months").alias("_months"),
                             F.grouping_id().alias("_gid"))
    is_total = F.col("_gid") == 1
    return (g.select("code", "benes", "allowed",
                     F.when(is_total, F.lit(None)).otherwise(rnd(ratio("allowed", "_months"), 2))
                     .alias("weighted_rate"),
                     F.when(is_total, F.lit(None))
                     .otherwise(F.try_element_at(cap_map, F.col("code"))).cast("bigint").alias("cap"),
                     F.col("_gid"))
            .orderBy("_gid", "code").drop("_gid"))


def combined_market(svc: DataFrame, dme: DataFrame, codes: Sequence[str] | None = SLEEP_TESTS,
                    devices: Sequence[str] = DEVICES) -> DataFrame:
    """Tests, each device and a total: allowed, patients (suppressed as 0), services, share."""
    tests = _codes(svc, codes).agg(
        dsum("services", "avg_allowed").alias("allowed"),
        F.coalesce(F.sum("benes"), F.lit(0)).cast("bigint").alias("benes"),
        F.sum("services").cast("double").alias("services")).select(
        F.lit("Diagnostics").alias("segment"), "allowed", "benes", "services")
    dev = _codes(dme, devices).groupBy(F.col("code").alias("segment")).agg(
        dsum("months", "avg_allowed").alias("allowed"),
        F.coalesce(F.sum("benes"), F.lit(0)).cast("bigint").alias("benes"),
        F.sum("months").cast("double").alias("services"))
    parts = tests.unionByName(dev)
    rows = (parts.rollup("segment").agg(
        F.sum("allowed").alias("allowed"), F.sum("benes").cast("bigint").alias("benes"),
        F.sum("services").alias("services"), (F.grouping_id() == 1).alias("_t"))
        .withColumn("segment", F.when(F.col("_t"), "Total").otherwise(F.col("segment"))))
    whole = F.max(F.when(F.col("_t"), F.col("allowed"))).over(_everything())
    return (rows.select("segment", "allowed", "benes", "services",
                        pct("allowed", whole, 1).alias("share"), "_t")
            .orderBy("_t", F.col("allowed").desc_nulls_last()).drop("_t"))


def referring_specialties(dme: DataFrame, labels: dict[str, str] | None = None,
                          codes: Sequence[str] = DEVICES) -> DataFrame:
    """Per referring specialty (NULL kept): referrers, services, allowed and share."""
    per = _codes(dme, codes).groupBy("specialty").agg(
        F.countDistinct("npi").cast("bigint").alias("referrers"),
        F.sum("months").cast("double").alias("services"),
        dsum("months", "avg_allowed").alias("allowed"))
    out = per.select("specialty", "referrers", "services", "allowed",
                     pct("allowed", F.sum("allowed").over(_everything()), 1).alias("share"))
    if labels:
        out = out.withColumn("label", lookup("specialty", labels))
    return out


def geographic_access(dme: DataFrame, codes: Sequence[str] = DEVICES) -> DataFrame:
    """Per rural-urban class (NULL as 'Unknown'): referrers, services, allowed, share, rate."""
    per = _codes(dme, codes).groupBy(
        F.coalesce("ruca_category", F.lit("Unknown")).alias("ruca_category")).agg(
        F.countDistinct("npi").cast("bigint").alias("referrers"),
        F.sum("months").cast("double").alias("services"),
        dsum("months", "avg_allowed").alias("allowed"))
    return per.select("ruca_category", "referrers", "services", "allowed",
                      pct("allowed", F.sum("allowed").over(_everything()), 1).alias("share"),
                      rnd(ratio("allowed", "services"), 2).alias("weighted_rate"))


def evidence_summary(svc: DataFrame, dme: DataFrame, codes: Sequence[str] | None = SLEEP_TESTS,
                     devices: Sequence[str] = DEVICES,
                     referrer_text: str = "nurse practitioner") -> DataFrame:
    """Three computed evidence rows: combined allowed, device markup, NP referrers."""
    t = _codes(svc, codes).agg(dsum("services", "avg_allowed").alias("test_allowed"))
    d = _codes(dme, devices).agg(
        dsum("months", "avg_allowed").alias("device_allowed"),
        dsum("months", "avg_submitted").alias("device_submitted"),
        F.countDistinct(F.when(F.lower(F.col("specialty")).contains(referrer_text), F.col("npi")))
        .cast("bigint").alias("np_referrers"))
    c = combine_rows(t, d)
    combined = F.coalesce("test_allowed", F.lit(0.0)) + F.coalesce("device_allowed", F.lit(0.0))
    markup = rnd(ratio("device_submitted", "device_allowed"), 2)
    rows = F.array(
        F.struct(F.lit("Combined sleep market allowed").alias("evidence"), rnd(combined, 2).alias("value"),
                 F.concat(F.lit("$"), F.format_string("%,.0f", combined)).alias("detail")),
        F.struct(F.lit("Device markup").alias("evidence"), markup.alias("value"),
                 F.concat(F.format_string("%.2f", markup), F.lit("x of $"),
                          F.format_string("%,.0f", F.coalesce("device_submitted", F.lit(0.0))),
                          F.lit(" submitted")).alias("detail")),
        F.struct(F.lit("Nurse practitioner referrers").alias("evidence"), dbl("np_referrers").alias("value"),
                 F.concat(F.col("np_referrers").cast("string"), F.lit(" referring NPIs")).alias("detail")))
    return c.select(F.inline(rows))


def modality_density(svc: DataFrame) -> DataFrame:
    """Services, patients and density of lab against home tests (test rows only)."""
    m = modality()
    per = (_codes(svc, LAB_TESTS + HOME_TESTS).groupBy(m.alias("modality"))
           .agg(F.sum("services").cast("double").alias("services"),
                F.sum("benes").cast("bigint").alias("benes")))
    return per.select("modality", "services", "benes", rnd(ratio("services", "benes"), 2).alias("density"))
