"""Dimensions: diagnosis, procedure, specialty and geography.

Every dimension is keyed so that joining it to a fact never multiplies rows:
the procedure dimension keeps one description per code (blank modifier
first) and the geography dimension one row per state, whatever the number of
payment localities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremarket.functions.codes import (body_system, disease_state, icd_key,
                                        match_codes_to_conditions, norm_code,
                                        procedure_category, procedure_signal, is_monitoring,
                                        specialty_rule)
from caremarket.functions.measures import band, clean, tcast
from caremarket.functions.states import to_postal
from caremarket.sources.registry import active

OTHER_CONDITION = "Other Chronic / Clinical"
OTHER_SYSTEM = "General Medicine"


def code_master(hcpcs: DataFrame) -> DataFrame:
    """One row per trimmed upper-cased code with its description.

    The description is the blank-modifier row's, else the lowest modifier's;
    the code master repeats a code once per modifier.
    """
    keyed = hcpcs.select(
        norm_code("HCPCS").alias("code"),
        F.struct(clean("MOD").isNotNull().alias("has_mod"), F.coalesce(clean("MOD"), F.lit("")).alias("mod"),
                 clean("DESCRIPTION").alias("description")).alias("k"),
    ).where(F.col("code").isNotNull() & (F.col("code") != ""))
    return keyed.groupBy("code").agg(F.min("k").alias("k")).select(
        "code", F.col("k.description").alias("description"))


def procedure_signals(hcpcs: DataFrame) -> DataFrame:
    """Per code: category, commercial signal by exact code and monitoring flag."""
    return code_master(hcpcs).select(
        "code", "description", procedure_category("code").alias("category"),
        procedure_signal("code").alias("signal"), is_monitoring("code").alias("monitoring"))


def procedure_dim(hcpcs: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per code and each active condition linked by range or exact list.

    A code linked to no condition keeps one row with a NULL condition and
    signal 'Standard Care'.
    """
    codes = code_master(hcpcs)
    pairs = match_codes_to_conditions(codes.select("code"), active(registry)).select(
        "code", "condition_name")
    return (codes.join(pairs, "code", "left")
            .select("code", "description", procedure_category("code").alias("category"),
                    "condition_name",
                    F.when(F.col("condition_name").isNull(), F.lit("Standard Care"))
                    .otherwise(F.lit("Condition Linked")).alias("signal")))


def procedure_lookup(hcpcs: DataFrame) -> DataFrame:
    """Code, description and category at one row per code, for enriching facts."""
    return code_master(hcpcs).select("code", "description",
                                     procedure_category("code").alias("category"))


def icd_codes(icd: DataFrame) -> DataFrame:
    """Distinct normalised ICD-10 codes with description and billable flag.

    The description is the short description of the code's first row in
    ``sort_order``.
    """
    keyed = icd.select(icd_key("icd10_code").alias("icd10_code"),
                       F.struct(F.col("sort_order"), clean("description_short").alias("d"),
                                (F.trim("is_billable") == "1").alias("b")).alias("k")
                       ).where("icd10_code IS NOT NULL")
    return keyed.groupBy("icd10_code").agg(F.min("k").alias("k")).select(
        "icd10_code", F.col("k.d").alias("description"), F.col("k.b").alias("billable"))


def diagnosis_dim(icd: DataFrame, registry: DataFrame) -> DataFrame:
    """Each ICD-10 code attached to the active conditions whose prefixes it starts with.

    Prefix matching is an equi-join: every code is exploded into its own
    prefixes (at most its length, seven characters for ICD-10) and joined to
    the registry's dot-free prefixes.  Unmatched codes get the catch-all.
    """
    codes = icd_codes(icd)
    reg = (active(registry)
           .select("condition_name", "body_system",
                   F.explode(F.array_distinct(F.transform("icd_prefixes", lambda p: icd_key(p))))
                   .alias("prefix"))
           .where("prefix IS NOT NULL"))
    exploded = codes.select(
        "icd10_code",
        F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.length("icd10_code"), F.lit(1))),
                              lambda n: F.substring(F.col("icd10_code"), 1, n))).alias("prefix"))
    linked = (exploded.join(reg, "prefix")
              .select("icd10_code", "condition_name", "body_system")
              .dropDuplicates(["icd10_code", "condition_name"]))
    return (codes.join(linked, "icd10_code", "left")
            .select("icd10_code", "description", "billable",
                    F.coalesce("condition_name", F.lit(OTHER_CONDITION)).alias("condition_name"),
                    F.when(F.col("condition_name").isNull(), F.lit(OTHER_SYSTEM))
                    .otherwise(F.col("body_system")).alias("body_system")))


def diagnosis_clusters(icd: DataFrame) -> DataFrame:
    """Disease state by first matching prefix and body system by first letter."""
    codes = icd.select(icd_key("icd10_code").alias("icd10_code")).where(
        "icd10_code IS NOT NULL").distinct()
    d = disease_state("icd10_code")
    return codes.select("icd10_code", d.alias("disease_state"),
                        body_system("icd10_code", d).alias("body_system"))


def specialty_dim(providers: DataFrame) -> DataFrame:
    """Distinct provider-type texts mapped to a canonical specialty and domain."""
    types = providers.select(clean("Rndrng_Prvdr_Type").alias("provider_type")).where(
        "provider_type IS NOT NULL").distinct()
    spec, dom = specialty_rule("provider_type")
    return types.select("provider_type", spec.alias("canonical_specialty"), dom.alias("domain"))


def geography_dim(gpci: DataFrame) -> DataFrame:
    """One row per state: lowest MAC, locality count, mean floored work GPCI, cost tier.

    The cost index has one row per payment locality (a state may have many),
    so the dimension is grouped to the state before any fact joins it.
    """
    rows = gpci.where(clean("state").isNotNull())
    g = rows.groupBy(to_postal("state").alias("state")).agg(
        F.min(clean("mac")).alias("mac"),
        F.count(F.lit(1)).alias("localities"),
        F.avg(tcast(clean("pw_gpci_with_floor"), "decimal(18,9)")).alias("_g"))
    gp = F.col("_g").cast("double")
    return g.select("state", "mac", F.col("localities").cast("bigint").alias("localities"),
                    gp.alias("gpci"),
                    band(F.col("_g"), [(1.1, "High"), (1.0, "Average")], "Low").alias("cost_tier"))


def anesthesia_by_state(anes: DataFrame, gpci: DataFrame) -> DataFrame:
    """Mean non-qualifying anesthesia conversion factor per state.

    Factor rows match locality rows on the trimmed contractor / MAC and the
    locality compared as an integer ('00' equals '0'); blank rows and
    unmatched factor rows are left out.  A (MAC, locality) pair listed under
    several states counts for each of them; listed twice under one state
    (for instance spelled once as a name and once as a code) it counts once.
    """
    f = anes.select(clean("contractor").alias("mac"),
                    tcast(clean("locality"), "int").alias("loc"),
                    tcast(clean("non_qualifying_factor"), "decimal(18,9)").alias("factor")
                    ).where("mac IS NOT NULL AND loc IS NOT NULL")
    loc = (gpci.select(clean("mac").alias("mac"),
                       tcast(clean("locality_number"), "int").alias("loc"),
                       to_postal("state").alias("state"))
           .where("mac IS NOT NULL AND loc IS NOT NULL AND state IS NOT NULL")
           .distinct())
    return (f.join(loc, ["mac", "loc"])
            .groupBy("state").agg(F.avg("factor").cast("double").alias("factor"),
                                  F.count(F.lit(1)).cast("bigint").alias("rows")))
