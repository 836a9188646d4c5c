"""Providers beside the claims: who refers equipment, and where too few serve the patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremarket.functions.codes import (DEFAULT_CODE_DOMAIN, DEFAULT_SPECIALTY_DOMAIN, norm_code,
                                        specialty_rule)
from caremarket.functions.measures import clean, pct, ratio, wsum
from caremarket.functions.ranking import number_rows
from caremarket.functions.states import to_postal
from caremarket.sources.registry import active


def provider_master(providers: DataFrame) -> DataFrame:
    """One row per NPI: name, canonical specialty with its domain, and state; NULL where blank."""
    one = providers.groupBy(F.col("Rndrng_NPI").alias("npi")).agg(F.min(F.struct(
        clean("Rndrng_Prvdr_Last_Org_Name").alias("name"), clean("Rndrng_Prvdr_Type").alias("type"),
        to_postal("Rndrng_Prvdr_State_Abrvtn").alias("state"))).alias("p")).select("npi", "p.*")
    specialty, domain = specialty_rule("type")
    return one.select("npi", "name", F.when(F.col("type").isNotNull(), specialty).alias("specialty"),
                      F.when(F.col("type").isNotNull(), domain).alias("domain"), "state")


def referrer_targets(dme: DataFrame, providers: DataFrame, registry: DataFrame) -> DataFrame:
    """Campaign list: every equipment referrer of each condition, ranked by allowed spend in their state.

    Claims are summed per referrer and code before they meet the conditions'
    equipment lists. A referrer whom the provider master lacks has no name,
    specialty or state, and is never a target. Ranks are numbered across tasks,
    for a large state can hold a good part of all referrers.
    """
    volumes = dme.groupBy("npi", "code").agg(
        F.sum("months").alias("months"), F.sum("claims").alias("claims"), wsum("months", "avg_allowed").alias("allowed"))
    wanted = (active(registry).where("has_dme_source")
              .select("condition_name", "tier", "b2b_target", F.explode(F.array_distinct(F.transform("dme_codes", norm_code)))
                      .alias("code")))
    per = (volumes.join(wanted, "code").groupBy("condition_name", "tier", "b2b_target", "npi")
           .agg(*(F.sum(c).alias(c) for c in ("months", "claims", "allowed"))))
    known = per.join(provider_master(providers).drop("domain"), "npi", "left")
    ranked = number_rows(known, ["condition_name", "state"], [F.col("allowed").desc_nulls_last(), F.col("npi")])
    target = F.lower(F.trim("specialty")) == F.lower(F.trim("b2b_target"))
    return ranked.select("condition_name", "tier", "npi", "name", "specialty", "state", F.col("months").cast("double").alias("months"),
                         F.col("claims").cast("bigint").alias("claims"), F.col("allowed").cast("double").alias("allowed"),
                         F.coalesce(target, F.lit(False)).alias("is_target"), "rank")


def untapped_domains(specialty_fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Specialty domains by their spending in states where too few of their providers serve the patients.

    A state is untapped when it has claims in a domain but no provider of it, or
    more patients for each provider than the domain has over all. Claims and
    providers meet as sums by domain and state, which don't grow with either table.
    """
    claims = specialty_fact.groupBy("domain", "state").agg(
        F.sum("benes").alias("benes"), F.sum(F.col("allowed").cast("decimal(38,9)")).alias("allowed"))
    domain = F.when(F.col("domain") == DEFAULT_SPECIALTY_DOMAIN, DEFAULT_CODE_DOMAIN).otherwise(F.col("domain"))
    serving = (provider_master(providers).where("domain is not null").groupBy(domain.alias("of"), F.col("state").alias("in"))
               .agg(F.count("*").alias("providers")))
    over_all = serving.groupBy("of").agg(F.sum("providers").alias("all_providers"))
    here = (claims.join(serving, (F.col("domain") == F.col("of")) & (F.col("state") == F.col("in")), "left").drop("of", "in")
            .join(over_all, F.col("domain") == F.col("of"), "left"))
    all_benes = F.sum("benes").over(Window.partitionBy("domain"))
    few = F.col("providers").isNull() | (ratio("benes", "providers") > ratio(all_benes, "all_providers"))
    untapped = F.coalesce(F.col("state").isNotNull() & few, F.lit(False))
    per = here.withColumn("untapped", untapped).groupBy("domain").agg(
        F.sum("benes").cast("bigint").alias("benes"), F.sum("allowed").cast("double").alias("allowed"),
        F.coalesce(F.max("all_providers"), F.lit(0)).cast("bigint").alias("providers"),
        F.count_if("untapped").cast("bigint").alias("untapped_states"),
        F.when(F.count_if("untapped") == 0, 0.0).otherwise(F.sum(F.when(F.col("untapped"), F.col("allowed"))).cast("double"))
        .alias("untapped_allowed"))
    rank = F.rank().over(Window.orderBy(F.col("untapped_allowed").desc_nulls_last()))  # a row per domain
    return per.withColumns({"untapped_pct": pct("untapped_allowed", "allowed", 1), "rank": rank.cast("int")})
