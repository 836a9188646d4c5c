"""Condition registry: the data that drives every condition mart.

A condition is a row of rules — diagnosis prefixes, a procedure code range, an
exact code list, equipment codes, hospital groups and source flags.  Adding a disease is adding
a row; no code changes.  Requests are merged insert-if-new: a name already in
the registry (trimmed, case ignored) keeps its stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremarket.functions.measures import clean

REGISTRY_COLUMNS = [
    "condition_id", "condition_name", "tier", "body_system", "b2b_target", "icd_prefixes",
    "range_start", "range_end", "exact_codes", "dme_codes", "has_geo_source", "has_dme_source",
    "has_hospital_source", "em_share_pct", "dme_cap_months", "is_active",
]

# Hospital groups of a condition: inpatient DRGs, and outpatient APCs beyond its code range.
GROUP_COLUMNS = ["drg_codes", "apc_codes"]

# DRGs of requests that name none (matched on the lower-cased name):
# 190-192 COPD, 291-293 heart failure, 154-156 sleep apnea.
DRG_GROUPS: dict[str, list[str]] = {
    "copd": ["190", "191", "192"],
    "heart failure": ["291", "292", "293"],
    "sleep apnea": ["154", "155", "156"],
}


def _json_list(c: str) -> Column:
    """JSON array text as an array of trimmed strings; NULL or junk gives []."""
    arr = F.from_json(F.col(c), "array<string>")
    cleaned = F.filter(F.transform(arr, lambda x: F.trim(x)),
                       lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(cleaned, F.array().cast("array<string>"))


def with_hospital_groups(conditions: DataFrame) -> DataFrame:
    """Conditions with both lists of hospital groups; where a column is missing or NULL,
    the DRGs known for the name and no APCs."""
    nothing = F.array().cast("array<string>")
    known = F.create_map(*[x for name, codes in DRG_GROUPS.items()
                           for x in (F.lit(name), F.array(*map(F.lit, codes)))])
    defaults = {"drg_codes": F.coalesce(F.try_element_at(known, F.lower(F.trim("condition_name"))), nothing),
                "apc_codes": nothing}
    return conditions.withColumns({c: F.coalesce(c, d) if c in conditions.columns else d
                                   for c, d in defaults.items()})


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requests with defaults filled and one winner per name.

    Of the rows sharing a name (trimmed, case ignored) the earliest
    ``requested_at`` wins, ties to the first raw name then the lowest tier.
    """
    w = Window.partitionBy("name_key").orderBy(
        F.col("requested_at").asc_nulls_last(), F.col("condition_name").asc_nulls_last(),
        F.col("tier").asc_nulls_last())
    groups = [F.when(F.col(c).isNotNull(), _json_list(c)).alias(c) for c in GROUP_COLUMNS if c in requests.columns]
    typed = requests.select(
        F.lower(F.trim(F.col("condition_name"))).alias("name_key"),
        F.col("condition_name"),
        F.col("requested_at"),
        F.col("tier"),
        F.trim(F.col("condition_name")).alias("name"),
        F.coalesce(F.col("tier"), F.lit(2)).cast("bigint").alias("tier_v"),
        clean("body_system").alias("body_system"),
        clean("b2b_target").alias("b2b_target"),
        _json_list("icd_prefixes").alias("icd_prefixes"),
        clean("hcpcs_range_start").alias("range_start"),
        clean("hcpcs_range_end").alias("range_end"),
        _json_list("hcpcs_exact").alias("exact_codes"),
        _json_list("dme_codes").alias("dme_codes"),
        F.lit(True).alias("has_geo_source"),
        F.coalesce(F.col("has_dme_source") == 1, F.lit(False)).alias("has_dme_source"),
        F.coalesce(F.col("has_hospital_source") == 1, F.lit(False)).alias("has_hospital_source"),
        F.coalesce(F.col("em_share_pct"), F.lit(0.05)).cast("double").alias("em_share_pct"),
        F.coalesce(F.col("dme_cap_months"), F.lit(0)).cast("bigint").alias("dme_cap_months"),
        F.lit(True).alias("is_active"), *groups,
    ).where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    return with_hospital_groups(typed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def register_conditions(requests: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge condition requests into a registry, insert-if-new.

    Without ``existing`` the winners are numbered 1, 2, ... by
    ``requested_at`` then name.  With ``existing`` its rows are kept as they
    are and only names it lacks are appended, numbered after its highest id,
    so running the merge again on its own output changes nothing.  Requests may
    also list hospital groups in ``drg_codes`` and ``apc_codes`` (JSON arrays).
    """
    winners = normalize_requests(requests)
    if existing is not None:
        have = existing.select(F.lower(F.trim(F.col("condition_name"))).alias("name_key"))
        winners = winners.join(have, "name_key", "left_anti")
        offset = existing.agg(F.coalesce(F.max("condition_id"), F.lit(0)).alias("m"))
        start = offset.first()["m"]
    else:
        start = 0
    # The registry is a curated list of diseases, so numbering it with one
    # ordered window is a small, bounded sort.
    order = Window.orderBy(F.col("requested_at").asc_nulls_last(), F.col("name"))
    new = winners.select(
        (F.row_number().over(order) + F.lit(start)).cast("bigint").alias("condition_id"),
        F.col("name").alias("condition_name"),
        F.col("tier_v").alias("tier"),
        *REGISTRY_COLUMNS[3:], *GROUP_COLUMNS,
    )
    if existing is None:
        return new
    return with_hospital_groups(existing).select(*new.columns).unionByName(new)


def active(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("is_active"))
