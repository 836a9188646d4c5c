"""Staging: trim, blank to NULL, type and rename the raw claim tables.

Counts become ``bigint``, services ``decimal(14,1)`` and money
``decimal(18,9)``; anything unparsable becomes NULL (``try_cast``), never 0,
so a suppressed beneficiary count stays NULL.  Repeated input rows are kept,
since CMS repeats are real rows of the published file.  Codes stay text.

Rows blank in every column are dropped (``drop_blank=True``).  That test
reads every raw column, so it also stops Parquet from pruning the columns a
report does not use.  Reports that reach staged rows only through a filter
a blank row cannot pass (a geography level, a code list, a code join) stage
with ``drop_blank=False`` and read only the columns they need; their results
are the same, because a blank row has NULL in every staged column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremarket.functions.measures import clean, tcast
from caremarket.functions.states import to_postal

QTY = "decimal(14,1)"
MONEY = "decimal(18,9)"


def parse_count(c: str) -> Column:
    """Integer count from text; '12.0' reads as 12 and junk as NULL."""
    return tcast(clean(c), "decimal(38,6)").cast("bigint")


def parse_qty(c: str) -> Column:
    return tcast(clean(c), QTY)


def parse_money(c: str) -> Column:
    return tcast(clean(c), MONEY)


def parse_number(c: str) -> Column:
    return tcast(clean(c), "double")


def _not_blank(df: DataFrame) -> Column:
    return F.coalesce(*[clean(c) for c in df.columns]).isNotNull()


def _drop_blank(df: DataFrame, drop: bool) -> DataFrame:
    return df.filter(_not_blank(df)) if drop else df


def _keep_codes(df: DataFrame, codes: Iterable[str] | None) -> DataFrame:
    if codes is None:
        return df
    listed = sorted({c.strip().upper() for c in codes})
    return df.filter(F.col("code").isin(listed))


def stage_geo_services(raw: DataFrame, codes: Iterable[str] | None = None,
                       drop_blank: bool = True) -> DataFrame:
    """Geography-by-service rows in typed form.

    ``geo_level`` is 'National' or 'State' (case ignored).  ``state`` is the
    postal code of the FIPS code, postal code or name given on State rows
    (the code column, else the description), unknown keys pass through, and
    National rows have NULL.  ``codes`` keeps only the listed codes.
    """
    lvl = F.lower(clean("Rndrng_Prvdr_Geo_Lvl"))
    geo_level = (F.when(lvl == "national", F.lit("National"))
                 .when(lvl == "state", F.lit("State"))
                 .otherwise(clean("Rndrng_Prvdr_Geo_Lvl")))
    df = _drop_blank(raw, drop_blank).select(
        geo_level.alias("geo_level"),
        F.when(geo_level == "State",
               to_postal(F.coalesce(clean("Rndrng_Prvdr_Geo_Cd"), clean("Rndrng_Prvdr_Geo_Desc"))))
         .alias("state"),
        clean("Rndrng_Prvdr_Geo_Desc").alias("geo_desc"),
        F.upper(clean("HCPCS_Cd")).alias("code"),
        clean("HCPCS_Desc").alias("description"),
        (F.upper(clean("HCPCS_Drug_Ind")) == "Y").alias("drug_flag"),
        F.upper(clean("Place_Of_Srvc")).alias("place"),
        parse_count("Tot_Rndrng_Prvdrs").alias("providers"),
        parse_count("Tot_Benes").alias("benes"),
        parse_qty("Tot_Srvcs").alias("services"),
        parse_count("Tot_Bene_Day_Srvcs").alias("bene_day_services"),
        parse_money("Avg_Sbmtd_Chrg").alias("avg_submitted"),
        parse_money("Avg_Mdcr_Alowd_Amt").alias("avg_allowed"),
        parse_money("Avg_Mdcr_Pymt_Amt").alias("avg_payment"),
        parse_money("Avg_Mdcr_Stdzd_Amt").alias("avg_standardized"),
    )
    return _keep_codes(df, codes)


GEO_COLUMNS = ["geo_level", "state", "code", "description", "drug_flag", "place", "providers",
               "benes", "services", "bene_day_services", "avg_submitted", "avg_allowed",
               "avg_payment", "avg_standardized"]


def national(geo: DataFrame) -> DataFrame:
    return geo.filter(F.col("geo_level") == "National")


def state_rows(geo: DataFrame) -> DataFrame:
    return geo.filter(F.col("geo_level") == "State")


def stage_dme_referrals(raw: DataFrame, codes: Iterable[str] | None = None,
                        drop_blank: bool = True) -> DataFrame:
    """Equipment claims per referring provider and code, typed.

    ``benes`` stays NULL where CMS suppressed it (under 11); ``months`` is the
    rental-month count ``Tot_Suplr_Srvcs``; ``state`` is the referrer's postal
    code, with FIPS codes and names mapped.
    """
    ruca = F.initcap(F.lower(clean("Rfrg_Prvdr_RUCA_Cat")))
    df = _drop_blank(raw, drop_blank).select(
        clean("Rfrg_NPI").alias("npi"),
        clean("Rfrg_Prvdr_Last_Name_Org").alias("last_name_org"),
        clean("Rfrg_Prvdr_First_Name").alias("first_name"),
        to_postal("Rfrg_Prvdr_State_Abrvtn").alias("state"),
        F.when(ruca.isin("Urban", "Rural"), ruca).alias("ruca_category"),
        clean("Rfrg_Prvdr_RUCA").alias("ruca"),
        clean("Rfrg_Prvdr_Spclty_Desc").alias("specialty"),
        F.upper(clean("HCPCS_CD")).alias("code"),
        clean("HCPCS_Desc").alias("description"),
        (F.upper(clean("Suplr_Rentl_Ind")) == "Y").alias("rental"),
        parse_count("Tot_Suplrs").alias("suppliers"),
        parse_count("Tot_Suplr_Benes").alias("benes"),
        parse_count("Tot_Suplr_Clms").alias("claims"),
        parse_qty("Tot_Suplr_Srvcs").alias("months"),
        parse_money("Avg_Suplr_Sbmtd_Chrg").alias("avg_submitted"),
        parse_money("Avg_Suplr_Mdcr_Alowd_Amt").alias("avg_allowed"),
        parse_money("Avg_Suplr_Mdcr_Pymt_Amt").alias("avg_payment"),
        parse_money("Avg_Suplr_Mdcr_Stdzd_Amt").alias("avg_standardized"),
    )
    return _keep_codes(df, codes)


def stage_hospital_claims(inpatient: DataFrame, outpatient: DataFrame,
                          drop_blank: bool = False) -> DataFrame:
    """Inpatient DRG and outpatient APC rows in one hospital layout, one for each input row.

    Inpatient rows take their state from the FIPS column (the ``_St`` column
    is a street address), and discharges stand for both beneficiaries and
    services, with the total payment as the allowed amount.
    """
    ip = _drop_blank(inpatient, drop_blank).select(
        F.lit("INPATIENT").alias("setting"),
        clean("Rndrng_Prvdr_CCN").alias("ccn"),
        to_postal("Rndrng_Prvdr_State_FIPS").alias("state"),
        clean("DRG_Cd").alias("group_code"),
        clean("DRG_Desc").alias("description"),
        parse_count("Tot_Dschrgs").alias("benes"),
        parse_qty("Tot_Dschrgs").alias("services"),
        parse_money("Avg_Tot_Pymt_Amt").alias("avg_allowed"),
        parse_money("Avg_Mdcr_Pymt_Amt").alias("avg_payment"),
    )
    op = _drop_blank(outpatient, drop_blank).select(
        F.lit("OUTPATIENT").alias("setting"),
        clean("Rndrng_Prvdr_CCN").alias("ccn"),
        to_postal("Rndrng_Prvdr_State_Abrvtn").alias("state"),
        clean("APC_Cd").alias("group_code"),
        clean("APC_Desc").alias("description"),
        parse_count("Bene_Cnt").alias("benes"),
        parse_qty("CAPC_Srvcs").alias("services"),
        parse_money("Avg_Mdcr_Alowd_Amt").alias("avg_allowed"),
        parse_money("Avg_Mdcr_Pymt_Amt").alias("avg_payment"),
    )
    return ip.unionByName(op)
