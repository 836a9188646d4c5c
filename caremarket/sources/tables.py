"""Raw public-use files with declared all-text schemas.

The CMS files arrive as text: numbers are decimal strings and codes keep their
leading zeros, so nothing is ever inferred.  Each raw table is read with the
schema below; a store of Parquet files (one per table) is the normal layout,
and ``read_csv_folder`` loads the original CSV drops.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "geo_services": _text(
        "Rndrng_Prvdr_Geo_Lvl", "Rndrng_Prvdr_Geo_Cd", "Rndrng_Prvdr_Geo_Desc", "HCPCS_Cd",
        "HCPCS_Desc", "HCPCS_Drug_Ind", "Place_Of_Srvc", "Tot_Rndrng_Prvdrs", "Tot_Benes",
        "Tot_Srvcs", "Tot_Bene_Day_Srvcs", "Avg_Sbmtd_Chrg", "Avg_Mdcr_Alowd_Amt",
        "Avg_Mdcr_Pymt_Amt", "Avg_Mdcr_Stdzd_Amt"),
    "dme_referrals": _text(
        "Rfrg_NPI", "Rfrg_Prvdr_Last_Name_Org", "Rfrg_Prvdr_First_Name", "Rfrg_Prvdr_Crdntls",
        "Rfrg_Prvdr_Ent_Cd", "Rfrg_Prvdr_State_Abrvtn", "Rfrg_Prvdr_State_FIPS", "Rfrg_Prvdr_Zip5",
        "Rfrg_Prvdr_RUCA_Cat", "Rfrg_Prvdr_RUCA", "Rfrg_Prvdr_RUCA_Desc", "Rfrg_Prvdr_Cntry",
        "Rfrg_Prvdr_Spclty_Cd", "Rfrg_Prvdr_Spclty_Desc", "RBCS_Lvl", "RBCS_Id", "HCPCS_CD",
        "HCPCS_Desc", "Suplr_Rentl_Ind", "Tot_Suplrs", "Tot_Suplr_Benes", "Tot_Suplr_Clms",
        "Tot_Suplr_Srvcs", "Avg_Suplr_Sbmtd_Chrg", "Avg_Suplr_Mdcr_Alowd_Amt",
        "Avg_Suplr_Mdcr_Pymt_Amt", "Avg_Suplr_Mdcr_Stdzd_Amt"),
    "providers": _text(
        "Rndrng_NPI", "Rndrng_Prvdr_Last_Org_Name", "Rndrng_Prvdr_First_Name",
        "Rndrng_Prvdr_Crdntls", "Rndrng_Prvdr_Ent_Cd", "Rndrng_Prvdr_State_Abrvtn",
        "Rndrng_Prvdr_State_FIPS", "Rndrng_Prvdr_Zip5", "Rndrng_Prvdr_RUCA", "Rndrng_Prvdr_Type",
        "Rndrng_Prvdr_Mdcr_Prtcptg_Ind"),
    "hcpcs_codes": _text("HCPCS", "MOD", "DESCRIPTION", "STATUS"),
    "icd10_codes": T.StructType([
        T.StructField("icd10_code", T.StringType()), T.StructField("is_billable", T.StringType()),
        T.StructField("description_short", T.StringType()),
        T.StructField("description_long", T.StringType()),
        T.StructField("sort_order", T.LongType())]),
    "inpatient_drg": _text(
        "Rndrng_Prvdr_CCN", "Rndrng_Prvdr_Org_Name", "Rndrng_Prvdr_St", "Rndrng_Prvdr_City",
        "Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_State_FIPS", "DRG_Cd", "DRG_Desc",
        "Tot_Dschrgs", "Avg_Submtd_Cvrd_Chrg", "Avg_Tot_Pymt_Amt", "Avg_Mdcr_Pymt_Amt"),
    "outpatient_apc": _text(
        "Rndrng_Prvdr_CCN", "Rndrng_Prvdr_Org_Name", "Rndrng_Prvdr_State_Abrvtn",
        "Rndrng_Prvdr_State_FIPS", "APC_Cd", "APC_Desc", "Bene_Cnt", "CAPC_Srvcs",
        "Avg_Tot_Sbmtd_Chrgs", "Avg_Mdcr_Alowd_Amt", "Avg_Mdcr_Pymt_Amt"),
    "gpci_localities": _text(
        "mac", "state", "locality_number", "locality_name", "pw_gpci_without_floor",
        "pw_gpci_with_floor", "pe_gpci", "mp_gpci"),
    "anes_factors": _text(
        "contractor", "locality", "locality_name", "qualifying_factor", "non_qualifying_factor"),
    "condition_requests": T.StructType([
        T.StructField("condition_name", T.StringType()), T.StructField("tier", T.LongType()),
        T.StructField("body_system", T.StringType()), T.StructField("b2b_target", T.StringType()),
        T.StructField("icd_prefixes", T.StringType()),
        T.StructField("hcpcs_range_start", T.StringType()),
        T.StructField("hcpcs_range_end", T.StringType()),
        T.StructField("hcpcs_exact", T.StringType()), T.StructField("dme_codes", T.StringType()),
        T.StructField("has_dme_source", T.LongType()),
        T.StructField("has_hospital_source", T.LongType()),
        T.StructField("em_share_pct", T.DoubleType()),
        T.StructField("dme_cap_months", T.LongType()),
        T.StructField("requested_at", T.TimestampType())]),
    "provenance_log": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
        T.StructField("link", T.StringType()), T.StructField("object_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("version_year", T.LongType()),
        T.StructField("ingested_at", T.TimestampType())]),
    "contacts": T.StructType([
        T.StructField("contact_id", T.LongType()), T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()), T.StructField("email_address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("organization", T.StringType()),
        T.StructField("purpose_of_visit", T.StringType()),
        T.StructField("consent_acknowledged", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType())]),
    "tenant_conditions": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("tenant_id", T.LongType()),
        *_text("tenant_name", "condition_name"), T.StructField("tier", T.LongType()),
        *_text("body_system", "b2b_target", "hcpcs_range_start", "hcpcs_range_end"),
        *[T.StructField(c, T.ArrayType(T.StringType())) for c in ("hcpcs_codes", "dme_codes", "drg_codes", "apc_codes")],
        T.StructField("requested_at", T.TimestampType())]),
}
# The release of the year before has the columns of the current one.
RAW_SCHEMAS["geo_services_prior"] = RAW_SCHEMAS["geo_services"]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


#: Columns that a raw table may hold beside its declared ones.
OPTIONAL_COLUMNS = {"condition_requests": ["drg_codes", "apc_codes"]}


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table from a folder of ``<name>.parquet`` files.

    The declared schema is applied, so no type is inferred and a column that a
    file lacks reads as NULL instead of failing the job.
    """
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        optional = [T.StructField(c, T.StringType()) for c in OPTIONAL_COLUMNS.get(name, [])]
        reader = reader.schema(T.StructType([*schema, *optional]))
    return reader.parquet(table_path(base, name))


class RawTables:
    """Lazy access to the raw tables of one store (``base`` folder)."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.base, name)
        return self._cache[name]


def _csv_entries(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(table name, path) for each CSV file or folder of CSV parts in ``folder``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if st.isDirectory() or name.lower().endswith(".csv"):
            stem = name[:-4] if name.lower().endswith(".csv") else name
            out.append((stem, st.getPath().toString()))
    return sorted(out)


def read_csv_folder(spark: SparkSession, folder: str, tenant: str,
                    schemas: dict[str, T.StructType] | None = None,
                    multi_line: Collection[str] = ()) -> dict[str, DataFrame]:
    """Load a folder of CSV files as one all-text table per file.

    Each CSV file (or folder of CSV part files) becomes one table named after
    it.  Every column is text: a table whose name has a declared all-text
    layout is read with it, any other with its header row as text columns;
    nothing is inferred.  Rows blank in every column are dropped; each row is
    tagged with the tenant and its source file name.  Large files are read in
    parts; a table in ``multi_line`` holds line breaks inside quotes, so each
    of its files is read by one task.
    """
    schemas = RAW_SCHEMAS if schemas is None else schemas
    out: dict[str, DataFrame] = {}
    for stem, path in _csv_entries(spark, folder):
        reader = (spark.read.option("header", True).option("escape", '"')
                  .option("multiLine", stem in multi_line).option("mode", "PERMISSIVE"))
        schema = schemas.get(stem)
        if schema is not None and all(isinstance(f.dataType, T.StringType) for f in schema):
            df = reader.schema(schema).csv(path)
        else:
            df = reader.option("inferSchema", False).csv(path)
        df = df.dropna(how="all", subset=df.columns)
        out[stem] = (df.withColumn("tenant_id", F.lit(tenant))
                       .withColumn("source_file", F.col("_metadata.file_name")))
    return out


def ingest_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ingested table: name, row count, column count and source files.

    The per-table counts run as one union of aggregates.
    """
    from functools import reduce
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                    F.countDistinct("source_file").cast("bigint").alias("files"))
             .select(F.lit(name).alias("table"), "rows",
                     F.lit(len(df.columns) - 2).cast("bigint").alias("columns"), "files")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
