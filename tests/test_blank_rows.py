"""Rows blank in every column: the staging reports drop them, and reports that
skip that test (to keep Parquet column pruning) give the same results."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from caremarket.plans import queries as q
from caremarket.plans.context import Warehouse
from caremarket.sources.tables import RAW_SCHEMAS
from helpers import scan_columns

PADDED = ["geo_services", "dme_referrals", "inpatient_drg", "outpatient_apc"]
REPORTS = ["opportunity_score", "condition_states", "service_kpis", "state_market", "dme_kpis",
           "dme_state_market", "referring_specialties", "code_density", "specialty_activity",
           "refill_velocity", "diagnostic_topline", "combined_market", "urban_rural_split"]


@pytest.fixture(scope="module")
def stores(spark, data_root, tmp_path_factory):
    """The smallest store, and a copy whose claim tables gain blank rows."""
    base = os.path.join(data_root, "sf0.001")
    padded = str(tmp_path_factory.mktemp("padded"))
    for name in os.listdir(base):
        table = name[:-len(".parquet")]
        if table not in PADDED:
            shutil.copy(os.path.join(base, name), os.path.join(padded, name))
            continue
        cols = [f.name for f in RAW_SCHEMAS[table]]
        # Made up for the test: rows that are blank, or only white space, in every column.
        blank = spark.createDataFrame([tuple("" for _ in cols), tuple("  " for _ in cols),
                                       tuple("" for _ in cols)], RAW_SCHEMAS[table])
        raw = spark.read.parquet(os.path.join(base, name)).select(*cols)
        raw.unionByName(blank).coalesce(1).write.parquet(os.path.join(padded, name))
    yield base, padded
    Warehouse.release(spark, padded)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_ignore_blank_rows(spark, stores, name):
    base, padded = stores
    assert _rows(getattr(q, name)(spark, padded)) == _rows(getattr(q, name)(spark, base))


def test_staging_reports_drop_blank_rows(spark, stores):
    base, padded = stores
    for name in ["stage_geo_services", "stage_dme_referrals"]:
        got = getattr(q, name)(spark, padded)
        assert got.count() == getattr(q, name)(spark, base).count()
        assert got.where(F.coalesce(*[F.col(c).cast("string") for c in got.columns]).isNull()).count() == 0


def test_hospital_staging_keeps_every_row(spark, stores):
    _, padded = stores
    raw = [spark.read.parquet(os.path.join(padded, f"{t}.parquet")).count() for t in ("inpatient_drg", "outpatient_apc")]
    assert q.stage_hospital_claims(spark, padded).count() == sum(raw)


def test_shared_staging_reads_only_needed_columns(spark, stores):
    base, _ = stores
    # The equipment table has 27 columns; its KPIs need a handful of them.
    scans = scan_columns(q.dme_kpis(spark, base))
    assert scans and all("Rfrg_Prvdr_Zip5" not in r and len(r) <= 8 for r in scans), scans
    # The geography table has 15 columns; national lung-test totals need 8.
    scans = scan_columns(q.service_kpis(spark, base))
    assert scans and all(len(r) <= 8 for r in scans), scans
