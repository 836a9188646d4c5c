"""Builders for small raw tables in the public-file layout (all text)."""

import os
import shutil

from caremarket.sources.tables import RAW_SCHEMAS

GEO_COLS = [f.name for f in RAW_SCHEMAS["geo_services"]]
DME_COLS = [f.name for f in RAW_SCHEMAS["dme_referrals"]]


def geo_row(level="State", geo="06", code="94010", place="O", providers="1", benes="10",
            services="10", submitted="0", allowed="0", payment="0", desc=None):
    r = dict.fromkeys(GEO_COLS, "")
    r.update({"Rndrng_Prvdr_Geo_Lvl": level, "Rndrng_Prvdr_Geo_Cd": geo if level == "State" else "",
              "Rndrng_Prvdr_Geo_Desc": desc or ("National" if level != "State" else "California"),
              "HCPCS_Cd": code, "HCPCS_Desc": f"code {code}", "HCPCS_Drug_Ind": "N",
              "Place_Of_Srvc": place, "Tot_Rndrng_Prvdrs": providers, "Tot_Benes": benes,
              "Tot_Srvcs": services, "Tot_Bene_Day_Srvcs": services, "Avg_Sbmtd_Chrg": submitted,
              "Avg_Mdcr_Alowd_Amt": allowed, "Avg_Mdcr_Pymt_Amt": payment, "Avg_Mdcr_Stdzd_Amt": payment})
    return tuple(r[c] for c in GEO_COLS)


def dme_row(npi="1000000001", code="E1392", state="CA", months="12", benes="12", allowed="50",
            submitted="100", payment="40", ruca="Urban", specialty="Pulmonary Disease", rental="Y",
            claims="3"):
    r = dict.fromkeys(DME_COLS, "")
    r.update({"Rfrg_NPI": npi, "Rfrg_Prvdr_State_Abrvtn": state, "Rfrg_Prvdr_RUCA_Cat": ruca,
              "Rfrg_Prvdr_Spclty_Desc": specialty, "HCPCS_CD": code, "Suplr_Rentl_Ind": rental,
              "Tot_Suplrs": "1", "Tot_Suplr_Benes": benes, "Tot_Suplr_Clms": claims,
              "Tot_Suplr_Srvcs": months, "Avg_Suplr_Sbmtd_Chrg": submitted,
              "Avg_Suplr_Mdcr_Alowd_Amt": allowed, "Avg_Suplr_Mdcr_Pymt_Amt": payment,
              "Avg_Suplr_Mdcr_Stdzd_Amt": payment})
    return tuple(r[c] for c in DME_COLS)


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


SEED_REQUESTS = [
    ("Sleep Apnea", 1, "Respiratory & Sleep", "Sleep Medicine", '["G47.3","P28.3"]', "95800", "95811",
     '["95800","95801","95805","95806","95807","95808","95810","95811"]', '["E0601","E0470","E0471"]',
     1, 1, 0.06, 13, "2024-01-01 00:00:00"),
    ("COPD", 1, "Respiratory & Sleep", "Pulmonology", '["J44"]', "94010", "94799",
     '["94010","94060","94726","94729","G0237","G0238","G0239"]', '["E0434","E1392"]', 1, 1, 0.08, 36,
     "2024-01-01 00:01:00"),
    ("Hypertriglyceridaemia", 2, "Endocrine & Metabolic", "Endocrinology", '["E78.1","E78.5"]', "80061",
     "84478", '["80061","83721","83704","82465","84478","80090"]', '["S0265"]', 0, 0, 0.05, 0,
     "2024-01-01 00:02:00"),
    ("Heart Failure", 2, "Cardiovascular", "Cardiology", '["I50"]', "93000", "93999",
     '["93000","93303","93306","93350","93351","99490","99439"]', None, 0, 1, 0.07, 0, "2024-01-01 00:03:00"),
    ("Type 2 Diabetes", 2, "Endocrine & Metabolic", "Endocrinology", '["E11"]', "83036", "83036",
     '["83036","82947","82962","95251","99213","99214"]', None, 0, 0, 0.06, 0, "2024-01-01 00:04:00"),
    ("Hypertension", 3, "Cardiovascular", "Internal Medicine", '["I10"]', "99213", "99215",
     '["99213","99214","99215","93000"]', None, 0, 0, 0.05, 0, "2024-01-01 00:05:00"),
    ("Parkinsons Disease", 2, "Neurological & Mental Health", "Neurology", '["G20"]', "95812", "95830",
     '["95812","95819","99483","G0296"]', None, 0, 0, 0.06, 0, "2024-01-01 00:06:00"),
]


def requests(spark, rows=None):
    from datetime import datetime
    rows = SEED_REQUESTS if rows is None else rows
    conv = [r[:-1] + (datetime.fromisoformat(r[-1]),) for r in rows]
    return spark.createDataFrame(conv, RAW_SCHEMAS["condition_requests"])


def copy_store(base: str, to: str, without: str = "") -> str:
    """A folder of its own, writable whatever the mode of ``base``, with the raw tables but one."""
    os.makedirs(to)
    for name in os.listdir(base):
        if name != without:
            shutil.copyfile(os.path.join(base, name), os.path.join(to, name))
    return to


def scan_columns(df) -> list[list[str]]:
    """Columns each Parquet scan of ``df``'s physical plan reads (the plan's
    text shortens ReadSchema, so the scan nodes are asked directly)."""
    out = []
    todo = [df._jdf.queryExecution().sparkPlan()]
    while todo:
        node = todo.pop()
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            out.append(list(node.requiredSchema().fieldNames()))
        children = node.children().iterator()
        while children.hasNext():
            todo.append(children.next())
    return out
