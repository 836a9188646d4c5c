"""State keys: CMS files mix two-digit FIPS codes, postal codes and full names.

Every state key is mapped to one postal code through a map literal, so the
lookup is a codegen expression rather than a join.  Keys that match none pass
through trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremarket.functions.measures import clean

# Postal code, two-digit FIPS code and name of the 50 states, DC, Puerto Rico,
# Guam and the U.S. Virgin Islands (public Census FIPS assignments).
STATES: list[tuple[str, str, str]] = [
    ("AL", "01", "Alabama"), ("AK", "02", "Alaska"), ("AZ", "04", "Arizona"),
    ("AR", "05", "Arkansas"), ("CA", "06", "California"), ("CO", "08", "Colorado"),
    ("CT", "09", "Connecticut"), ("DE", "10", "Delaware"),
    ("DC", "11", "District of Columbia"), ("FL", "12", "Florida"),
    ("GA", "13", "Georgia"), ("HI", "15", "Hawaii"), ("ID", "16", "Idaho"),
    ("IL", "17", "Illinois"), ("IN", "18", "Indiana"), ("IA", "19", "Iowa"),
    ("KS", "20", "Kansas"), ("KY", "21", "Kentucky"), ("LA", "22", "Louisiana"),
    ("ME", "23", "Maine"), ("MD", "24", "Maryland"), ("MA", "25", "Massachusetts"),
    ("MI", "26", "Michigan"), ("MN", "27", "Minnesota"), ("MS", "28", "Mississippi"),
    ("MO", "29", "Missouri"), ("MT", "30", "Montana"), ("NE", "31", "Nebraska"),
    ("NV", "32", "Nevada"), ("NH", "33", "New Hampshire"), ("NJ", "34", "New Jersey"),
    ("NM", "35", "New Mexico"), ("NY", "36", "New York"),
    ("NC", "37", "North Carolina"), ("ND", "38", "North Dakota"), ("OH", "39", "Ohio"),
    ("OK", "40", "Oklahoma"), ("OR", "41", "Oregon"), ("PA", "42", "Pennsylvania"),
    ("RI", "44", "Rhode Island"), ("SC", "45", "South Carolina"),
    ("SD", "46", "South Dakota"), ("TN", "47", "Tennessee"), ("TX", "48", "Texas"),
    ("UT", "49", "Utah"), ("VT", "50", "Vermont"), ("VA", "51", "Virginia"),
    ("WA", "53", "Washington"), ("WV", "54", "West Virginia"),
    ("WI", "55", "Wisconsin"), ("WY", "56", "Wyoming"), ("GU", "66", "Guam"),
    ("PR", "72", "Puerto Rico"), ("VI", "78", "Virgin Islands"),
]


def _pairs() -> dict[str, str]:
    out: dict[str, str] = {}
    for postal, fips, name in STATES:
        out[postal] = postal
        out[fips] = postal
        out[name.upper()] = postal
    return out


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The key -> postal map as one SQL map literal: parsed on the JVM in a single
# call, instead of one Python-to-JVM call per key and value.
_STATE_MAP_SQL = "map(" + ", ".join(f"{_sql_text(k)}, {_sql_text(v)}" for k, v in _pairs().items()) + ")"


def _state_map() -> Column:
    return F.expr(_STATE_MAP_SQL)


def known_postal(c: Column | str) -> Column:
    """Postal code of a known key (case and padding ignored), else NULL."""
    return F.try_element_at(_state_map(), F.upper(clean(c)))


def to_postal(c: Column | str) -> Column:
    """Postal code of a FIPS / postal / name key; unknown keys pass through trimmed."""
    return F.coalesce(known_postal(c), clean(c))


STATE_KEY_COLUMNS: dict[str, list[str]] = {
    "geo_services": ["Rndrng_Prvdr_Geo_Cd"],
    "dme_referrals": ["Rfrg_Prvdr_State_Abrvtn", "Rfrg_Prvdr_State_FIPS"],
    "providers": ["Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_State_FIPS"],
    "inpatient_drg": ["Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_State_FIPS"],
    "outpatient_apc": ["Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_State_FIPS"],
    "gpci_localities": ["state"],
}


def state_crosswalk(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct trimmed state key found in the given raw tables.

    ``tables`` maps a raw table name to its DataFrame; the columns read are
    those of ``STATE_KEY_COLUMNS``.  The keys are de-duplicated before the
    lookup (one scan and one partial aggregate per table), so the shuffle carries at most one
    row per key and partition.
    """
    keys = None
    for name, df in tables.items():
        found = [clean(c) for c in STATE_KEY_COLUMNS.get(name, []) if c in df.columns]
        if not found:
            continue
        if name == "geo_services":
            df = df.filter(F.lower(F.trim(F.col("Rndrng_Prvdr_Geo_Lvl"))) != "national")
        part = df.select(F.explode(F.array(*found)).alias("state_key")).where("state_key IS NOT NULL").distinct()
        keys = part if keys is None else keys.unionByName(part)
    if keys is None:
        raise ValueError("no table with a state column was given")
    return (keys.distinct()
            .select("state_key",
                    to_postal("state_key").alias("state"),
                    known_postal("state_key").isNotNull().alias("known")))
