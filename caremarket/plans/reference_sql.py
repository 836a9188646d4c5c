"""Independent DuckDB statements of selected reports, used to test them.

Each ``sql/<report>.sql`` file states what one report returns in plain SQL
over the raw tables (registered as views under their names).  ``{staging}``
is replaced by the shared staging steps of ``sql/_staging.sql``, ``{fact}`` by
the condition fact of ``sql/_fact.sql``, ``{specialty}`` by the specialty fact
and code signals of ``sql/_specialty.sql``, ``{providers}`` by the provider
master, ``{prior}`` by the prior geography release, and
``{states}`` by the state crosswalk, and ``round_half(x, n)`` is written out
as the same half-away-from-zero rounding the library uses.
"""

from __future__ import annotations

import os

from caremarket.functions.states import STATES

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")



def _expand_round_half(text: str) -> str:
    """Write each ``round_half(x, n)`` out as ``sign(x) * floor(abs(x) * 10^n + 0.5 + 1e-9) / 10^n``."""
    key = "round_half("
    while key in text:
        start = text.index(key)
        i, depth, comma = start + len(key), 1, None
        while depth:
            ch = text[i]
            if ch == "(":
                depth += 1
            elif ch == ")":
                depth -= 1
            elif ch == "," and depth == 1:
                comma = i
            i += 1
        x = text[start + len(key):comma].strip()
        n = int(text[comma + 1:i - 1].strip())
        scale = f"{10 ** n}.0"
        text = (text[:start] + f"(sign({x}) * floor(abs({x}) * {scale} + 0.5 + 1e-9) / {scale})"
                + text[i:])
    return text


def _state_values() -> str:
    pairs = {}
    for postal, fips, name in STATES:
        pairs[postal] = postal
        pairs[fips] = postal
        pairs[name.upper()] = postal
    return ", ".join(f"('{k.replace(chr(39), chr(39) * 2)}', '{v}')" for k, v in pairs.items())


def _fragment(name: str) -> str:
    with open(os.path.join(SQL_DIR, name)) as fh:
        return "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))


def _load() -> dict[str, str]:
    # Each ``_<part>.sql`` is a run of shared CTEs, pasted where a statement says ``{<part>}``.
    parts = {name[1:-4]: _fragment(name) for name in os.listdir(SQL_DIR)
             if name.startswith("_") and name.endswith(".sql")}
    parts["staging"] = parts["staging"].replace("{states}", _state_values())
    # The release of the year before, staged like the current one.
    geo = parts["staging"][parts["staging"].index("geo AS ("):parts["staging"].index("dme AS (")]
    parts["prior"] = geo.replace("geo AS (", "geo_prior AS (", 1).replace("FROM geo_services", "FROM geo_services_prior")
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if not name.endswith(".sql") or name.startswith("_"):
            continue
        with open(os.path.join(SQL_DIR, name)) as fh:
            text = fh.read()
        for part, body in parts.items():
            text = text.replace("{" + part + "}", body)
        out[name[:-4]] = _expand_round_half(text)
    return out


ORACLE_SQL: dict[str, str] = _load()
