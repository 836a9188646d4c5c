"""Classification rules for procedure, diagnosis and specialty codes.

The rules are data: ordered lists that compile into one ``CASE WHEN`` column,
so classifying a code is a codegen expression with no join.  Ranges compare
as strings, inclusive, the way CMS code ranges are written (so '3074F' lies in
10000-69999).  Matching codes to registry conditions is one equi-join on the
code's first character with a residual range test, see ``attach_conditions``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremarket.functions.measures import col

# Procedure categories, first match: (low, high) code range or a leading letter.
CATEGORY_RANGES: list[tuple[str, str, str]] = [
    ("99202", "99499", "Evaluation & Management"),
    ("70000", "79999", "Radiology / Imaging"),
    ("80000", "89999", "Pathology & Laboratory"),
    ("90000", "99199", "Medicine & Monitoring"),
    ("00100", "01999", "Anesthesia"),
    ("10000", "69999", "Surgery"),
]
LEVEL_TWO_CATEGORY = "HCPCS Level II (DME / Drug / Other)"
UNCLASSIFIED = "Unclassified"

# Commercial signal of a procedure by exact code.
SIGNALS: list[tuple[list[str], str]] = [
    (["95810", "95811"], "Sleep Lab (High Intensity)"),
    (["95812", "95819"], "Neuro Assessment"),
    (["99483"], "Cognitive Assessment"),
    (["G0238"], "Respiratory Rehab (High Freq)"),
    (["99490"], "Chronic Care Management"),
    (["G2086", "G2087"], "SUD/Opioid Treatment"),
    (["99214"], "Standard E/M Visit"),
    (["83036"], "Lab Screening (A1C)"),
]
DEFAULT_SIGNAL = "Standard Care"

# Codes counted as monitoring or recurring-care activity.
MONITORING_CODES: list[str] = [
    "G0238", "99490", "G2086", "G2087", "99211", "99212", "99213", "99214", "99215",
    "95810", "95811",
]

# Specialty of a service derived from its code, first match; each entry is a
# list of (low, high) ranges, a single code having low == high.
CODE_SPECIALTY: list[tuple[list[tuple[str, str]], str]] = [
    ([("95800", "95811")], "Sleep Medicine"),
    ([("94000", "94799"), ("G0237", "G0239")], "Pulmonology"),
    ([("95812", "95999"), ("99483", "99483")], "Neurology"),
    ([("90791", "90899")], "Psychiatry"),
    ([("93000", "93999"), ("99490", "99490"), ("99439", "99439"), ("G2058", "G2058")],
     "Cardiology"),
    ([("99201", "99499")], "Internal Medicine / PCP"),
]
DEFAULT_CODE_SPECIALTY = "Other Specialty"

# Clinical domain of a service derived from its code, independently of the specialty.
CODE_DOMAIN: list[tuple[list[tuple[str, str]], str]] = [
    ([("93000", "93999")], "Cardiovascular"),
    ([("94000", "94799"), ("95800", "95811"), ("G0237", "G0239")], "Respiratory & Sleep"),
    ([("95812", "95999")], "Neurological & Mental Health"),
    ([("99201", "99499")], "Primary Care"),
]
DEFAULT_CODE_DOMAIN = "General Medicine"

# Disease state of an ICD-10 code (dots removed), first matching prefix.
DISEASE_PREFIXES: list[tuple[list[str], str]] = [
    (["G473"], "Sleep Apnea"),
    (["J44"], "COPD"),
    (["J45"], "Asthma"),
    (["G20"], "Parkinsons Disease"),
    (["G30"], "Alzheimers Disease"),
    (["I50"], "Heart Failure"),
    (["I10", "I11"], "Hypertension"),
    (["E11"], "Type 2 Diabetes"),
    (["E78"], "Hyperlipidaemia"),
    (["F32", "F33"], "Depression"),
    (["F11"], "Opioid Use Disorder"),
    (["C"], "Oncology"),
    (["N18"], "Chronic Kidney Disease"),
]
DEFAULT_DISEASE = "Other Chronic / Clinical"

# Body system of an ICD-10 code by its first letter.
BODY_SYSTEM_LETTERS: list[tuple[str, str]] = [
    ("J", "Respiratory & Sleep"),
    ("G", "Neurological & Mental Health"),
    ("F", "Neurological & Mental Health"),
    ("I", "Cardiovascular"),
    ("E", "Endocrine & Metabolic"),
    ("C", "Oncology"),
    ("N", "Renal"),
]
DEFAULT_BODY_SYSTEM = "General Medicine"

# Provider-type text to (canonical specialty, domain), first substring match, case ignored.
SPECIALTY_RULES: list[tuple[list[str], str, str]] = [
    (["sleep"], "Sleep Medicine", "Respiratory & Sleep"),
    (["pulmon"], "Pulmonology", "Respiratory & Sleep"),
    (["neuropsych"], "Neuropsychiatry", "Neurological & Mental Health"),
    (["neuro"], "Neurology", "Neurological & Mental Health"),
    (["cardio"], "Cardiology", "Cardiovascular"),
    (["endocrin"], "Endocrinology", "Endocrine & Metabolic"),
    (["internal medicine", "family", "general practice", "geriatric"], "Primary Care",
     "Primary Care"),
    (["nurse practitioner", "physician assistant"], "Advanced Practice", "Primary Care"),
    (["urolog"], "Urology", "Renal & Urology"),
]
DEFAULT_SPECIALTY_DOMAIN = "Other Clinical"

# Level II supply category by the code's first letter.
SUPPLY_CATEGORIES: list[tuple[str, str]] = [
    ("E", "Durable Medical Equipment"),
    ("A", "Medical / Surgical Supplies"),
    ("B", "Enteral & Parenteral Therapy"),
    ("K", "DME - Temporary Codes"),
    ("L", "Orthotics & Prosthetics"),
    ("J", "Part B Drugs (Injections)"),
    ("G", "CMS-Defined Services"),
]
DEFAULT_SUPPLY_CATEGORY = "Other HCPCS Level II"


def norm_code(c: Column | str) -> Column:
    return F.upper(F.trim(col(c)))


def _in_ranges(c: Column, ranges: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lo, hi in ranges:
        one = c.between(F.lit(lo), F.lit(hi))
        cond = one if cond is None else (cond | one)
    return cond


def procedure_category(c: Column | str) -> Column:
    code = norm_code(c)
    expr = None
    for lo, hi, label in CATEGORY_RANGES:
        cond = code.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return (expr.when(code.rlike("^[A-Z]"), F.lit(LEVEL_TWO_CATEGORY))
            .otherwise(F.lit(UNCLASSIFIED)))


def procedure_signal(c: Column | str) -> Column:
    code = norm_code(c)
    expr = None
    for codes, label in SIGNALS:
        cond = code.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_SIGNAL))


def is_monitoring(c: Column | str) -> Column:
    return F.coalesce(norm_code(c).isin(MONITORING_CODES), F.lit(False))


def _range_rules(c: Column, rules, default: str) -> Column:
    expr = None
    for ranges, label in rules:
        cond = _in_ranges(c, ranges)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def code_specialty(c: Column | str) -> Column:
    return _range_rules(norm_code(c), CODE_SPECIALTY, DEFAULT_CODE_SPECIALTY)


def code_domain(c: Column | str) -> Column:
    return _range_rules(norm_code(c), CODE_DOMAIN, DEFAULT_CODE_DOMAIN)


def icd_key(c: Column | str) -> Column:
    """ICD-10 code trimmed, upper-cased and without dots ('G47.33 ' -> 'G4733')."""
    return F.nullif(F.regexp_replace(F.upper(F.trim(col(c))), r"\.", ""), F.lit(""))


def disease_state(c: Column | str) -> Column:
    code = col(c)
    expr = None
    for prefixes, label in DISEASE_PREFIXES:
        cond = None
        for p in prefixes:
            one = code.startswith(p)
            cond = one if cond is None else (cond | one)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_DISEASE))


def body_system(c: Column | str, disease: Column | None = None) -> Column:
    code = col(c)
    first = F.substring(code, 1, 1)
    expr = F.when(disease == "Sleep Apnea", F.lit("Respiratory & Sleep")) if disease is not None else None
    for letter, label in BODY_SYSTEM_LETTERS:
        cond = first == letter
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_BODY_SYSTEM))


def specialty_rule(c: Column | str) -> tuple[Column, Column]:
    """(canonical specialty, domain) of a provider-type text."""
    text = F.lower(F.trim(col(c)))
    spec = None
    dom = None
    for needles, canonical, domain in SPECIALTY_RULES:
        cond = None
        for n in needles:
            one = text.contains(n)
            cond = one if cond is None else (cond | one)
        spec = F.when(cond, F.lit(canonical)) if spec is None else spec.when(cond, F.lit(canonical))
        dom = F.when(cond, F.lit(domain)) if dom is None else dom.when(cond, F.lit(domain))
    return (spec.otherwise(F.trim(col(c))), dom.otherwise(F.lit(DEFAULT_SPECIALTY_DOMAIN)))


def supply_category(c: Column | str) -> Column:
    first = F.substring(norm_code(c), 1, 1)
    expr = None
    for letter, label in SUPPLY_CATEGORIES:
        cond = first == letter
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_SUPPLY_CATEGORY))


def _range_buckets(registry: DataFrame, start: str, end: str) -> DataFrame:
    """Registry ranges expanded to the leading characters they can start with.

    A code c lies in [start, end] (string order) only if its first character
    lies between the first characters of start and end.  Emitting one row per
    such character turns the range test into an equi-join on the first
    character plus a residual ``between`` filter, so no nested-loop or
    cartesian join is planned however large either side grows.
    """
    lo = F.upper(F.trim(F.col(start)))
    hi = F.upper(F.trim(F.col(end)))
    a = F.ascii(lo)
    b = F.ascii(hi)
    chars = F.when(lo.isNotNull() & hi.isNotNull() & (lo <= hi) & (lo != "") & (hi != ""),
                   F.sequence(a, b)).otherwise(F.array().cast("array<int>"))
    return (registry.withColumn("_lo", lo).withColumn("_hi", hi)
            .withColumn("_bucket", F.explode(chars))
            .withColumn("_bucket", F.chr(F.col("_bucket"))))


def attach_conditions(rows: DataFrame, registry: DataFrame, code_col: str = "code",
                      exact_col: str = "exact_codes", start: str = "range_start",
                      end: str = "range_end", extra_list: str | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """Each row of ``rows`` once per registry row whose range or exact list holds its code.

    A listed code ``c`` is the one-code range ``[c, c]``, so ranges and lists
    become one small table of (leading character, low, high, condition) and
    the match is a single equi-join on the code's first character plus a
    residual ``between`` (see ``_range_buckets``): ``rows`` is read once and
    the registry side, a curated list of conditions, is the one Spark may
    broadcast.  Listed codes the condition's range already covers are left
    out, so a code matches a condition at most once.  ``keep`` names the
    registry columns to carry (default all).
    """
    reg_cols = keep if keep is not None else list(registry.columns)
    buckets = _range_buckets(registry, start, end).select("_bucket", "_lo", "_hi", *reg_cols)
    lists = [F.col(exact_col)] + ([F.col(extra_list)] if extra_list else [])
    listed_codes = F.array_distinct(F.transform(F.flatten(F.array(*[F.coalesce(x, F.array().cast("array<string>")) for x in lists])),
                                                lambda x: F.upper(F.trim(x))))
    lo = F.upper(F.trim(F.col(start)))
    hi = F.upper(F.trim(F.col(end)))
    singles = (registry.withColumn("_code", F.explode(listed_codes))
               .where(~F.coalesce(F.col("_code").between(lo, hi), F.lit(False)) & (F.col("_code") != ""))
               .select(F.substring("_code", 1, 1).alias("_bucket"), F.col("_code").alias("_lo"),
                       F.col("_code").alias("_hi"), *reg_cols))
    spans = buckets.unionByName(singles)
    return (rows.withColumn("_bucket", F.substring(F.col(code_col), 1, 1))
            .join(spans, "_bucket")
            .where(F.col(code_col).between(F.col("_lo"), F.col("_hi")))
            .drop("_bucket", "_lo", "_hi"))


def codes_in_ranges(codes: DataFrame, ranges: DataFrame, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """(start, end, code) for each different range and the codes it holds.

    Both sides are reduced first, so many rules that name the same range cost one comparison a code.
    """
    spans = _range_buckets(ranges.select(start, end).distinct(), start, end)
    return (codes.select("code", F.substring("code", 1, 1).alias("_bucket")).distinct().join(spans, "_bucket")
            .where(F.col("code").between(F.col("_lo"), F.col("_hi"))).select(start, end, "code"))


def match_codes_to_conditions(codes: DataFrame, registry: DataFrame, code_col: str = "code",
                              exact_col: str = "exact_codes", start: str = "range_start",
                              end: str = "range_end", extra_list: str | None = None) -> DataFrame:
    """Pairs (code, registry row) where the code is in the range or the exact list.

    ``codes`` may repeat a code; it is reduced to distinct codes first, so the
    pairs table is bounded by codes x matching conditions.
    """
    c = codes.select(F.col(code_col)).where(F.col(code_col).isNotNull()).distinct()
    return attach_conditions(c, registry, code_col, exact_col, start, end, extra_list)
