"""Distributed matchers and rankings checked against plain-Python brute force."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caremarket.functions.codes import match_codes_to_conditions
from caremarket.operators import specialty as sp
from caremarket.operators.dimensions import diagnosis_dim

ALPHABET = "0129AEGJ"
code_st = st.text(alphabet=ALPHABET, min_size=1, max_size=5)


@settings(max_examples=15, deadline=None)
@given(codes=st.lists(code_st, min_size=1, max_size=25),
       ranges=st.lists(st.tuples(code_st, code_st, st.lists(code_st, max_size=3)), min_size=1, max_size=6))
def test_code_matching_equals_brute_force(spark, codes, ranges):
    reg = spark.createDataFrame(
        [(i, f"c{i}", lo, hi, ex) for i, (lo, hi, ex) in enumerate(ranges)],
        "condition_id bigint, condition_name string, range_start string, range_end string, "
        "exact_codes array<string>")
    got = {(r["code"], r["condition_name"]) for r in
           match_codes_to_conditions(spark.createDataFrame([(c,) for c in codes], "code string"), reg)
           .collect()}
    want = {(c, f"c{i}") for c in set(codes) for i, (lo, hi, ex) in enumerate(ranges)
            if lo <= c <= hi or c in ex}
    assert got == want
    rows = match_codes_to_conditions(spark.createDataFrame([(c,) for c in codes], "code string"), reg).count()
    assert rows == len(want)


def test_diagnosis_prefixes_equal_brute_force(spark):
    rnd = random.Random(7)
    codes = sorted({rnd.choice("GIJE") + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 5)))
                    for _ in range(300)})
    prefixes = {"A": ["G47.3", "I1"], "B": ["J44", "G4"], "C": ["E11.9"]}
    icd = spark.createDataFrame([(c, "1", c, c, i) for i, c in enumerate(codes)],
                                "icd10_code string, is_billable string, description_short string, "
                                "description_long string, sort_order bigint")
    reg = spark.createDataFrame([(n, "sys", p, True) for n, p in prefixes.items()],
                                "condition_name string, body_system string, icd_prefixes array<string>, "
                                "is_active boolean")
    got = {(r["icd10_code"], r["condition_name"]) for r in diagnosis_dim(icd, reg).collect()}
    want = set()
    for c in codes:
        hits = [n for n, ps in prefixes.items() if any(c.startswith(p.replace(".", "")) for p in ps)]
        for n in hits or ["Other Chronic / Clinical"]:
            want.add((c, n))
    assert got == want


def test_pareto_running_share_never_falls(spark):
    rnd = random.Random(3)
    rows = [("S", "General Medicine", f"J{i:04d}", float(rnd.choice([5, 10, 10, 20, 40])))
            for i in range(40)]
    drugs = spark.createDataFrame(rows, "specialty string, domain string, code string, spend double")
    for base, ties in (("all", False), ("top", False), ("all", True)):
        out = sp.drug_pareto(drugs, k=15, base=base, ties=ties).collect()
        shares = [r["share"] for r in out]
        assert len(out) == 15 and shares == sorted(shares)
        ordered = sorted(rows, key=lambda r: (-r[3], r[2]))[:15]
        assert [r["code"] for r in out] == [r[2] for r in ordered]
        if base == "top":
            assert shares[-1] == 100.0


def test_icd_coverage_lists_sorted_codes(spark):
    codes = ["C50", "C18", "A00", "C181", "N18", "B99", "C1", "A009"]
    cl = spark.createDataFrame([(c,) for c in codes], "icd10_code string")
    from caremarket.functions.codes import body_system, disease_state
    d = disease_state("icd10_code")
    clusters = cl.select("icd10_code", d.alias("disease_state"), body_system("icd10_code", d).alias("body_system"))
    got = {(r["disease_state"], r["body_system"]): (r["codes"], r["code_list"])
           for r in sp.icd_coverage(clusters).collect()}
    assert got[("Oncology", "Oncology")] == (4, "C1, C18, C181, C50")
    assert got[("Other Chronic / Clinical", "General Medicine")] == (3, "A00, A009, B99")
