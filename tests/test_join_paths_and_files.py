"""Join paths between tables, CSV records set aside, latest verdicts of a stream, and locality rows."""

import os

from caremarket.operators.marts import condition_localities
from caremarket.sources.csv_rejects import count_records, load_csv_records, loaded_records, rejected_records
from caremarket.sources.tables import RAW_SCHEMAS

HEAD = ('<?xml version="1.0"?><rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" '
        'xmlns:owl="http://www.w3.org/2002/07/owl#" xmlns:rdfs="http://www.w3.org/2000/01/rdf-schema#">')


def document(*links, end="</rdf:RDF>"):
    """A made-up schema document whose properties link the given tables."""
    return HEAD + "".join(
        f'<owl:ObjectProperty rdf:about="w#{i}">'
        + "".join(f'<rdfs:{tag} rdf:resource="w#{t}"/>' for tag, t in zip(("domain", "range"), link) if t)
        + f"<rdfs:label>l{i}</rdfs:label></owl:ObjectProperty>" for i, link in enumerate(links)) + end


def shortest(links):
    """Every pair's first shortest chain, by widening rings of all chains."""
    near = {}
    for a, b in links:
        if a and b and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for start in near:
        ring = [[start]]
        while ring:
            found = {}
            for chain in sorted(c + [b] for c in ring for b in near[c[-1]]):
                if chain[-1] != start and (start, chain[-1]) not in out:
                    found.setdefault(chain[-1], chain)
            out.update({(start, end): chain for end, chain in found.items()})
            ring = list(found.values())
    return out


def test_records_with_other_field_counts_are_set_aside(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(os.path.join(folder, "b.csv"))
    texts = {"a.csv": 'id,name,note\n1,"x, ""y""\nz", kept \n2,,\n3,short\n4,a,b,c\n"5,6"\n', "b.csv/part-1": "id,name,note\n7,a,b\n",
             "b.csv/part-2": 'id,name,note\n8,"a\n,",",,"\n9,,,"\n"\n', "c.csv": "id,name,note\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(text)
    run = load_csv_records(spark, folder, scratch)
    assert {tuple(r) for r in count_records(spark, scratch, run).collect()} == {("a.csv", 5, 2, 2, 1), ("b.csv", 3, 2, 0, 1)}
    loaded = {(r.source_file, r.id, r.name or "", r.note or "") for r in loaded_records(spark, scratch, run).collect()}
    assert loaded == {("a.csv", "1", 'x, "y"\nz', " kept "), ("a.csv", "2", "", ""), ("b.csv", "7", "a", "b"), ("b.csv", "8", "a\n,", ",,")}
    rejected = {(r.source_file, r.reason, r.record.rstrip("\n")) for r in rejected_records(spark, scratch, run).collect()}
    assert rejected == {("a.csv", "short", "3,short"), ("a.csv", "long", "4,a,b,c"), ("a.csv", "short", '"5,6"'), ("b.csv", "long", '9,,,"\n"')}


def test_a_state_stands_on_each_of_its_localities(spark):
    states = spark.createDataFrame([("COPD", "CA", "High", 1.2, 10, 5.0, 20.0, 15.0, 2.0), ("COPD", None, None, None, 1, 1.0, 1.0, 1.0, 1.0)],
                                   "condition_name string, state string, cost_tier string, gpci double, benes long, services double, "
                                   "allowed double, payment double, allowed_per_patient double")
    rows = [(" 01 ", "CALIFORNIA", "5", "", "", "1.1", "", ""), ("01", "06", "6", "Town, CA", "", "n/a", "", ""), ("02", "", "1", "x", "", "1", "", "")]
    got = condition_localities(states, spark.createDataFrame(rows, RAW_SCHEMAS["gpci_localities"])).collect()
    assert {tuple(r)[1:8] for r in got} == {("CA", "01", "5", None, 1.1, "High", 10), ("CA", "01", "6", "Town, CA", None, "Low", 10),
                                            (None, None, None, None, None, None, 1)}
