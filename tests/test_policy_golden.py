"""The golden policy: two pages of a root layer and one of an inline layer.

It covers a section split over pages, an empty section, a shared inline
layer, a disabled parent, a negation, a nameless rule, an unknown uid and a
uid sent twice under different names. The responses are made up for the test.
"""

from pyspark.sql import functions as F
from policyframe.operators import dictionary as dic
from policyframe.operators import report
from policyframe.plans import policy_jobs
from policyframe.plans.inputs import Inputs

EDGE_1 = {
    "uid": "le", "name": "Edge", "from": 1, "to": 2, "total": 3,
    "rulebase": [
        {"type": "access-rule", "uid": "r1", "rule-number": 1, "name": "to web", "enabled": True,
         "source": ["any"], "action": "inner", "inline-layer": "lw"},
        {"type": "access-section", "uid": "x1", "name": "Admin", "rulebase": [
            {"type": "access-rule", "uid": "r2", "rule-number": 2, "enabled": True,
             "source": ["h2", "gone", "h1"], "source-negate": True, "action": "drop",
             "tags": ["t1"]}]}],
    "objects-dictionary": [
        {"uid": "any", "name": "Any", "type": "builtin"},
        {"uid": "inner", "name": "Inner Layer", "type": "builtin"},
        {"uid": "drop", "name": "Drop", "type": "builtin"},
        {"uid": "lw", "name": "Web", "type": "layer"},
        {"uid": "h1", "name": "alpha", "type": "host"},
        {"uid": "h2", "name": "beta", "type": "host"},
        {"uid": "t1", "name": "audit", "type": "tag"}],
}
EDGE_2 = {
    "uid": "le", "name": "Edge", "from": 3, "to": 3, "total": 3,
    "rulebase": [
        {"type": "access-section", "uid": "x1", "name": "Admin", "rulebase": [
            {"type": "access-rule", "uid": "r3", "rule-number": 3, "name": "old web",
             "enabled": False, "source": ["h1"], "action": "inner", "inline-layer": "lw"}]},
        {"type": "access-section", "uid": "x2", "name": "Spare", "rulebase": []}],
    "objects-dictionary": [{"uid": "h1", "name": "alpha-renamed", "type": "host"},
                           {"uid": "lw", "name": "Web", "type": "layer"}],
}
WEB = {
    "uid": "lw", "name": "Web", "from": 1, "to": 1, "total": 1,
    "rulebase": [{"type": "access-section", "uid": "x3", "name": "Public", "rulebase": [
        {"type": "access-rule", "uid": "r4", "rule-number": 1, "name": "allow", "enabled": True,
         "source": ["h2"], "action": "accept"}]}],
    "objects-dictionary": [{"uid": "accept", "name": "Accept", "type": "builtin"},
                           {"uid": "h2", "name": "beta", "type": "host"}],
}
PACKAGE = {"uid": "p1", "name": "Std", "type": "package", "installation-targets": "all",
           "access-layers": [{"uid": "le", "name": "Edge"}]}


def golden(tables, **extra):
    rb = [
        {"command": "show-access-rulebase", "req_name": "Edge", "body": EDGE_1},
        {"command": "show-access-rulebase", "req_name": "Edge", "req_offset": 2, "body": EDGE_2},
        {"command": "show-access-rulebase", "req_name": "Web", "body": WEB},
    ]
    pk = [{"command": "show-package", "req_name": "Std", "body": PACKAGE}]
    return tables(rulebase=rb, packages=pk, **extra)


EXPECTED = [
    # position, nr, rule_name, source, action, section_size, row_class
    (1, "1", "to web", "Any", "Inner Layer", None, "inline_parent"),
    (2, "section", "Public", None, None, 1, "section"),
    (3, "1.1", "allow", "beta", "Accept", None, "rule"),
    (4, "section", "Admin", None, None, 2, "section"),
    (5, "2", "", "NOT! - beta\nalpha", "Drop", None, "rule"),
    (6, "3", "old web", "alpha", "Inner Layer", None, "disabled"),
    (7, "section", "Public", None, None, 1, "section"),
    (8, "3.1", "allow", "beta", "Accept", None, "rule"),
    (9, "section", "Spare", None, None, 0, "section"),
]


def test_policy_report_golden(spark, tables):
    folder = golden(tables)
    rows = (policy_jobs.policy_report(spark, folder).orderBy("position")
            .select("position", "nr", "rule_name", "source", "action", "section_size",
                    "row_class").collect())
    assert [tuple(r) for r in rows] == EXPECTED


def test_tags_resolved_into_tags(spark, tables):
    folder = golden(tables)
    refs = policy_jobs.resolve_rule_refs(spark, folder).filter("position = 5").first()
    assert refs["tags"] == ["audit"]
    assert refs["source"] == ["beta", "alpha"]
    assert refs["install_on"] == []


def test_dictionary_merge_and_dedup(spark, tables):
    inp = Inputs(spark, golden(tables))
    assert inp.merged.count() == 13
    dedup = dic.dedup_dictionary(inp.merged)
    assert dedup.count() == 8
    assert dedup.filter("uid = 'h1'").first()["name"] == "alpha"
    # Idempotent: dedup of the dedup is the same rows.
    again = dic.dedup_dictionary(dedup)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dedup.collect()))


def test_search_rules_keeps_header_with_recount(spark, tables):
    folder = golden(tables)
    rows = policy_jobs.search_rules(spark, folder, "AUDIT").orderBy("position").collect()
    assert [(r["position"], r["nr"], r["section_size"]) for r in rows] == [
        (4, "section", 1), (5, "2", None)]
    everything = policy_jobs.search_rules(spark, folder, "").count()
    assert everything == len(EXPECTED)


def test_coverage_complete_and_incomplete(spark, tables):
    from policyframe.sources.responses import page_coverage
    folder = golden(tables)
    cov = {(r["req_name"]): r["status"] for r in page_coverage(spark, folder).collect()}
    assert cov == {"Edge": "complete", "Web": "complete"}


def test_coverage_missing_page(spark, tables):
    from policyframe.sources.responses import page_coverage
    folder = tables(rulebase=[
        {"command": "show-access-rulebase", "req_name": "Edge", "req_offset": 2, "body": EDGE_2}])
    cov = page_coverage(spark, folder).collect()
    assert [r["status"] for r in cov] == ["incomplete"]


def test_same_uids_in_two_snapshots_do_not_mix(spark, tables):
    import copy
    other = copy.deepcopy(EDGE_1)
    for item in other["objects-dictionary"]:
        item["name"] = item["name"] + "-s2"
    rb = [
        {"command": "show-access-rulebase", "req_name": "Edge", "body": EDGE_1},
        {"command": "show-access-rulebase", "req_name": "Edge", "req_offset": 2, "body": EDGE_2},
        {"command": "show-access-rulebase", "req_name": "Web", "body": WEB},
        {"snapshot_id": "s2", "command": "show-access-rulebase", "req_name": "Edge",
         "body": other},
    ]
    pk = [{"command": "show-package", "req_name": "Std", "body": PACKAGE},
          {"snapshot_id": "s2", "command": "show-package", "req_name": "Std", "body": PACKAGE}]
    folder = tables(rulebase=rb, packages=pk)
    rep = policy_jobs.policy_report(spark, folder)
    s2 = rep.filter("snapshot_id = 's2' AND position = 1").first()
    assert s2["source"] == "Any-s2"
    s1 = rep.filter("snapshot_id = 's1' AND position = 1").first()
    assert s1["source"] == "Any"


def test_nested_self_reference_stops_at_depth(spark, tables):
    loop = {"uid": "lx", "name": "Loop", "from": 1, "to": 1, "total": 1,
            "rulebase": [{"type": "access-rule", "uid": "q1", "rule-number": 1,
                          "action": "inner", "inline-layer": "lx"}],
            "objects-dictionary": []}
    folder = tables(
        rulebase=[{"command": "show-access-rulebase", "req_name": "Loop", "body": loop}],
        packages=[{"command": "show-package", "body": {
            "uid": "p", "name": "P", "access-layers": [{"uid": "lx", "name": "Loop"}]}}])
    rows = policy_jobs.expand_inline_layers(spark, folder, max_depth=2).orderBy(
        "position").collect()
    assert [(r["position"], r["depth"], r["parent_position"]) for r in rows] == [
        (1, 0, None), (2, 1, 1), (3, 2, 2)]
    cycles = policy_jobs.inline_layer_cycles(spark, folder).collect()
    assert [(r["layer"], r["cycle_length"]) for r in cycles] == [("Loop", 1)]


def test_order_is_by_position_not_text(spark, tables):
    rules = [{"type": "access-rule", "uid": f"c{i}", "rule-number": i, "action": "accept"}
             for i in range(1, 12)]
    child = {"uid": "lc", "name": "Child", "from": 1, "to": 11, "total": 11,
             "rulebase": rules, "objects-dictionary": []}
    root = {"uid": "lr", "name": "Root", "from": 1, "to": 2, "total": 2, "rulebase": [
        {"type": "access-rule", "uid": "a1", "rule-number": 1, "action": "accept"},
        {"type": "access-rule", "uid": "a2", "rule-number": 2, "action": "inner",
         "inline-layer": "lc"}], "objects-dictionary": []}
    folder = tables(
        rulebase=[{"command": "show-access-rulebase", "req_name": "Root", "body": root},
                  {"command": "show-access-rulebase", "req_name": "Child", "body": child}],
        packages=[{"command": "show-package", "body": {
            "uid": "p", "name": "P", "access-layers": [{"uid": "lr", "name": "Root"}]}}])
    nrs = [r["nr"] for r in policy_jobs.number_rules(spark, folder).orderBy("position").collect()]
    assert nrs[:3] == ["1", "2", "2.1"]
    assert nrs.index("2.9") < nrs.index("2.10")


def test_rule_rows_have_report_columns(spark, tables):
    t = report.rule_rows(Inputs(spark, golden(tables)).table_rows)
    names = [c for c in t.columns if c not in ("snapshot_id", "policy", "position")]
    assert len(names) == 23 and names[-1] == "section_size"
    assert t.filter(F.col("position") == 5).first()["tags"] == ["audit"]
