"""Cases the stored tables never hold: rule content changes between snapshots and
data-center queries. All responses are made up for the tests."""

import datetime as dt

from policyframe.plans import catalog_jobs, fleet_jobs


def _page(layer_uid, name, rules, dictionary=()):
    return {"uid": layer_uid, "name": name, "from": 1, "to": len(rules), "total": len(rules),
            "rulebase": rules, "objects-dictionary": list(dictionary)}


def test_rule_content_changes_between_consecutive_snapshots(spark, tables):
    before = [
        {"type": "access-rule", "uid": "r1", "rule-number": 1, "source": ["a", "b"],
         "destination": ["c"], "service": ["s"], "action": "accept"},
        {"type": "access-rule", "uid": "r2", "rule-number": 2, "source": ["a"],
         "source-negate": False, "action": "drop"},
        {"type": "access-rule", "uid": "r3", "rule-number": 3, "source": ["a"]},
    ]
    after = [
        # Order of the source list changed, action changed.
        {"type": "access-rule", "uid": "r1", "rule-number": 1, "source": ["b", "a"],
         "destination": ["c"], "service": ["s"], "action": "drop"},
        # An absent negate flag counts as false: no change.
        {"type": "access-rule", "uid": "r2", "rule-number": 2, "source": ["a"],
         "action": "drop"},
        # Negated and given an inline layer.
        {"type": "access-rule", "uid": "r3", "rule-number": 3, "source": ["a"],
         "source-negate": True, "inline-layer": "l2"},
        # Only in the later snapshot: added, not a content change.
        {"type": "access-rule", "uid": "r4", "rule-number": 4, "source": ["a"]},
    ]
    rb = [
        {"snapshot_id": "s1", "command": "show-access-rulebase", "req_name": "Net",
         "body": _page("l1", "Net", before)},
        {"snapshot_id": "s2", "command": "show-access-rulebase", "req_name": "Net",
         "body": _page("l1", "Net", after)},
    ]
    snaps = [("s1", "fw1", "D", dt.datetime(2025, 1, 1), None, "c", None),
             ("s2", "FW1", "D", dt.datetime(2025, 2, 1), None, "c", None)]
    folder = tables(rulebase=rb, snapshots=snaps)
    got = {(r["snapshot_id"], r["previous_snapshot_id"], r["rule_uid"], r["field"])
           for r in fleet_jobs.rule_content_changes(spark, folder).collect()}
    assert got == {("s2", "s1", "r1", "source"), ("s2", "s1", "r1", "action"),
                   ("s2", "s1", "r3", "source-negate"), ("s2", "s1", "r3", "inline-layer")}


def test_data_center_queries_in_every_shape(spark, tables):
    dictionary = [
        {"uid": "q1", "name": "one", "type": "data-center-query",
         "data-centers": {"uid": "d1", "name": "AWS"}},
        {"uid": "q2", "name": "many", "type": "data-center-query",
         "data-centers": [{"uid": "d1", "name": "AWS"}, {"uid": "d2", "name": "Azure"}]},
        {"uid": "q3", "name": "none", "type": "data-center-query", "data-centers": []},
        {"uid": "q4", "name": "absent", "type": "data-center-query"},
        {"uid": "h1", "name": "host", "type": "host"},
    ]
    rules = [{"type": "access-rule", "uid": "r1", "rule-number": 1, "source": ["q1"]}]
    rb = [{"command": "show-access-rulebase", "req_name": "Net",
           "body": _page("l1", "Net", rules, dictionary)}]
    pk = [{"command": "show-packages",
           "body": {"from": 1, "to": 1, "total": 1, "packages": [
               {"uid": "p1", "name": "Std", "type": "package",
                "access-layers": [{"uid": "l1", "name": "Net"}]}]}}]
    folder = tables(rulebase=rb, packages=pk)
    got = {r["uid"]: (r["name"], r["data_centers"])
           for r in catalog_jobs.flatten_data_centers(spark, folder).collect()}
    assert got == {"q1": ("one", ["AWS"]), "q2": ("many", ["AWS", "Azure"]),
                   "q3": ("none", []), "q4": ("absent", None)}
