"""Clean-up stages, mergeable rules and hosts to merge, each against a plain loop over the stored tables."""

import json
from collections import defaultdict
from itertools import groupby

import pytest

from policyframe.operators import membership, sections
from policyframe.operators.objects import listed
from policyframe.operators.ordering import document_rank
from policyframe.plans import object_jobs, policy_jobs
from policyframe.plans.inputs import Inputs
from policyframe.sources import objects as obj
from policyframe.sources import rulebase as rb
from policyframe.sources.responses import read_table
from tests.conftest import scale_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@SCALES
def test_cleanup_plan(spark, scale):
    folder = scale_dir(scale)
    inp = Inputs(spark, folder)
    holders = defaultdict(set)
    for r in membership.uses(inp.objects, inp.nodes, rb.dictionary(inp.pages), inp.packages).collect():
        holders[r.snapshot_id, r.uid].add(r.holder)
    left = {(r.snapshot_id, r.uid): r for r in listed(inp.objects).collect()
            if r.kind in ("host", "network", "group", "service")}
    want, deleted, stage = {}, set(), 0
    while True:
        free = [key for key in left if all((key[0], h) in deleted for h in holders[key])]
        if not free:
            break
        for key in free:
            r = left.pop(key)
            want[key] = (stage, r.name, r.kind, len(holders[key]))
        deleted.update(free)
        stage += 1
    got = {(r.snapshot_id, r.uid): tuple(r)[2:] for r in object_jobs.object_cleanup_plan(spark, folder).collect()}
    assert want and got == want


def test_cleanup_follows_the_last_holder(spark, tables):
    # Made up for the test: a holds b and x, b holds x, y; c and d hold each other and z; e holds itself.
    held = {"a": "bx", "b": "xy", "c": "dz", "d": "c", "e": "e"}
    groups = [{"uid": g, "name": g, "type": "group", "members": list(m)} for g, m in held.items()]
    hosts = [{"uid": h, "name": h, "type": "host"} for h in "xyz"]
    page = lambda items: {"from": 1, "to": len(items), "total": len(items), "objects": items}
    folder = tables(objects=[{"command": "show-groups", "body": page(groups)}, {"command": "show-hosts", "body": page(hosts)}])
    got = {r.uid: (r.stage, r.n_holders) for r in object_jobs.object_cleanup_plan(spark, folder).collect()}
    assert got == {"a": (0, 0), "b": (1, 1), "x": (2, 2), "y": (2, 1)}


def test_merge_candidates(spark):
    folder = scale_dir("odd")
    nodes = document_rank(Inputs(spark, folder, dictionaries=False).nodes, ["snapshot_id", "layer"], ["key"], "ord")
    layers = defaultdict(list)
    for r in nodes.where("node_type = 'access-rule' and rule.enabled").select("snapshot_id", "layer", "ord", "rule").collect():
        layers[r.snapshot_id, r.layer].append((r.ord, r.rule.asDict(True)))
    lists = ("source", "destination", "service", "content", "vpn", "time", "install-on")
    want = set()
    for layer, rules in layers.items():
        rules.sort(key=lambda r: r[0])
        for (_, inline), run in groupby(rules, key=lambda r: (r[1]["action"], r[1]["inline-layer"] is not None)):
            run = list(run)
            for field in lists[:3] if not inline else ():
                sets = defaultdict(list)
                for ord, r in run:
                    if not r[f"{field}-negate"]:
                        rest = tuple(frozenset(r[f] or ()) for f in lists if f != field)
                        flags = tuple(bool(r[f"{f}-negate"]) for f in lists[:4])
                        sets[rest, flags, (r["track"] or {}).get("type")].append((ord, r["uid"], frozenset(r[field] or ())))
                for found in sets.values():
                    if len({uids for *_, uids in found}) > 1:
                        want.add((*layer, field, found[0][0], tuple(uid for _, uid, _ in found),
                                  tuple(sorted(frozenset().union(*(uids for *_, uids in found))))))
    rows = [(*r[:4], tuple(r[4]), tuple(r[5])) for r in
            map(tuple, policy_jobs.rule_merge_candidates(spark, folder).collect())]
    assert want and len(rows) == len(want) and set(rows) == want


def test_runs_end_at_other_actions_and_inline_layers(spark, tables):
    # Made up for the test.
    rule = lambda uid, source, action="ok", **more: {
        "uid": uid, "type": "access-rule", "enabled": True, "source": source, "action": action, **more}
    rules = [rule("1", ["a"]), rule("2", ["b", "a", "b"]), rule("off", ["q"], "no", enabled=False), rule("3", ["c"]),
             rule("4", ["a"], "no"), rule("5", ["d"]), rule("6", ["e"], **{"inline-layer": "l"}), rule("7", ["f"]),
             rule("8", ["g"]), rule("9", ["h"], **{"source-negate": True}), rule("10", ["g"], service=["s"])]
    body = {"uid": "L", "name": "L", "from": 1, "to": len(rules), "total": len(rules), "rulebase": rules, "objects-dictionary": []}
    folder = tables(rulebase=[{"command": "show-access-rulebase", "req_name": "L", "body": body}])
    got = {(r.field, r.first_ord): (r.rule_uids, r.merged) for r in policy_jobs.rule_merge_candidates(spark, folder).collect()}
    assert got == {("source", 1): (["1", "2", "3"], ["a", "b", "c"]), ("source", 8): (["7", "8"], ["f", "g"]),
                   ("service", 9): (["8", "10"], ["s"])}


@SCALES
def test_duplicate_host_merge(spark, scale):
    folder = scale_dir(scale)
    audit = read_table(spark, folder, "audit_responses")
    pages = rb.rulebase_pages(read_table(spark, folder, "rulebase_responses").unionByName(audit))
    lists, n_rules, hosts = defaultdict(set), defaultdict(set), defaultdict(list)
    uid_of = lambda x: x if isinstance(x, str) else x.get("uid")
    as_list = lambda x: [] if x is None else x if isinstance(x, list) else [x]
    for r in sections.layer_nodes(rb.entries(pages)).where("node_type = 'access-rule'").select("snapshot_id", "layer", "rule").collect():
        for field in ("source", "destination", "service", "content", "vpn", "time", "install-on", "tags"):
            for uid in r.rule[field] or ():
                n_rules[r.snapshot_id, uid].add((r.layer, r.rule.uid))
                if field in ("source", "destination"):
                    lists[r.snapshot_id, r.layer, r.rule.uid, field].add(uid)
    for r in rb.dictionary(pages).select("snapshot_id", "uid", "doc").collect():
        item = json.loads(r.doc)
        for field in ("include", "except", "networks"):
            lists[r.snapshot_id, "", r.uid, field].update(map(uid_of, as_list(item.get(field))))
    for r in listed(obj.ingest_object_pages(read_table(spark, folder, "object_responses").unionByName(audit))).collect():
        item = json.loads(r.doc)
        if r.kind == "group":
            lists[r.snapshot_id, "", r.uid, "members"].update(map(uid_of, as_list(item.get("members"))))
        elif r.kind == "host" and item.get("ipv4-address") is not None:
            hosts[r.snapshot_id, item["ipv4-address"]].append(r.uid)
    kept = {}
    for (snapshot, address), uids in hosts.items():
        best = min(uids, key=lambda uid: (-len(n_rules[snapshot, uid]), uid))
        kept.update({(snapshot, uid): (best, address) for uid in uids if uid != best})
    want = {(snapshot, uid, layer, holder, field, *kept[snapshot, uid], kept[snapshot, uid][0] in uids)
            for (snapshot, layer, holder, field), uids in lists.items() for uid in uids if (snapshot, uid) in kept}
    got = [tuple(r) for r in object_jobs.duplicate_host_merge(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want
