"""Jobs for cleaning up and moving policies, each against a plain loop over the same stored tables."""

import ipaddress
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from policyframe.operators import exposure, shadowing
from policyframe.operators.objects import listed
from policyframe.plans import object_jobs, package_jobs, policy_jobs
from policyframe.plans.inputs import Inputs
from policyframe.sources import objects as obj
from policyframe.sources import rulebase as rb
from policyframe.operators.sections import layer_nodes
from tests.conftest import scale_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def layer_rules(nodes):
    """Per snapshot and layer, its rules with their 1-based place among headers and rules."""
    layers = defaultdict(list)
    for row in nodes.collect():
        layers[row.snapshot_id, row.layer].append(row)
    return {layer: [(i, r.rule) for i, r in enumerate(sorted(found, key=lambda r: r.key), 1) if r.rule]
            for layer, found in layers.items()}


def shadowed_by_loop(nodes, dictionary):
    names = defaultdict(set)
    for row in dictionary.collect():
        names[row.snapshot_id, row.name].add(row.uid)
    found = []
    for (snapshot, layer), rules in layer_rules(nodes).items():
        def covers(wide, narrow, field):
            widest = names[snapshot, "Policy Targets" if field == "install-on" else "Any"]
            negated = [field in shadowing.NEGATABLE and bool(r[f"{field}-negate"]) for r in (wide, narrow)]
            if negated[0]:
                return False
            return bool(widest & set(wide[field])) or not negated[1] and set(narrow[field]) <= set(wide[field])

        whole = [(i, r) for i, r in rules if all(r[field] for field in shadowing.MATCH_LISTS)]
        for at, (i, rule) in enumerate(whole):
            first = next(((j, r) for j, r in whole[:at]
                          if r.enabled and all(covers(r, rule, f) for f in shadowing.MATCH_LISTS)), None)
            if first:
                found.append((snapshot, layer, i, rule.uid, rule.name, bool(rule.enabled), first[1].uid, first[0]))
    return sorted(found, key=repr)


@SCALES
def test_shadowed_rules(spark, scale):
    inp = Inputs(spark, scale_dir(scale))
    want = shadowed_by_loop(inp.nodes, inp.dictionary)
    assert want and rows(policy_jobs.rule_shadowing(spark, scale_dir(scale))) == want


def rule_page(rules, named):
    items = [{"uid": uid, "name": name, "type": "host"} for uid, name in named.items()]
    return {"command": "show-access-rulebase", "req_name": "L", "body": {
        "uid": "l", "name": "L", "from": 1, "to": len(rules), "total": len(rules), "objects-dictionary": items,
        "rulebase": [{"type": "access-rule", "uid": f"r{i}", "rule-number": i, "enabled": True} | rule
                     for i, rule in enumerate(rules, 1)]}}


def test_shadowing_of_negated_and_partial_rules(spark, tables):
    everything = {f: ["any"] for f in shadowing.MATCH_LISTS} | {"install-on": ["targets"]}
    rules = [{"source": ["a", "b"], "source-negate": True}, {"source": ["a", "b"]}, {"source": ["b", "a", "a"]},
             {"source": ["a"], "install-on": ["gw"], "enabled": False}, {"source": ["a"], "service": []},
             {"source": ["a", "b"], "source-negate": True}, {"install-on": ["any"]}, {"source": ["c"]}, {},
             {"source": ["a", "b"], "source-negate": True}, {"enabled": False}]
    folder = tables(rulebase=[rule_page([everything | r for r in rules], {"any": "Any", "targets": "Policy Targets"})])
    got = policy_jobs.rule_shadowing(spark, folder)
    assert {r.rule_uid: r.shadowed_by for r in got.collect()} == {"r3": "r2", "r4": "r2", "r10": "r9", "r11": "r9"}


@SCALES
def test_zero_hit_rules(spark, scale):
    folder = scale_dir(scale)
    hits = defaultdict(list)
    for row in spark.read.parquet(f"{folder}/rule_hits.parquet").collect():
        hits[row.snapshot_id, row.rule_uid].append((row.hits, row.target_uid))
    want = []
    for (snapshot, layer), rules in layer_rules(Inputs(spark, folder).nodes).items():
        for i, rule in rules:
            counted = hits[snapshot, rule.uid]
            if counted and all(n == 0 for n, _ in counted):
                want.append((snapshot, layer, i, rule.uid, rule.name, bool(rule.enabled), len({t for _, t in counted})))
    assert want and rows(policy_jobs.zero_hit_rules(spark, folder)) == sorted(want, key=repr)
    layer = want[0][1]
    assert rows(policy_jobs.zero_hit_rules(spark, folder, layer)) == sorted((r for r in want if r[1] == layer), key=repr)


def elements(value):
    """The objects or uids of a field that holds text, an object or a list."""
    found = value if isinstance(value, list) else [value]
    found = [e if isinstance(e, dict) else {"uid": e} for e in found if e is not None]
    return [e for e in found if e.get("uid") not in (None, "any")]


def exposure_by_loop(hosts, objects, dictionary, nodes):
    docs, names = {}, defaultdict(set)
    items = sorted(dictionary.where("uid is not null").collect(), key=lambda r: (r.layer, r.offset, r.pos))
    for row in objects.collect() + items:
        docs.setdefault((row.snapshot_id, row.uid), json.loads(row.doc))
        names[row.snapshot_id, row.uid].add(row.name)
    by_snapshot = defaultdict(dict)
    for host in hosts:
        by_snapshot[host.snapshot_id][host.uid] = host.ipv4_address and ipaddress.ip_address(host.ipv4_address)
    memo = {}

    def cover(snapshot, uid, path=()):
        if (snapshot, uid) in memo:
            return memo[snapshot, uid]
        if uid in path or (snapshot, uid) not in docs:
            return set()
        item, all_hosts = docs[snapshot, uid], by_snapshot[snapshot]
        inner = lambda field: set().union(*[cover(snapshot, e["uid"], (*path, uid)) for e in elements(item.get(field))])
        if "Any" in names[snapshot, uid]:
            found = set(all_hosts)
        elif uid in all_hosts:
            found = {uid}
        elif item["type"] == "network" and item.get("subnet4"):
            net = ipaddress.ip_network(f"{item['subnet4']}/{item['mask-length4']}", strict=False)
            found = {h for h, address in all_hosts.items() if address and address in net}
        elif item["type"] == "group":
            found = inner("members")
        elif item["type"] == "group-with-exclusion":
            found = inner("include") - inner("except")
        else:
            found = set()
        if not path:
            memo[snapshot, uid] = found
        return found

    counts = defaultdict(lambda: [0, 0])
    for (snapshot, _), rules in layer_rules(nodes).items():
        is_any = lambda uids: any("Any" in names[snapshot, uid] for uid in uids or [])
        for _, rule in rules:
            if rule.enabled and "Accept" in names[snapshot, rule.action]:
                reached = set().union(*[cover(snapshot, uid) for uid in rule.destination or []])
                if rule["destination-negate"]:
                    reached = set(by_snapshot[snapshot]) - reached
                for host in reached:
                    counts[snapshot, host][0] += 1
                    counts[snapshot, host][1] += is_any(rule.source) and not rule["source-negate"]
    return sorted(((h.snapshot_id, h.uid, h.name, h.ipv4_address, *counts[h.snapshot_id, h.uid]) for h in hosts), key=repr)


@SCALES
def test_host_exposure(spark, scale):
    folder = scale_dir(scale)
    inp = Inputs(spark, folder)
    audit = inp.table("audit_responses")
    objects = listed(obj.ingest_object_pages(inp.table("object_responses").unionByName(audit))).cache()
    pages = rb.rulebase_pages(inp.table("rulebase_responses").unionByName(audit)).cache()
    hosts = objects.where("kind = 'host'").withColumn("ipv4_address", F.get_json_object("doc", "$.ipv4-address")).collect()
    want = exposure_by_loop(hosts, objects, rb.dictionary(pages), layer_nodes(rb.entries(pages)))
    assert want and rows(object_jobs.host_exposure(spark, folder)) == want


def test_exposure_through_nested_exclusions(spark, tables):
    item = lambda uid, type_, **more: {"uid": uid, "name": uid, "type": type_} | more
    hosts = [item("h1", "host", **{"ipv4-address": "10.0.0.1"}), item("h2", "host", **{"ipv4-address": "10.0.1.2"}),
             item("h3", "host"), item("h4", "host", **{"ipv4-address": "300.0.0.1"})]
    known = [item("any", "CpmiAnyObject") | {"name": "Any"}, item("yes", "RulebaseAction") | {"name": "Accept"},
             item("net", "network", subnet4="10.0.0.0", **{"mask-length4": 24}),
             item("wide", "network", subnet4="0.0.0.0", **{"mask-length4": 0}),
             item("g", "group", members=["g2", {"uid": "h3"}]), item("g2", "group", members=["g", "net"]),
             item("x", "group-with-exclusion", include={"uid": "any"}, **{"except": "g"}),
             item("y", "group-with-exclusion", include="wide", **{"except": ["x"]}),
             item("loop", "group-with-exclusion", include=["loop", "h1"])]
    frame = lambda items: spark.createDataFrame(
        [(f"r{case}", i["uid"], i["name"], i["type"], 0, n, "L", json.dumps(i))
         for case in range(1, len(cases) + 1) for n, i in enumerate(items)],
        "snapshot_id string, uid string, name string, type string, offset bigint, pos int, layer string, doc string")
    rule = lambda *to, **more: ({"action": "yes", "enabled": True, "source": ["h1"], "destination": list(to)} | more)
    negated = {"destination-negate": True}
    cases = [(rule("g"), "h1 h3"), (rule("x"), "h2 h4"), (rule("y"), "h1"), (rule("loop"), "h1"), (rule("any"), "h1 h2 h3 h4"),
             (rule("any", "x", **negated), ""), (rule("x", "h2", **negated), "h1 h3"), (rule("nobody"), ""),
             (rule("wide", "h1"), "h1 h2"), (rule("h1", action="no"), ""), (rule("h1", enabled=False), ""), (rule(), "")]
    folder = tables(rulebase=[rule_page([r for r, _ in cases], {})])
    nodes = Inputs(spark, folder).nodes.withColumn("snapshot_id", F.col("uid"))  # a snapshot for each rule
    definitions = exposure.definitions(frame(hosts), frame(known)).cache()
    listed_hosts = frame(hosts).select("snapshot_id", "uid", "name", F.get_json_object("doc", "$.ipv4-address").alias("ipv4_address"))
    got = exposure.host_exposure(listed_hosts, definitions, nodes).collect()
    for case, (_, expected) in enumerate(cases, 1):
        assert " ".join(sorted(r.uid for r in got if r.snapshot_id == f"r{case}" and r.n_rules)) == expected
    assert {(r.n_rules, r.n_open) for r in got} == {(0, 0), (1, 0)}


def import_order_by_loop(items, objects):
    own = {(r.snapshot_id, r.uid): (r.name, r.type, json.loads(r.doc)) for r in objects.collect()}
    policies = defaultdict(dict)
    for r in items.collect():
        policies[r.snapshot_id, r.policy][r.uid] = (r.name, r.type, json.loads(r.doc))
    found = []
    for (snapshot, policy), needed in policies.items():
        def refs(uid):
            _, type_, doc = needed[uid] or (None, None, {})
            fields = ["members", "tags", "include", "except"] + ["networks"] * (type_ == "access-role")
            return [e for f in fields for e in elements(doc.get(f))]

        queue, called = list(needed), defaultdict(list)
        while queue:
            for e in refs(queue.pop()):
                called[e["uid"]].append(e)
                if e["uid"] not in needed:
                    needed[e["uid"]] = own.get((snapshot, e["uid"]))
                    queue.append(e["uid"])
        stages, changed = {}, True
        while changed:
            ready = {uid for uid in needed if uid not in stages and all(e["uid"] in stages for e in refs(uid))}
            new = {uid: max([stages[e["uid"]] + 1 for e in refs(uid)], default=0) for uid in ready}
            stages, changed = stages | new, bool(new)
        for uid, definition in needed.items():
            least = lambda key: min((e[key] for e in called[uid] if e.get(key) is not None), default=None)
            name, type_ = definition[:2] if definition else (least("name"), least("type"))
            found.append((snapshot, policy, uid, name, type_, definition is not None, stages.get(uid)))
    return sorted(found, key=repr)


@SCALES
def test_import_order(spark, scale):
    inp = Inputs(spark, scale_dir(scale))
    want = import_order_by_loop(inp.catalog_items, inp.objects)
    assert want and rows(policy_jobs.policy_import_order(spark, scale_dir(scale))) == want


def test_install_status(spark, tables):
    """Made-up gateways, one per status."""
    day = "2025-01-0{}T00:00+0000".format
    rule = {"meta-info": {"last-modify-time": {"iso-8601": day(3)}}}
    package = {"uid": "p", "name": "P", "type": "package", "access-layers": [{"uid": "l", "name": "L"}],
               "installation-targets": [{"uid": uid} for uid in ("new", "old", "undated", "tie")]}
    gateways = ["new", "old", "undated", "tie", "wrong", "unknown", "none", "silent"]
    listing = {"from": 1, "to": 8, "total": 8, "objects": [{"uid": g, "name": g, "type": "simple-gateway"} for g in gateways]}
    folder = tables(rulebase=[rule_page([rule, {}], {})],
                    packages=[{"command": "show-packages", "body": {"from": 1, "to": 1, "total": 1, "packages": [package]}}],
                    objects=[{"command": "show-simple-gateways", "body": listing}])
    reports = [(1, "new", "p", 1), (2, "new", "p", 4), (3, "old", "p", 2), (4, "undated", "p", None), (5, "wrong", "p", 4),
               (6, "unknown", "q", 4), (7, "none", None, None), (8, "tie", None, 3), (9, "tie", "p", 3)]
    (spark.createDataFrame([(i, "s1", t, p, d and day(d)) for i, t, p, d in reports],
                           "install_id bigint, snapshot_id string, target_uid string, package_uid string, at string")
     .select("*", F.to_timestamp("at", "yyyy-MM-dd'T'HH:mmXX").alias("installed_at")).drop("at")
     .write.parquet(f"{folder}/gateway_installs.parquet"))
    got = {r.target_uid: r.status for r in package_jobs.gateway_install_status(spark, folder).collect()}
    assert got == {"new": "current", "old": "outdated", "undated": "outdated", "tie": "current", "wrong": "wrong target",
                   "unknown": "unknown package", "none": "not installed", "silent": "unreported"}
