"""Edits, hit trends, address plans and column widths, each against a plain loop over the stored tables."""

import ipaddress
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from policyframe.operators import fleet
from policyframe.operators.objects import listed
from policyframe.plans import catalog_jobs, fleet_jobs, policy_jobs
from policyframe.sources import objects as obj
from policyframe.sources.responses import read_table
from tests.conftest import scale_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def stored_objects(spark, folder):
    both = read_table(spark, folder, "object_responses").unionByName(read_table(spark, folder, "audit_responses"))
    return obj.ingest_object_pages(both).collect()


def predecessors(spark, folder, *tables):
    servers = defaultdict(list)
    for table in tables:
        for r in read_table(spark, folder, table).collect():
            servers[r.server_name.lower()].append((r.taken_at, r.snapshot_id))
    for found in servers.values():
        found.sort()
        yield from zip(found, found[1:])


@SCALES
def test_object_edits(spark, scale):
    folder = scale_dir(scale)
    docs = defaultdict(dict)
    for r in stored_objects(spark, folder):
        docs[r.snapshot_id][r.uid] = json.loads(r.doc)
    text = lambda v: v if isinstance(v, str) else json.dumps(v, sort_keys=True)
    want = []
    for (_, old), (_, new) in predecessors(spark, folder, "fw_snapshots", "audit_snapshots"):
        for uid in docs[new].keys() & docs[old].keys():
            a, b = docs[old][uid], docs[new][uid]
            for field in (a.keys() | b.keys()) - {"meta-info"}:
                if json.dumps(a.get(field), sort_keys=True) != json.dumps(b.get(field), sort_keys=True) \
                        or (field in a) != (field in b):
                    change = "added" if field not in a else "removed" if field not in b else "changed"
                    want.append((new, uid, field, old, b.get("name"), change, text(a[field]) if field in a else None,
                                 text(b[field]) if field in b else None, b.get("meta-info", {}).get("last-modifier")))

    def plain(value):  # JSON texts may be spaced in any way
        return json.dumps(json.loads(value), sort_keys=True) if value and value[0] in "[{" else value

    got = [(*r[:6], plain(r[6]), plain(r[7]), r[8]) for r in map(tuple, fleet_jobs.object_edits(spark, folder).collect())]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


def test_edits_compare_values_as_json(spark):
    # Made up for the test.
    old = '{"a": {"x": 1, "y": "\\u0041"}, "b": null, "c": [1, 2], "d": "1", "meta-info": {"last-modifier": "eve"}}'
    new = '{"a":{"y":"A","x":1},"c":[2,1],"d":1,"e":null,"meta-info":{"last-modifier":"bob"}}'
    objects = spark.createDataFrame([("1", "u", "n", old), ("2", "u", "n", new)], "snapshot_id string, uid string, name string, doc string")
    snapshots = spark.createDataFrame([("1", "S", 1), ("2", "s", 2)], "snapshot_id string, server_name string, taken_at int")
    got = {r.field: (r.change, r.old_value, r.new_value, r.last_modifier) for r in fleet.object_edits(objects, snapshots).collect()}
    assert got == {"b": ("removed", "null", None, "bob"), "c": ("changed", "[1,2]", "[2,1]", "bob"),
                   "d": ("changed", "1", "1", "bob"), "e": ("added", None, "null", "bob")}


@SCALES
def test_rule_hit_trend(spark, scale):
    folder = scale_dir(scale)
    hits = defaultdict(dict)
    for r in read_table(spark, folder, "rule_hits").collect():
        known = hits[r.snapshot_id, r.rule_uid].get(r.target_uid)
        hits[r.snapshot_id, r.rule_uid][r.target_uid] = r.hits if known is None else max(known, r.hits or 0)
    before = {new: (old, t1 - t0) for (t0, old), (t1, new) in predecessors(spark, folder, "fw_snapshots")}
    layers = defaultdict(list)
    for r in policy_jobs.flatten_sections(spark, folder).where("node_type = 'access-rule'").collect():
        if r.snapshot_id not in before:
            continue
        old, past = before[r.snapshot_id]
        earlier, now = hits[old, r.uid], hits[r.snapshot_id, r.uid]
        known = [(now[t], earlier[t]) for t in now if now[t] is not None and earlier.get(t) is not None]
        if known:
            gained, days = sum(n - o if n >= o else n for n, o in known), past.total_seconds() / 86400
            layers[r.snapshot_id, r.layer].append((r.ord, old, r.uid, r.name, gained, gained / days if days else None))
    want = [(*layer, *r[:5], r[5] and round(r[5], 6), 1 + sum(other[4] > r[4] for other in found))
            for layer, found in layers.items() for r in found]
    got = [(*r[:7], r[7] and round(r[7], 6), r[8]) for r in map(tuple, fleet_jobs.rule_hit_trend(spark, folder).collect())]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


def parsed(kind, *args):
    try:
        return kind(*args)
    except ValueError:
        return None


def plan_by_loop(objects):
    """``objects`` are (snapshot, kind, uid, name, fields)."""
    want = []
    for v, net, address in ((4, ipaddress.IPv4Network, ipaddress.IPv4Address), (6, ipaddress.IPv6Network, ipaddress.IPv6Address)):
        nets, hosts = defaultdict(list), defaultdict(list)
        for snapshot, kind, uid, name, o in objects:
            if kind == "network" and o.get(f"subnet{v}") and o.get(f"mask-length{v}") is not None:
                found = parsed(net, f"{o[f'subnet{v}']}/{o[f'mask-length{v}']}", False)
                if found:
                    nets[snapshot].append((found, uid, name, o[f"subnet{v}"]))
            elif kind == "host" and o.get(f"ipv{v}-address"):
                hosts[snapshot].append(parsed(address, o[f"ipv{v}-address"]))
        for snapshot, found in nets.items():
            ranges = {n[0] for n in found}
            holders = [[r for r in ranges if h in r] for h in hosts[snapshot] if h]
            for n, uid, name, subnet in found:
                up = [r for r in ranges if r != n and n.subnet_of(r)]
                parent = max(up, key=lambda r: r.prefixlen, default=None)
                inside = [h for h in holders if n in h]
                want.append((snapshot, uid, v, name, subnet, n.prefixlen, min((x[1] for x in found if x[0] == parent), default=None),
                             len(up), sum(x[0] == n for x in found) - 1, len(inside),
                             sum(max(r.prefixlen for r in h) == n.prefixlen for h in inside)))
    return sorted(want, key=repr)


@SCALES
def test_address_plan(spark, scale):
    folder = scale_dir(scale)
    want = plan_by_loop([(r.snapshot_id, r.kind, r.uid, r.name, json.loads(r.doc))
                         for r in stored_objects(spark, folder) if r.offset is not None])
    assert want and rows(fleet_jobs.address_plan(spark, folder)) == want


@SCALES
def test_type_table_widths(spark, scale):
    folder = scale_dir(scale)
    want = {}
    catalog = catalog_jobs.object_catalog(spark, folder).collect()
    for r in catalog:
        for name, value in r.asDict().items():
            if name not in ("snapshot_id", "policy") and value is not None:
                cell = "\n".join(value) if isinstance(value, list) else str(value)
                key = (r.snapshot_id, r.policy, r.type, name)
                want[key] = max(want.get(key, len(name)), *map(len, cell.split("\n")))
    got = {tuple(r)[:4]: r.width for r in catalog_jobs.type_table_widths(spark, folder).collect()}
    assert want and got == want
