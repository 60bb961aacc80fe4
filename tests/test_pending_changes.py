"""What changed since each gateway's last installation, against a plain loop over the stored tables."""

import json
from collections import defaultdict
from datetime import datetime

import pytest

from policyframe.plans import package_jobs
from policyframe.plans.inputs import Inputs
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pending_changes(spark, scale):
    folder = scale_dir(scale)
    inp = Inputs(spark, folder)
    items = defaultdict(list)
    for r in inp.rule_rows.select("snapshot_id", "policy", "rule").collect():
        items[r.snapshot_id, r.policy].append(("rule", r.rule.asDict(True)))
    for r in inp.catalog_items.collect():
        items[r.snapshot_id, r.policy].append(("object", json.loads(r.doc)))
    policy_of = {(r.snapshot_id, r.layer_uid): r.policy for r in inp.policies.collect()}
    layers = {(r.snapshot_id, r.uid): [x["uid"] for x in json.loads(r.doc).get("access-layers") or ()]
              for r in inp.packages.collect()}
    want = {}
    for t in package_jobs.gateway_install_status(spark, folder).collect():
        if t.status in ("unreported", "not installed", "unknown package"):
            continue
        for layer in layers[t.snapshot_id, t.package_uid]:
            for kind, item in items[t.snapshot_id, policy_of.get((t.snapshot_id, layer))]:
                meta = item.get("meta-info") or {}
                text = (meta.get("last-modify-time") or {}).get("iso-8601")
                at = text and datetime.strptime(text, "%Y-%m-%dT%H:%M%z").timestamp()
                if at is None or t.installed_at and at <= t.installed_at.timestamp():
                    continue
                key = t.snapshot_id, t.target_uid, kind, item["uid"]
                row = -at, item.get("name") is None, item.get("name") or "", meta.get("last-modifier")
                want[key] = min(want.get(key, row), row, key=lambda r: r[:3])
    got = {tuple(r)[:4]: (-r.modified_at.timestamp(), r.name is None, r.name or "", r.last_modifier)
           for r in package_jobs.pending_changes(spark, folder).collect()}
    assert want and got == want
