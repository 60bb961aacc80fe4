"""Export requests on made-up listings, and on stored tables against a plain loop."""

import glob
import json
from collections import defaultdict

import pytest

from policyframe.plans.inputs import Inputs
from policyframe.plans.requests import Request, export_requests
from tests.conftest import scale_dir
from tests.test_objects import listing, meta

PACKAGES = {"from": 1, "to": 2, "total": 2, "packages": [
    {"uid": "p1", "name": "Std", "type": "package", "comments": None, "meta-info": meta()},
    {"uid": "p2", "name": "Lab", "type": "package"}]}


def reports(df):
    found = defaultdict(lambda: defaultdict(list))
    for r in df.orderBy("position").collect():
        found[r.report][r.uid].append((r.field, r.value))
    return {title: dict(objects) for title, objects in found.items()}


def test_reports_have_their_own_fields(spark, tables, tmp_path):
    folder = tables(
        packages=[{"command": "show-packages", "body": PACKAGES}],
        objects=[listing("show-services-tcp", [{"uid": "s1", "name": "web", "port": "80", "session-timeout": 3600}]),
                 listing("show-services-gtp", [{"uid": "s2", "name": "gtp"}]),
                 listing("show-hosts", [{"uid": "h1", "name": "a"}, {"uid": "h2", "name": "b", "tags": [{"name": "t"}, {"name": "u"}]}]),
                 {"command": "show-group", "body": {"uid": "g1", "name": "g", "type": "group", "members": ["h1", {"uid": "h2", "name": "b"}]}},
                 listing("show-updatable-objects-repository-content", [
                     {"uid": "u1", "name": "feed", "additional-properties": {"uri": "x/y", "region": "eu"}}])])
    requests = [Request("packages", "package", "name, comments, creator, color"),
                Request("web/tcp", "service", "port,session-timeout", protocols=("tcp",)),
                Request("one host", "host", "tags, name", name="b"), Request("nobody", "host", "name", name="B"),
                Request("groups", "group", "members"), Request("feeds", "updatable", "region, uri, info-text")]
    out = str(tmp_path / "out")
    want = {
        "packages": {"p1": [("name", "Std"), ("comments", None), ("creator", "ops1"), ("color", "N/A")],
                     "p2": [("name", "Lab"), ("comments", "N/A"), ("creator", None), ("color", "N/A")]},
        "web/tcp": {"s1": [("port", "80"), ("session-timeout", "3600")]},
        "one host": {"h2": [("tags", "t\nu"), ("name", "b")]}, "groups": {"g1": [("members", "a\nb")]},
        "feeds": {"u1": [("region", "eu"), ("uri", "x/y"), ("info-text", "N/A")]}}
    assert reports(export_requests(spark, folder, requests, out)) == want
    file, = glob.glob(f"{out}/one%20host/snapshot_id=s1/part-*")
    assert open(file, encoding="utf-8").read() == 'tags;name\n"t\nu";b\n'
    assert reports(export_requests(spark, folder, requests, f"{out}2", fmt="parquet")) == want
    assert spark.read.parquet(f"{out}2/web%2Ftcp").columns == ["port", "session-timeout", "snapshot_id"]


@pytest.mark.parametrize("request_, message", [
    (Request("x", "printer", "name"), "unknown object kind"), (Request("x", "host", "nonsense"), "unknown field"),
    (Request("x", "service", "name"), "at least one"), (Request("x", "service", "name", protocols=("ipx",)), "unknown service")])
def test_bad_requests_are_errors(spark, tables, request_, message):
    with pytest.raises(ValueError, match=message):
        export_requests(spark, tables(objects=[listing("show-hosts", [{"uid": "a", "name": "a"}])]), [request_])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_common_requests(spark, scale):
    folder = scale_dir(scale)
    inp, want = Inputs(spark, folder), []

    def add(title, row, *fields):
        doc = json.loads(row.doc)
        about = doc.get("meta-info") or {}
        for i, field in enumerate(fields, 1):
            value = doc.get(field, "N/A")
            if field == "tags":
                value = "\n".join(t["name"] for t in doc.get("tags") or [])
            elif field == "creator":
                value = about.get("creator")
            elif field == "last-modify-time":
                value = about.get(field, {}).get("iso-8601")
            want.append((row.snapshot_id, title, row.uid, i, field, None if value is None else str(value)))

    for row in inp.packages.collect():
        add("packages", row, "name", "type", "comments", "creator")
    for row in inp.objects.collect():
        if row.protocol in ("tcp", "udp"):
            add("services", row, "name", "port", "session-timeout", "last-modify-time")
        elif row.kind == "host" and row.name == "srv-ams-0000":
            add("host", row, "name", "ipv4-address", "tags", "icon")
    got = [tuple(r) for r in export_requests(spark, folder).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)
