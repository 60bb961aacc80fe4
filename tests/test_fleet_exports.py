"""Address changes, port conflicts, install targets and the full and filtered exports.

All responses are made up for the tests.
"""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from policyframe.plans import exports, fleet_jobs, object_jobs, package_jobs
from tests.test_policy_golden import golden


def listing(command, objects, snapshot="s1"):
    return {"command": command, "snapshot_id": snapshot, "req_offset": 0,
            "body": {"from": 1, "to": len(objects), "total": len(objects), "objects": objects}}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_host_address_drift(spark, tables):
    host = lambda uid, address=None: {"uid": uid, "name": uid, "type": "host"} | (
        {"ipv4-address": address} if address else {})
    day = lambda n: dt.datetime(2025, 1, n)
    folder = tables(
        objects=[listing("show-hosts", [host("a", "1.1.1.1"), host("b", "2.2.2.2"), host("c"), host("d")]),
                 listing("show-hosts", [host("a", "1.1.1.2"), host("b", "2.2.2.2"), host("c", "3.3.3.3"), host("d"),
                                        host("e", "5.5.5.5")], "s2")],
        snapshots=[("s1", "FW1", "D", day(1), None, "c", None), ("s2", "fw1", "D", day(2), None, "c", None)])
    for kind, part in (("snapshots", "fw_snapshots"), ("responses", "object_responses")):
        spark.read.parquet(f"{folder}/{part}.parquet").limit(0).write.parquet(f"{folder}/audit_{kind}.parquet")
    assert rows(fleet_jobs.host_address_drift(spark, folder)) == [
        ("s2", "s1", "a", "a", "1.1.1.1", "1.1.1.2"), ("s2", "s1", "c", "c", None, "3.3.3.3")]


def test_service_port_conflicts(spark, tables):
    service = lambda uid, name, port: {"uid": uid, "name": name, "port": port, "type": "service-tcp"}
    folder = tables(objects=[
        listing("show-services-tcp", [service("1", "web", "80"), service("2", "http", "80"), service("3", "web", "80"),
                                      service("4", "x", "81"), service("5", "x", "81"), service("6", "r", "80-81")]),
        listing("show-services-udp", [service("7", "other", "80")])])
    assert rows(object_jobs.service_port_conflicts(spark, folder)) == [
        ("s1", "tcp", "80", 3, ["1", "2", "3"], ["web", "http", "web"])]


def test_package_install_matrix(spark, tables):
    package = lambda uid, **more: {"uid": uid, "name": f"P{uid}", "type": "package"} | more
    target = {"uid": "g1", "name": "old name"}
    body = {"from": 1, "to": 5, "total": 5, "packages": [
        package("1", **{"installation-targets": "all"}), package("2", **{"installation-targets": [target, target]}),
        package("3", **{"installation-targets": {"uid": "gone", "name": "gone"}}), package("4"),
        package("5", **{"installation-targets": None})]}
    folder = tables(packages=[{"command": "show-packages", "req_offset": 0, "body": body}], objects=[
        listing("show-simple-gateways", [{"uid": "g1", "name": "gw", "type": "simple-gateway"}]),
        listing("show-simple-clusters", [{"uid": "c1", "name": "cl", "type": "simple-cluster"}])])
    assert rows(package_jobs.package_install_matrix(spark, folder)) == [
        ("s1", "1", "c1", "P1", "cl", True, True), ("s1", "1", "g1", "P1", "gw", True, True),
        ("s1", "2", "g1", "P2", "gw", True, False), ("s1", "3", "gone", "P3", "gone", False, False)]


def test_full_policy_export(spark, tables, tmp_path):
    folder = golden(tables)
    got = exports.full_policy_export(spark, folder, out_dir=str(tmp_path / "out")).orderBy("position").collect()
    assert len(got) == 9 and all(value is not None for row in got for value in row)
    files = glob.glob(f"{tmp_path}/out/policies/snapshot_id=s1/policy=Edge/part-*")
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read()
    assert lines.startswith("nr.;enabled;rule name;source;destination;service;content;time;vpn;action;track/logging;"
                            "policy target;comments;custom-1;custom-2;custom-3;tags;creator;creation-time;"
                            "lastmodifier;lastmodified;ruleid\n" + f"{got[0].nr};")
    header = next(row for row in got if row.nr == "section")
    assert {value for name, value in header.asDict().items()
            if name not in ("snapshot_id", "policy", "position", "nr", "rule_name")} == {""}


def test_filtered_object_export(spark, tables, tmp_path):
    host = {"uid": "a", "name": "Feed", "type": "host", "comments": None, "tags": [{"name": "t"}, {"name": "u"}]}
    folder = tables(objects=[listing("show-hosts", [host, {"uid": "b", "name": "b", "type": "host"}])])
    run = lambda **options: rows(exports.filtered_object_export(spark, folder, out_dir=str(tmp_path / "out"), **options))
    assert run() == [("s1", "Feed", "a", None), ("s1", "b", "b", "N/A")]
    assert run(kind="host", text="FEED", fields="name, tags") == [("s1", "Feed", "t\nu")]
    file, = glob.glob(f"{tmp_path}/out/snapshot_id=s1/part-*")
    assert open(file, encoding="utf-8").read() == 'name;tags\nFeed;"t\nu"\n'
    with pytest.raises(ValueError, match="unknown field"):
        run(fields="nonsense")


def test_policies_with_missing_pages_are_named(spark, tables):
    folder = golden(tables)
    assert exports.incomplete_policies(spark, folder).count() == 0
    path = f"{folder}/rulebase_responses.parquet"
    os.rename(path, f"{folder}/before.parquet")
    longer = F.regexp_replace("body", r'"total": ?\d+', '"total": 1000')
    spark.read.parquet(f"{folder}/before.parquet").withColumn("body", longer).write.parquet(path)
    assert {r.status for r in exports.incomplete_policies(spark, folder).collect()} == {"incomplete"}
