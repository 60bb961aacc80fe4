"""What jobs write beside the rows they return. All responses are made up for the tests."""

import json
import os

from policyframe.plans import catalog_jobs, exports, object_jobs, policy_jobs
from policyframe.plans.inputs import Inputs
from policyframe.sources import objects as obj
from policyframe.sources import rulebase as rb
from policyframe.sources.responses import read_table
from tests.test_objects import HOSTS, NETWORKS, listing
from tests.test_policy_golden import EDGE_1, EXPECTED, PACKAGE, WEB, golden


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_objects_table_serves_reports(spark, tables, tmp_path):
    folder = tables(objects=[
        listing("show-hosts", HOSTS), listing("show-hosts", HOSTS[:1]), listing("show-networks", NETWORKS),
        {"command": "show-groups", "status": 500, "body": {"code": "x"}}, {"command": "show-groups", "body": "{"}])
    out = str(tmp_path / "out")
    written = object_jobs.ingest_object_pages(spark, folder, out_dir=out)
    assert rows(spark.read.parquet(f"{out}/objects").select(written.columns)) == rows(written)
    assert spark.read.parquet(f"{out}/set_aside").count() == 2
    hosts = object_jobs.object_report(spark, folder, "host", objects_dir=f"{out}/objects", out_dir=f"{out}/hosts")
    assert rows(hosts) == rows(object_jobs.object_report(spark, folder, "host"))
    assert rows(spark.read.parquet(f"{out}/hosts").select(hosts.columns)) == rows(hosts)
    stored = obj.stored_objects(spark, f"{out}/objects").where("kind = 'host'")
    assert all("kind=host" in path for path in stored.inputFiles()) or "PartitionFilters: [isnotnull(kind" in \
        stored._jdf.queryExecution().toString()


def test_one_listing_is_read_for_one_kind(spark, tables):
    folder = tables(objects=[listing("show-hosts", HOSTS), listing("show-networks", NETWORKS)])
    read = obj.of_kinds(read_table(spark, folder, "object_responses"), ("host",))
    assert {r.command for r in read.collect()} == {"show-hosts"}
    assert "PushedFilters: [In(command, [show-host,show-hosts])" in read._jdf.queryExecution().toString()


def test_bodies_of_requests_stored_once_are_not_shuffled(spark, tables):
    folder = golden(tables)
    plan = rb.rulebase_pages(read_table(spark, folder, "rulebase_responses"))
    once = plan._jdf.queryExecution().optimizedPlan().children().apply(0)
    assert "LeftAnti" in once.toString() and "Aggregate" not in once.toString()
    assert plan.count() == 3


def test_newest_copy_of_a_page_counts(spark, tables):
    page = {"command": "show-access-rulebase", "req_name": "Web"}
    old = {**WEB, "rulebase": []}
    folder = tables(rulebase=[{**page, "body": old, "response_id": 1}, {**page, "body": WEB, "response_id": 5},
                              {**page, "body": WEB, "response_id": 5}, {**page, "body": "{", "response_id": 9}])
    found = rb.entries(rb.rulebase_pages(read_table(spark, folder, "rulebase_responses")))
    assert [r.e.uid for r in found.collect()] == ["x3"]


def test_policy_report_writes_tables_and_missing_pages(spark, tables, tmp_path):
    page = {"command": "show-access-rulebase", "req_name": "Edge", "body": EDGE_1}  # rules 1 and 2 of 3
    folder = tables(rulebase=[page, {**page, "req_name": "Web", "body": WEB}],
                    packages=[{"command": "show-package", "req_name": "Std", "body": PACKAGE}])
    policy_jobs.policy_report(spark, folder, out_dir=str(tmp_path / "part"))
    missing = spark.read.parquet(str(tmp_path / "part" / "missing_pages")).collect()
    assert [(r.policy, r.layer, r.status, r.total) for r in missing] == [("Edge", "Edge", "incomplete", 3)]


def test_policy_tables_are_in_document_order(spark, tables, tmp_path):
    policy_jobs.policy_report(spark, golden(tables), out_dir=str(tmp_path))
    files = sorted((tmp_path / "policies" / "snapshot_id=s1" / "policy=Edge").glob("*.parquet"))
    assert [r.position for file in files for r in spark.read.parquet(str(file)).collect()] == \
        list(range(1, len(EXPECTED) + 1))
    assert spark.read.parquet(str(tmp_path / "missing_pages")).count() == 0


def test_rulebase_tables(spark, tables, tmp_path):
    found = policy_jobs.ingest_rulebase_pages(spark, golden(tables), out_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "part=entry")).count() == 5
    assert found.where("part = 'dictionary'").count() == 11


def test_type_datasets_hold_only_populated_columns(spark, tables, tmp_path):
    written = catalog_jobs.object_catalog(spark, golden(tables), out_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "all_objects")).count() == written.count() == 8
    folder = tmp_path / "types" / "object_type=host"
    lines = [json.loads(line) for file in folder.glob("*.json") for line in file.read_text().splitlines()]
    assert {(x["snapshot_id"], x["policy"], x["name"]) for x in lines} == {("s1", "Edge", "alpha"), ("s1", "Edge", "beta")}
    assert set().union(*lines) == {"snapshot_id", "policy", "uid", "seq", "name", "type", "members", "tags", "groups"}


def test_type_datasets_do_not_grow_in_number_with_policies(spark, tables, tmp_path):
    folder = golden(tables)
    for table in ("rulebase_responses", "package_responses"):
        (spark.read.parquet(f"{folder}/{table}.parquet").crossJoin(spark.range(1, 6)).selectExpr(
            "* except (id, snapshot_id, response_id)", "concat('t', id) as snapshot_id", "1000 * id + response_id as response_id")
         .write.mode("append").parquet(f"{folder}/{table}.parquet"))
    written = catalog_jobs.object_catalog(spark, folder, out_dir=str(tmp_path / "out"))
    types = {r.type for r in written.collect()}
    assert written.count() == 6 * 8
    assert len([*(tmp_path / "out" / "types").glob("**/object_type=*")]) == len(types)
    assert spark.read.json(str(tmp_path / "out" / "types")).count() == 6 * 8


def test_expanding_policies_does_not_shuffle_their_nodes(spark, tables):
    rows, occurrences = Inputs(spark, golden(tables)).expanded
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows.count() == len(EXPECTED) and occurrences.count() == 3


def test_unchanged_policies_are_not_parsed_again(spark, tables, tmp_path, monkeypatch):
    folder, out = golden(tables), str(tmp_path / "out")
    first = exports.incremental_policy_export(spark, folder, out_dir=out).collect()
    assert [(r.policy, r.records, r.written) for r in first] == [("Edge", 9, True)]
    with monkeypatch.context() as patch:
        patch.setattr(exports, "Inputs", None)  # whatever reads a body goes through it
        again = exports.incremental_policy_export(spark, folder, out_dir=out).collect()
    assert [(r.policy, r.records, r.written) for r in again] == [("Edge", 9, False)]
    new = spark.read.parquet(f"{folder}/rulebase_responses.parquet").limit(1).selectExpr(
        "* except (snapshot_id, response_id)", "'s2' as snapshot_id", "999L as response_id")
    new.write.mode("append").parquet(f"{folder}/rulebase_responses.parquet")
    later = exports.incremental_policy_export(spark, folder, out_dir=out).collect()
    assert [(r.policy, r.records, r.written) for r in later] == [("Edge", 9, False)]
    assert os.path.isdir(f"{out}/sources/run=2")
