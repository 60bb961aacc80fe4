"""Writers: CSV round trips, bundles, and the incremental jobs across reruns."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from policyframe.operators.tree import TREE_KEY
from policyframe.plans import exports, object_jobs, policy_jobs
from tests.conftest import scale_dir
from tests.test_policy_golden import golden


def cells_as_text(cells):
    return [tuple("" if v is None else str(v) for v in c) for c in cells]


def test_export_policy_csv_counts(spark, tables, tmp_path):
    folder = golden(tables)
    out = exports.export_policy_csv(spark, folder, str(tmp_path / "out")).collect()
    assert [(r["policy"], r["records"]) for r in out] == [("Edge", 9)]


def test_policy_csv_builds_each_row_once(spark, tmp_path):
    columns, built = [*TREE_KEY, *exports.POLICY_COLUMNS], spark.sparkContext.accumulator(0)
    schema = ", ".join(f"{c} string" for c in columns)

    def counted(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    cells = [("s1", "Edge", str(i), *["x"] * (len(columns) - 3)) for i in range(1, 13)]
    text = spark.createDataFrame(cells, schema).mapInArrow(counted, schema)
    assert [tuple(r) for r in exports.write_policy_csv(text, str(tmp_path)).collect()] == [("s1", "Edge", 12)]
    assert built.value == 12


def test_round_trip_finds_changed_and_repeated_rows(spark):
    one, two = (spark.createDataFrame(x, "a string, b string") for x in ([("x", None)], [("x", "")] * 2))
    exports._round_trip(one, two.limit(1))
    for other in (two, spark.createDataFrame([("", "x")], one.schema), one.limit(0)):
        with pytest.raises(RuntimeError):
            exports._round_trip(one, other)


def test_column_widths(spark, tables):
    folder = golden(tables)
    rows = {r["column_name"]: r["width"] for r in exports.column_widths(spark, folder).collect()}
    # "NOT! - beta" is the longest single line of source; the header is shorter.
    assert rows["source"] == len("NOT! - beta") + 5
    assert rows["section_size"] == len("section_size") + 5


def test_bundle_type_datasets_hold_only_populated_columns(spark, tables, tmp_path):
    folder = golden(tables)
    out = {r["dataset"]: (r["records"], r["n_columns"])
           for r in exports.export_bundle(spark, folder, str(tmp_path / "b"), fmt="parquet").collect()}
    assert out["policy"][0] == 9 and out["all_objects"][0] == 8
    assert out["host"][0] == 2
    host = spark.read.parquet(str(tmp_path / "b/snapshot_id=s1/policy=Edge/dataset=host"))
    assert "creator" not in host.columns and "name" in host.columns


def test_incremental_export_rewrites_only_changes(spark, tables, tmp_path):
    folder = golden(tables)
    out = str(tmp_path / "inc")
    first = exports.incremental_policy_export(spark, folder, out).collect()
    assert [(r["records"], r["written"]) for r in first] == [(9, True)]
    second = exports.incremental_policy_export(spark, folder, out).collect()
    assert [(r["records"], r["written"]) for r in second] == [(9, False)]


def test_snapshot_upsert_is_idempotent(spark, tmp_path):
    folder = scale_dir("sf0.001")
    out = str(tmp_path / "up")
    expected = {r["snapshot_id"]: r["n"] for r in object_jobs.ingest_object_pages(spark, folder)
                .groupBy("snapshot_id").agg(F.count("*").alias("n")).collect()}
    once = {r["snapshot_id"]: r["objects"]
            for r in exports.snapshot_upsert(spark, folder, out).collect()}
    twice = {r["snapshot_id"]: r["objects"]
             for r in exports.snapshot_upsert(spark, folder, out).collect()}
    assert once == expected and twice == expected


def test_stream_ingest_equals_batch(spark, tmp_path):
    from policyframe.streaming.ingest import response_stream_ingest
    folder = scale_dir("sf0.001")
    got = response_stream_ingest(spark, folder, str(tmp_path / "st"))
    want = object_jobs.ingest_object_pages(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_search_rules_on_real_tables_keeps_headers(spark):
    folder = scale_dir("sf0.001")
    kept = policy_jobs.search_rules(spark, folder, "audit")
    heads = kept.filter(F.col("nr") == "section").collect()
    assert all(r["section_size"] >= 1 for r in heads)


def response(i, uids, snapshot="0012", total=None):
    return {"response_id": i, "snapshot_id": snapshot, "command": "show-hosts", "req_offset": 0,
            "body": {"from": 1, "to": len(uids), "total": len(uids) if total is None else total,
                     "objects": [{"uid": u, "name": u, "type": "host"} for u in uids]}}


def test_objects_follow_emptied_and_delisted_snapshots(spark, tables, tmp_path):
    day = dt.datetime(2025, 1, 1)
    snaps = [("0012", "fw1", "D", day, None, "c", None), ("s2", "fw2", "D", day, None, "c", None)]
    out = str(tmp_path / "up")

    def run(objects, snapshots, name):
        folder = f"{tmp_path}/{name}"
        os.rename(tables(objects=objects, snapshots=snapshots), folder)
        return sorted(map(tuple, exports.snapshot_upsert(spark, folder, out).collect()))

    first = [response(1, ["a", "b"]), response(2, ["c"], "s2")]
    assert run(first, snaps, "one") == [("0012", 2), ("s2", 1)]
    # A newer answer to the same request finds the snapshot empty; then s2 is no longer listed.
    later = dict(response(3, []), fetched_at=day)
    assert run([*first, later], snaps, "two") == [("s2", 1)]
    assert run([*first, later], snaps[:1], "three") == []


def test_job_state_is_found_by_the_next_session(spark):
    from policyframe.session import checkpoint_dir, job_dir
    before = job_dir(spark, "upsert")
    root = checkpoint_dir(spark).rpartition("/")[0]
    spark.sparkContext.setCheckpointDir(root)  # as a new session with the same setting does
    assert job_dir(spark, "upsert") == before


def test_null_lists_and_repeated_keys(spark):
    from policyframe.functions.columns import folded, union_names
    docs = [(1, '{"t": null}'), (2, '{"t": "x"}'), (3, '{"t": [{"name": "y"}, "z"]}'), (4, '{"t": 1, "t": 2}'), (5, "{}")]
    df = spark.createDataFrame(docs, "i int, doc string")
    got = {r.i: r.v for r in df.select("i", union_names(F.try_parse_json("doc"), "$.t").alias("v")).collect()}
    assert got == {1: None, 2: ["x"], 3: ["y", "z"], 4: None, 5: None}
    words = spark.createDataFrame([("STRASSE", "straße"), ("ΟΔΟΣ", "οδος"), ("ΟΔΟΣ", "οδοσ")], "a string, b string")
    assert words.where(folded(F.col("a")) == folded(F.col("b"))).count() == 3


def test_coverage_fails_only_without_any_answer(spark, tables):
    from policyframe.sources.responses import page_coverage
    # One page was answered without cursors after a failure, the other never.
    folder = tables(objects=[
        {"command": "show-hosts", "req_offset": 0, "status": 500, "body": {"code": "x"}},
        {"command": "show-hosts", "req_offset": 0, "body": {}},
        {"command": "show-groups", "req_offset": 0, "status": 500, "body": {"code": "x"}}])
    got = {r["command"]: r["status"] for r in page_coverage(spark, folder).collect()}
    assert got == {"show-hosts": "incomplete", "show-groups": "failed"}
