"""Object reports on small hand-built listings (all values made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from policyframe.operators import objects as ops
from policyframe.operators import views
from policyframe.plans import catalog_jobs, object_jobs, package_jobs
from policyframe.sources.objects import ingest_object_pages


def listing(command, objs, offset=None, total=None, **kw):
    total = len(objs) if total is None else total
    start = offset or 0
    body = {"from": start + 1 if objs else 0, "to": start + len(objs), "total": total,
            "objects": objs}
    return {"command": command, "req_offset": offset, "body": body, **kw}


def meta(creator="ops1", modifier="ops2"):
    return {"creator": creator, "last-modifier": modifier, "validation-state": "ok",
            "creation-time": {"posix": 1, "iso-8601": "2023-05-02T14:07+0530"},
            "last-modify-time": {"posix": 2, "iso-8601": "2024-01-01T00:00+0000"}}


HOSTS = [
    {"uid": "h1", "name": "AUTO_FEED_1", "type": "host", "ipv4-address": "10.0.0.1",
     "comments": "first", "tags": [], "meta-info": meta()},
    {"uid": "h2", "name": "autoXfeed", "type": "host", "ipv4-address": "10.0.0.1",
     "comments": None},
    {"uid": "h3", "name": "plain", "type": "host", "ipv4-address": "10.0.0.3",
     "tags": [{"uid": "t1", "name": "auto_feed", "type": "tag"}]},
    {"uid": "h4", "name": " Plain ", "type": "host"},
]
NETWORKS = [
    {"uid": "n1", "name": "v4", "type": "network", "subnet4": "10.1.0.0", "mask-length4": 24},
    {"uid": "n2", "name": "v6", "type": "network", "subnet6": "fd00::", "mask-length6": 64},
    {"uid": "n3", "name": "both", "type": "network", "subnet4": "10.2.0.0", "mask-length4": 16,
     "subnet6": "fd01::", "mask-length6": 48},
    {"uid": "n4", "name": "neither", "type": "network"},
]
GROUPS = [
    {"uid": "g1", "name": "by-uid", "type": "group", "members": ["h1", "gone", "h3"]},
    {"uid": "g2", "name": "by-object", "type": "group",
     "members": [{"uid": "h2", "name": "autoXfeed", "type": "host"},
                 {"uid": "g1", "name": "by-uid", "type": "group"}]},
    {"uid": "g3", "name": "empty", "type": "group", "members": []},
    {"uid": "g4", "name": "dangling", "type": "group", "members": ["nope"]},
]
UPDATABLE = [
    {"uid": "u1", "name": "a", "type": "updatable-object", "uri": "/top",
     "additional-properties": {"uri": "/inner"}},
    {"uid": "u2", "name": "b", "type": "updatable-object",
     "additional-properties": {"uri": "/inner"}},
    {"uid": "u3", "name": "c", "type": "updatable-object"},
]


@pytest.fixture()
def folder(tables):
    return tables(objects=[
        listing("show-hosts", HOSTS[:2], total=4, fetched_at=None),
        listing("show-hosts", HOSTS[2:], offset=2, total=4),
        # A copy of the first page stored twice (same id) must count once.
        listing("show-hosts", HOSTS[:2], total=4, response_id=9001),
        listing("show-hosts", HOSTS[:2], total=4, response_id=9001),
        listing("show-networks", NETWORKS),
        listing("show-groups", GROUPS),
        listing("show-updatable-objects-repository-content", UPDATABLE),
        listing("show-services-citrix-tcp", [
            {"uid": "s1", "name": "ctx", "type": "service-citrix-tcp", "port": "1494"}]),
        listing("show-services-tcp", [{"uid": "s2", "name": "web", "type": "service-tcp",
                                       "port": "80", "match-for-any": True,
                                       "session-timeout": 3600}]),
        {"command": "show-host", "req_name": "lookup", "body": {"uid": "h9", "name": "solo",
                                                                "type": "host"}},
        {"command": "show-host", "req_name": "AUTO_FEED_1", "body": HOSTS[0]},
        {"command": "show-host", "req_name": "missing", "status": 404,
         "body": {"code": "generic_err_object_not_found", "message": "not found"}},
        {"command": "show-services-other", "body": None},
    ])


def test_ingest_one_row_per_uid(spark, folder):
    from policyframe.sources.responses import read_table
    objs = ingest_object_pages(read_table(spark, folder, "object_responses"))
    rows = {r["uid"]: r for r in objs.collect()}
    assert len(rows) == len({r["uid"] for r in objs.collect()})
    assert rows["h1"]["offset"] == 0 and rows["h3"]["offset"] == 2 and rows["h3"]["pos"] == 0
    assert rows["h9"]["offset"] is None  # a lookup no listing has
    assert rows["s1"]["protocol"] == "citrix-tcp" and rows["s1"]["kind"] == "service"


def test_search_is_literal_and_case_blind(spark, folder):
    rows = {r["uid"]: r["matched_in"]
            for r in object_jobs.search_objects(spark, folder, "auto_feed").collect()}
    assert rows == {"h1": "name", "h3": "tags"}
    upper = {r["uid"] for r in object_jobs.search_objects(spark, folder, "AUTO_FEED").collect()}
    assert upper == set(rows)


def test_services_by_protocol(spark, folder):
    rows = object_jobs.services_by_protocol(spark, folder, ["citrix-tcp"]).collect()
    assert [r["uid"] for r in rows] == ["s1"]
    with pytest.raises(ValueError):
        object_jobs.services_by_protocol(spark, folder, [])
    with pytest.raises(ValueError):
        object_jobs.services_by_protocol(spark, folder, ["http"])


def test_select_fields_absent_null_present(spark, folder):
    rows = {r["uid"]: r["comments"]
            for r in object_jobs.select_fields(spark, folder, "name, comments").collect()}
    assert rows["h1"] == "first" and rows["h2"] is None and rows["h4"] == "N/A"
    with pytest.raises(ValueError, match="allowed"):
        object_jobs.select_fields(spark, folder, "name, nope")


def test_network_address(spark, folder):
    rows = {r["uid"]: (r["subnet"], r["mask_length"], r["family"])
            for r in object_jobs.network_address(spark, folder).collect()}
    assert rows == {"n1": ("10.1.0.0", 24, 4), "n2": ("fd00::", 64, 6),
                    "n3": ("10.2.0.0", 16, 4), "n4": (None, None, None)}


def test_updatable_content(spark, folder):
    rows = {r["uid"]: (r["uri"], r["info_url"])
            for r in object_jobs.updatable_content(spark, folder).collect()}
    assert rows == {"u1": ("/top", "N/A"), "u2": ("/inner", "N/A"), "u3": ("N/A", "N/A")}


def test_members_and_empty_groups(spark, folder):
    rows = {r["uid"]: (r["members"], r["n_dangling"])
            for r in object_jobs.resolve_members(spark, folder).collect()}
    assert rows["g1"] == (["AUTO_FEED_1", "plain"], 1)
    assert rows["g2"] == (["autoXfeed", "by-uid"], 0)
    assert rows["g3"] == ([], 0)
    empty = {r["uid"]: r["reason"] for r in object_jobs.empty_groups(spark, folder).collect()}
    assert empty == {"g3": "no members", "g4": "dangling only"}


def test_group_membership_derived(spark, folder):
    rows = {r["uid"]: (r["groups"], r["derived"])
            for r in object_jobs.group_membership(spark, folder).collect()}
    assert rows["h1"] == (["by-uid"], True)
    assert rows["g1"] == (["by-object"], True)
    assert rows["n1"] == ([], True)


def test_transitive_members(spark, folder):
    rows = {(r["group_uid"], r["member_uid"]): r["depth"]
            for r in object_jobs.transitive_group_members(spark, folder).collect()}
    assert rows[("g2", "g1")] == 1 and rows[("g2", "h1")] == 2 and rows[("g2", "gone")] == 2
    assert ("g1", "g1") not in rows


def test_duplicates_and_collisions(spark, folder):
    dup = object_jobs.duplicate_addresses(spark, folder).collect()
    assert [(r["ipv4_address"], r["uids"]) for r in dup] == [("10.0.0.1", ["h1", "h2"])]
    col = object_jobs.name_collisions(spark, folder).collect()
    assert [(r["name_key"], r["uids"]) for r in col] == [("plain", ["h3", "h4"])]


def test_preview_bounds(spark, folder):
    rep = views.object_report(object_jobs.Inputs(spark, folder).objects, "host")
    small = views.preview(rep, 100).collect()
    assert len(small) == 4 and not small[0]["truncated"]
    cut = views.preview(rep, 2).orderBy("row_number").collect()
    assert [r["row_number"] for r in cut] == [1, 4] and cut[0]["truncated"]
    assert [r["uid"] for r in cut] == ["h1", "h4"]


def test_discover_fields_union_in_order(spark, folder):
    rows = (object_jobs.discover_fields(spark, folder)
            .filter(F.col("command") == "show-networks").orderBy("rank").collect())
    fields = [r["field"] for r in rows]
    assert fields[:5] == ["uid", "name", "type", "subnet4", "mask-length4"]
    assert "subnet6" in fields and fields[-4:] == list(ops.AUDIT_FIELDS)


def test_render_cells(spark, folder):
    rows = {r["uid"]: r for r in object_jobs.render_cells(spark, folder, "group").collect()}
    assert rows["g1"]["members"] == "AUTO_FEED_1\nplain"
    assert rows["g3"]["members"] == "" and rows["g3"]["mask_length"] == ""


def test_unused_objects(spark, tables):
    rule = {"type": "access-rule", "uid": "r", "rule-number": 1, "enabled": False,
            "source": ["h1"], "action": "a"}
    folder = tables(
        objects=[listing("show-hosts", HOSTS),
                 listing("show-groups", [{"uid": "g9", "name": "unused", "type": "group",
                                          "members": ["h2"]}])],
        rulebase=[{"command": "show-access-rulebase", "req_name": "L",
                   "body": {"uid": "l", "from": 1, "to": 1, "total": 1, "rulebase": [rule],
                            "objects-dictionary": []}}])
    rows = {r["uid"] for r in object_jobs.unused_objects(spark, folder).collect()}
    # h1 is used by a disabled rule, h2 by an unused group; g9 itself is unused.
    assert rows == {"h3", "h4", "g9"}


def test_packages_lookup_wins_and_layers(spark, tables):
    listed = {"from": 1, "to": 1, "total": 1, "packages": [
        {"uid": "p1", "name": "old", "installation-targets": "all",
         "access-layers": [{"uid": "a", "name": "A"}]}]}
    single = {"uid": "p1", "name": "new", "domain": {"name": "D"},
              "installation-targets": [{"uid": "g", "name": "gw1"}],
              "access-layers": [{"uid": "a", "name": "A", "domain": {"uid": "d", "name": "D"}}]}
    folder = tables(packages=[{"command": "show-packages", "body": listed},
                              {"command": "show-package", "req_name": "new", "body": single}])
    pk = package_jobs.ingest_packages(spark, folder).collect()
    assert [(r["name"], r["from_lookup"], r["n_threat_layers"]) for r in pk] == [
        ("new", True, 0)]
    layers = package_jobs.package_layers(spark, folder).collect()
    assert [(r["role"], r["position"], r["layer_name"]) for r in layers] == [("access", 1, "A")]
    tg = package_jobs.package_targets(spark, folder).first()
    assert tg["targets"] == ["gw1"] and tg["domain_name"] == "D"


def test_union_shapes(spark):
    from policyframe.functions.columns import union_names
    docs = ['{"f":"any"}', '{"f":{"name":"a"}}', '{"f":[{"name":"a"},{"name":"b"}]}',
            '{"f":[]}', '{}', '{"f":["x",{"name":"y"}]}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    got = [r[0] for r in df.select(union_names(F.parse_json("doc"), "$.f")).collect()]
    assert got == [["any"], ["a"], ["a", "b"], [], None, ["x", "y"]]


def test_catalog_populated_columns_counts_empty_text(spark, tables):
    items = [{"uid": "a", "name": "", "type": "t"}, {"uid": "b", "name": "x", "type": "t"}]
    page = {"uid": "l", "from": 1, "to": 0, "total": 0, "rulebase": [],
            "objects-dictionary": items}
    folder = tables(
        rulebase=[{"command": "show-access-rulebase", "req_name": "L", "body": page}],
        packages=[{"command": "show-package", "body": {
            "uid": "p", "name": "P", "access-layers": [{"uid": "l", "name": "L"}]}}])
    cols = {r["column_name"]: r["n_values"]
            for r in catalog_jobs.populated_columns(spark, folder).collect()}
    assert cols["name"] == 2 and "creator" not in cols and cols["members"] == 2
