"""Reference SQL (DuckDB dialect) of the fleet reports, over the stored tables
registered as views under their own names. Tests run each statement and the
Spark job on the same tables and compare the rows.

Each statement reuses the object or policy CTEs inside its own subqueries, so
their helper names never clash.
"""

from policyframe.plans.object_sql import OBJECTS_CTE, element_names_sql
from policyframe.plans.package_sql import PACKAGES_CTE, PAGE_COVERAGE_CTE
from policyframe.plans.policy_sql import POLICY_CTE

# Every snapshot with its lower-cased server name and time.
_SERVERS = "(SELECT snapshot_id, lower(server_name) AS server, taken_at FROM fw_snapshots)"

# Each snapshot with the one before it on the same server.
_PAIRS = f"""(SELECT snapshot_id, previous_snapshot_id FROM (
    SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY server
                                               ORDER BY taken_at, snapshot_id)
             AS previous_snapshot_id
    FROM {_SERVERS}) WHERE previous_snapshot_id IS NOT NULL)"""

# The object table as a subquery.
_OBJECTS = f"({OBJECTS_CTE} SELECT * FROM objects)"

# Rules of each stored layer keyed by (layer, rule uid), the first place kept.
_LAYER_RULES = f"""({POLICY_CTE}
  SELECT snapshot_id, layer, uid AS rule_uid, arg_min(r, key) AS r
  FROM nodes WHERE node_type = 'access-rule' AND uid IS NOT NULL
  GROUP BY snapshot_id, layer, uid)"""

OBJECT_HISTORY_SQL = f"""
WITH rows AS (
  SELECT s.server, o.uid, o.snapshot_id, s.taken_at, o.name, o.kind
  FROM {_OBJECTS} o JOIN {_SERVERS} s ON s.snapshot_id = o.snapshot_id
),
first_names AS (
  SELECT server, uid, name, min(taken_at) AS t FROM rows
  WHERE name IS NOT NULL GROUP BY ALL
),
names AS (
  SELECT server, uid, list(name ORDER BY t, name) AS names FROM first_names GROUP BY ALL
),
per_uid AS (
  SELECT server, uid, min(taken_at) AS first_seen, max(taken_at) AS last_seen,
         CAST(count(DISTINCT snapshot_id) AS INTEGER) AS n_snapshots,
         arg_max(kind, (taken_at, snapshot_id)) AS kind,
         arg_max_null(name, (taken_at, snapshot_id)) AS current_name
  FROM rows GROUP BY ALL
)
SELECT p.server, p.uid, p.kind, p.first_seen, p.last_seen, p.n_snapshots,
       coalesce(n.names, []) AS names, p.current_name
FROM per_uid p LEFT JOIN names n USING (server, uid)
"""

CROSS_SERVER_CONFLICTS_SQL = f"""
WITH latest AS (
  SELECT server, arg_max(snapshot_id, (taken_at, snapshot_id)) AS snapshot_id
  FROM {_SERVERS} GROUP BY server
),
hosts AS (
  SELECT o.name, o.doc ->> '$."ipv4-address"' AS address, l.server
  FROM {_OBJECTS} o JOIN latest l ON l.snapshot_id = o.snapshot_id
  WHERE o.kind = 'host' AND o.name IS NOT NULL
    AND o.doc ->> '$."ipv4-address"' IS NOT NULL
)
SELECT name, list_sort(list(DISTINCT address)) AS addresses,
       CAST(count(DISTINCT server) AS INTEGER) AS n_servers
FROM hosts GROUP BY name HAVING count(DISTINCT address) >= 2
"""

SNAPSHOT_SUMMARY_SQL = f"""
WITH resp AS (
  SELECT 'object_responses' AS "table", snapshot_id, status, req_name FROM object_responses
  UNION ALL
  SELECT 'rulebase_responses', snapshot_id, status, req_name FROM rulebase_responses
  UNION ALL
  SELECT 'package_responses', snapshot_id, status, req_name FROM package_responses
),
counts AS (
  SELECT snapshot_id, count(*) AS n_responses, count(*) FILTER (WHERE status <> 200) AS n_failed,
         count(DISTINCT req_name) FILTER (WHERE "table" = 'rulebase_responses'
                                          AND status = 200) AS n_layers
  FROM resp GROUP BY snapshot_id
),
cov AS (
  SELECT snapshot_id, count(*) AS n_incomplete
  FROM ({PAGE_COVERAGE_CTE} SELECT * FROM coverage)
  WHERE status IN ('failed', 'incomplete') GROUP BY snapshot_id
),
objs AS (SELECT snapshot_id, count(*) AS n_objects FROM {_OBJECTS} GROUP BY snapshot_id),
pkgs AS (
  SELECT snapshot_id, count(*) AS n_packages
  FROM ({PACKAGES_CTE} SELECT * FROM packages) GROUP BY snapshot_id
)
SELECT s.snapshot_id,
       CAST(coalesce(c.n_responses, 0) AS BIGINT) AS n_responses,
       CAST(coalesce(c.n_failed, 0) AS BIGINT) AS n_failed,
       CAST(coalesce(v.n_incomplete, 0) AS BIGINT) AS n_incomplete,
       CAST(coalesce(o.n_objects, 0) AS BIGINT) AS n_objects,
       CAST(coalesce(c.n_layers, 0) AS BIGINT) AS n_layers,
       CAST(coalesce(p.n_packages, 0) AS BIGINT) AS n_packages
FROM fw_snapshots s
LEFT JOIN counts c USING (snapshot_id)
LEFT JOIN cov v USING (snapshot_id)
LEFT JOIN objs o USING (snapshot_id)
LEFT JOIN pkgs p USING (snapshot_id)
"""

RULE_CHANGES_SQL = f"""
WITH items AS (
  SELECT snapshot_id, layer, rule_uid,
         coalesce(CAST(r ->> '$.enabled' AS BOOLEAN), false) AS is_on
  FROM {_LAYER_RULES}
),
pairs AS {_PAIRS},
new AS (SELECT p.previous_snapshot_id, i.* FROM items i JOIN pairs p USING (snapshot_id)),
old AS (
  SELECT p.snapshot_id, p.previous_snapshot_id, i.layer, i.rule_uid, i.is_on
  FROM items i JOIN pairs p ON p.previous_snapshot_id = i.snapshot_id
),
cmp AS (
  SELECT coalesce(n.snapshot_id, o.snapshot_id) AS snapshot_id,
         coalesce(n.previous_snapshot_id, o.previous_snapshot_id) AS previous_snapshot_id,
         coalesce(n.layer, o.layer) AS layer, coalesce(n.rule_uid, o.rule_uid) AS rule_uid,
         CASE WHEN o.rule_uid IS NULL THEN 'added'
              WHEN n.rule_uid IS NULL THEN 'removed'
              WHEN n.is_on AND NOT o.is_on THEN 'enabled'
              WHEN o.is_on AND NOT n.is_on THEN 'disabled' END AS change
  FROM new n FULL OUTER JOIN old o
    ON n.snapshot_id = o.snapshot_id AND n.layer = o.layer AND n.rule_uid = o.rule_uid
)
SELECT * FROM cmp WHERE change IS NOT NULL
"""

RULE_CONTENT_CHANGES_SQL = f"""
WITH items AS (
  SELECT snapshot_id, layer, rule_uid,
         CAST(r -> '$.source' AS VARCHAR[]) AS source,
         CAST(r -> '$.destination' AS VARCHAR[]) AS destination,
         CAST(r -> '$.service' AS VARCHAR[]) AS service,
         coalesce(CAST(r ->> '$."source-negate"' AS BOOLEAN), false) AS sn,
         coalesce(CAST(r ->> '$."destination-negate"' AS BOOLEAN), false) AS dn,
         coalesce(CAST(r ->> '$."service-negate"' AS BOOLEAN), false) AS vn,
         r ->> '$.action' AS action, r ->> '$."inline-layer"' AS inline
  FROM {_LAYER_RULES}
),
pairs AS {_PAIRS},
both_sides AS (
  SELECT p.snapshot_id, p.previous_snapshot_id, n.layer, n.rule_uid,
         n.source IS DISTINCT FROM o.source AS c1,
         n.destination IS DISTINCT FROM o.destination AS c2,
         n.service IS DISTINCT FROM o.service AS c3,
         n.sn IS DISTINCT FROM o.sn AS c4, n.dn IS DISTINCT FROM o.dn AS c5,
         n.vn IS DISTINCT FROM o.vn AS c6, n.action IS DISTINCT FROM o.action AS c7,
         n.inline IS DISTINCT FROM o.inline AS c8
  FROM pairs p
  JOIN items n ON n.snapshot_id = p.snapshot_id
  JOIN items o ON o.snapshot_id = p.previous_snapshot_id AND o.layer = n.layer
              AND o.rule_uid = n.rule_uid
)
SELECT snapshot_id, previous_snapshot_id, layer, rule_uid, 'source' AS field
FROM both_sides WHERE c1
UNION ALL SELECT snapshot_id, previous_snapshot_id, layer, rule_uid, 'destination'
FROM both_sides WHERE c2
UNION ALL SELECT snapshot_id, previous_snapshot_id, layer, rule_uid, 'service'
FROM both_sides WHERE c3
UNION ALL SELECT snapshot_id, previous_snapshot_id, layer, rule_uid, 'source-negate'
FROM both_sides WHERE c4
UNION ALL SELECT snapshot_id, previous_snapshot_id, layer, rule_uid, 'destination-negate'
FROM both_sides WHERE c5
UNION ALL SELECT snapshot_id, previous_snapshot_id, layer, rule_uid, 'service-negate'
FROM both_sides WHERE c6
UNION ALL SELECT snapshot_id, previous_snapshot_id, layer, rule_uid, 'action'
FROM both_sides WHERE c7
UNION ALL SELECT snapshot_id, previous_snapshot_id, layer, rule_uid, 'inline-layer'
FROM both_sides WHERE c8
"""

ADMIN_ACTIVITY_SQL = f"""
WITH items AS (
  SELECT snapshot_id, doc ->> '$."meta-info".creator' AS creator,
         doc ->> '$."meta-info"."last-modifier"' AS modifier
  FROM {_OBJECTS}
  WHERE json_type(doc, '$."meta-info"') = 'OBJECT'
  UNION ALL
  SELECT snapshot_id, r ->> '$."meta-info".creator',
         r ->> '$."meta-info"."last-modifier"'
  FROM {_LAYER_RULES}
  WHERE json_type(r, '$."meta-info"') = 'OBJECT'
),
roles AS (
  SELECT snapshot_id, creator AS admin, 1 AS c, 0 AS m FROM items WHERE creator IS NOT NULL
  UNION ALL
  SELECT snapshot_id, modifier, 0, 1 FROM items WHERE modifier IS NOT NULL
)
SELECT snapshot_id, admin, CAST(sum(c) AS BIGINT) AS created, CAST(sum(m) AS BIGINT) AS modified
FROM roles GROUP BY snapshot_id, admin
"""

OBJECTS_BY_TAG_SQL = f"""
WITH tagged AS (
  SELECT o.snapshot_id, o.uid,
         CASE WHEN json_type(t.value) = 'OBJECT' THEN t.value ->> '$.uid'
              ELSE t.value ->> '$' END AS tag_uid,
         CASE WHEN json_type(t.value) = 'OBJECT' THEN t.value ->> '$.name' END AS tag_name
  FROM {_OBJECTS} o, json_each(o.doc, '$.tags') t
  WHERE json_type(o.doc, '$.tags') = 'ARRAY'
),
by_obj AS (
  SELECT snapshot_id, tag_uid, count(DISTINCT uid) AS n_objects, min(tag_name) AS tag_name
  FROM tagged WHERE tag_uid IS NOT NULL GROUP BY ALL
),
rule_tags AS (
  SELECT DISTINCT r.snapshot_id, r.layer, r.rule_uid, t.value ->> '$' AS tag_uid
  FROM {_LAYER_RULES} r, json_each(r.r, '$.tags') t
  WHERE json_type(r.r, '$.tags') = 'ARRAY'
),
by_rule AS (
  SELECT snapshot_id, tag_uid, count(*) AS n_rules FROM rule_tags
  WHERE tag_uid IS NOT NULL GROUP BY ALL
)
SELECT coalesce(o.snapshot_id, r.snapshot_id) AS snapshot_id,
       coalesce(o.tag_uid, r.tag_uid) AS tag_uid, o.tag_name,
       CAST(coalesce(o.n_objects, 0) AS BIGINT) AS n_objects,
       CAST(coalesce(r.n_rules, 0) AS BIGINT) AS n_rules
FROM by_obj o FULL OUTER JOIN by_rule r
  ON o.snapshot_id = r.snapshot_id AND o.tag_uid = r.tag_uid
"""

RULES_PER_TARGET_SQL = f"""
WITH targets AS (
  SELECT snapshot_id, uid AS target_uid, name AS target_name FROM {_OBJECTS}
  WHERE kind IN ('simple-gateway', 'simple-cluster') AND "offset" IS NOT NULL
),
installs AS (
  SELECT DISTINCT r.snapshot_id, r.layer, r.rule_uid,
         coalesce(CAST(r.r ->> '$.enabled' AS BOOLEAN), false) AS is_on,
         t.value ->> '$' AS target_uid
  FROM {_LAYER_RULES} r, json_each(r.r, '$."install-on"') t
  WHERE json_type(r.r, '$."install-on"') = 'ARRAY'
)
SELECT i.snapshot_id, i.target_uid, g.target_name, i.layer, count(*) AS n_rules,
       count(*) FILTER (WHERE i.is_on) AS n_enabled
FROM installs i JOIN targets g ON g.snapshot_id = i.snapshot_id AND g.target_uid = i.target_uid
GROUP BY ALL
"""

# Groups holding each object: its stored groups list, else derived from the
# snapshot's groups' members, sorted by group name then uid.
GROUP_MEMBERSHIP_SQL = f"""
WITH objs AS {_OBJECTS},
edges AS (
  SELECT DISTINCT g.snapshot_id, g.uid AS group_uid, g.name AS group_name,
         CASE WHEN json_type(m.value) = 'OBJECT' THEN m.value ->> '$.uid'
              ELSE m.value ->> '$' END AS uid
  FROM objs g, json_each(g.doc, '$.members') m
  WHERE g.kind = 'group' AND json_type(g.doc, '$.members') = 'ARRAY'
),
derived AS (
  SELECT snapshot_id, uid, list(group_name ORDER BY group_name, group_uid) AS gs
  FROM edges WHERE uid IS NOT NULL GROUP BY ALL
)
SELECT o.snapshot_id, o.uid,
       CASE WHEN json_type(o.doc, '$.groups') = 'ARRAY' THEN list_filter(list_transform(
              CAST(o.doc -> '$.groups' AS JSON[]),
              lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN x ->> '$.name'
                             ELSE x ->> '$' END), lambda n: n IS NOT NULL)
            ELSE coalesce(d.gs, []) END AS groups,
       json_type(o.doc, '$.groups') IS DISTINCT FROM 'ARRAY' AS derived
FROM objs o LEFT JOIN derived d ON d.snapshot_id = o.snapshot_id AND d.uid = o.uid
"""

def object_report_sql(kind: str) -> str:
    """The common report of listed objects of ``kind``: members named from the
    snapshot's listings."""
    return f"""
WITH objs AS {_OBJECTS},
lst AS (SELECT * FROM objs WHERE "offset" IS NOT NULL),
rows AS (SELECT * FROM lst WHERE kind = '{kind}'),
member_elems AS (
  SELECT h.snapshot_id, h.uid, CAST(e.key AS INTEGER) AS idx,
         CASE WHEN json_type(e.value) = 'OBJECT' THEN e.value ->> '$.name' END AS embedded,
         CASE WHEN json_type(e.value) <> 'OBJECT' THEN e.value ->> '$' END AS ref
  FROM rows h, json_each(h.doc, '$.members') e
  WHERE json_type(h.doc, '$.members') = 'ARRAY'
),
member_names AS (
  SELECT m.snapshot_id, m.uid,
         list(coalesce(m.embedded, k.name) ORDER BY m.idx)
           FILTER (WHERE coalesce(m.embedded, k.name) IS NOT NULL) AS members
  FROM member_elems m
  LEFT JOIN lst k ON k.snapshot_id = m.snapshot_id AND k.uid = m.ref
  GROUP BY m.snapshot_id, m.uid
)
SELECT h.snapshot_id, h.uid, h.name, h.type, h.doc ->> '$.comments' AS comments,
       h.doc ->> '$.color' AS color,
       {element_names_sql('$.groups').replace('doc', 'h.doc')} AS groups,
       {element_names_sql('$.tags').replace('doc', 'h.doc')} AS tags,
       coalesce(n.members, []) AS members,
       h.doc ->> '$."ipv4-address"' AS ipv4_address,
       coalesce(h.doc ->> '$.subnet4', h.doc ->> '$.subnet6') AS subnet,
       CAST(coalesce(h.doc ->> '$."mask-length4"', h.doc ->> '$."mask-length6"') AS INTEGER)
         AS mask_length,
       h.doc ->> '$."meta-info".creator' AS creator,
       h.doc ->> '$."meta-info"."last-modifier"' AS last_modifier
FROM rows h LEFT JOIN member_names n ON n.snapshot_id = h.snapshot_id AND n.uid = h.uid
"""


OBJECT_REPORT_SQL = object_report_sql('host')

# The group report as CSV text cells: lists joined by newline, null as ''.
RENDER_CELLS_SQL = f"""
SELECT coalesce(snapshot_id, '') AS snapshot_id, coalesce(uid, '') AS uid,
       coalesce(name, '') AS name, array_to_string(groups, chr(10)) AS groups,
       array_to_string(tags, chr(10)) AS tags, array_to_string(members, chr(10)) AS members,
       coalesce(CAST(mask_length AS VARCHAR), '') AS mask_length
FROM ({object_report_sql('group')})
"""

# UIDs that the eight reference lists of every stored rule name, per layer and rule.
_RULE_REFS = f"""({POLICY_CTE}
  SELECT n.snapshot_id, n.layer, n.uid AS rule_uid, j.value ->> '$' AS ref
  FROM nodes n,
       (VALUES ('source'), ('destination'), ('service'), ('content'), ('vpn'), ('time'),
               ('install-on'), ('tags')) f(field),
       json_each(n.r, '$."' || f.field || '"') j
  WHERE n.node_type = 'access-rule' AND j.value ->> '$' IS NOT NULL)"""

# Dictionary items that can name other objects, with their JSON text.
_REFERRING_ITEMS = f"""({POLICY_CTE}
  SELECT DISTINCT rb.snapshot_id, CAST(d.value AS VARCHAR) AS doc
  FROM rb, json_each(rb.body, '$."objects-dictionary"') d
  WHERE d.value ->> '$.type' IN ('group-with-exclusion', 'access-role', 'group'))"""


def _union_refs(source: str, fields: list[str]) -> str:
    """UIDs named by union-typed fields (text, one object, or a list) of ``doc``."""
    values = ", ".join(f"('{f}')" for f in fields)
    return f"""
  SELECT x.snapshot_id,
         CASE WHEN json_type(e.value) = 'OBJECT' THEN e.value ->> '$.uid'
              WHEN json_type(e.value) = 'VARCHAR' THEN e.value ->> '$' END AS ref
  FROM {source} x, (VALUES {values}) f(field), json_each(x.doc, '$."' || f.field || '"') e
  WHERE json_type(x.doc, '$."' || f.field || '"') = 'ARRAY'
  UNION ALL
  SELECT x.snapshot_id,
         CASE json_type(x.doc, '$."' || f.field || '"')
           WHEN 'OBJECT' THEN x.doc ->> ('$."' || f.field || '".uid')
           ELSE x.doc ->> ('$."' || f.field || '"') END
  FROM {source} x, (VALUES {values}) f(field)
  WHERE json_type(x.doc, '$."' || f.field || '"') IN ('OBJECT', 'VARCHAR')"""


UNUSED_OBJECTS_SQL = f"""
WITH objs AS {_OBJECTS},
items AS {_REFERRING_ITEMS},
pkgs AS ({PACKAGES_CTE} SELECT snapshot_id, doc FROM packages),
used AS (
  SELECT snapshot_id, ref FROM {_RULE_REFS}
  UNION ALL
  SELECT g.snapshot_id,
         CASE WHEN json_type(m.value) = 'OBJECT' THEN m.value ->> '$.uid'
              ELSE m.value ->> '$' END
  FROM objs g, json_each(g.doc, '$.members') m
  WHERE g.kind = 'group' AND json_type(g.doc, '$.members') = 'ARRAY'
  UNION ALL
  {_union_refs('items', ['include', 'except', 'networks', 'users', 'machines',
                         'remote-access-client', 'members'])}
  UNION ALL
  {_union_refs('pkgs', ['installation-targets'])}
)
SELECT o.snapshot_id, o.uid, o.name, o.kind
FROM objs o
WHERE o."offset" IS NOT NULL AND o.kind IN ('host', 'network', 'group', 'service')
  AND NOT EXISTS (SELECT 1 FROM used u WHERE u.snapshot_id = o.snapshot_id AND u.ref = o.uid)
"""

OBJECT_RULE_USAGE_SQL = f"""
WITH objs AS {_OBJECTS},
refs AS (SELECT DISTINCT snapshot_id, layer, rule_uid, ref AS uid FROM {_RULE_REFS}),
shown AS ({POLICY_CTE}
  SELECT DISTINCT snapshot_id, policy, layer, uid AS rule_uid FROM tree
  WHERE node_type = 'access-rule'),
n_rules AS (SELECT snapshot_id, uid, count(*) AS n FROM refs GROUP BY ALL),
n_pol AS (
  SELECT r.snapshot_id, r.uid, count(DISTINCT s.policy) AS n
  FROM refs r JOIN shown s
    ON s.snapshot_id = r.snapshot_id AND s.layer = r.layer AND s.rule_uid = r.rule_uid
  GROUP BY ALL
)
SELECT o.snapshot_id, o.uid, o.name, CAST(coalesce(a.n, 0) AS BIGINT) AS n_rules,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_policies
FROM objs o
LEFT JOIN n_rules a ON a.snapshot_id = o.snapshot_id AND a.uid = o.uid
LEFT JOIN n_pol b ON b.snapshot_id = o.snapshot_id AND b.uid = o.uid
"""

# Nested membership by a depth-bounded recursive walk: a shortest path never
# repeats a group, so the number of listed groups of the snapshot bounds it.
TRANSITIVE_GROUP_MEMBERS_SQL = f"""
WITH RECURSIVE objs AS {_OBJECTS},
grp AS (SELECT * FROM objs WHERE kind = 'group' AND "offset" IS NOT NULL),
edges AS (
  SELECT g.snapshot_id, g.uid AS src,
         CASE WHEN json_type(m.value) = 'OBJECT' THEN m.value ->> '$.uid'
              ELSE m.value ->> '$' END AS dst
  FROM grp g, json_each(g.doc, '$.members') m
  WHERE json_type(g.doc, '$.members') = 'ARRAY'
),
bound AS (SELECT count(*) + 1 AS n FROM grp),
reach(snapshot_id, start, node, depth) AS (
  SELECT snapshot_id, src, dst, 1 FROM edges WHERE dst IS NOT NULL
  UNION
  SELECT r.snapshot_id, r.start, e.dst, r.depth + 1
  FROM reach r JOIN edges e ON e.snapshot_id = r.snapshot_id AND e.src = r.node
  WHERE e.dst IS NOT NULL AND r.depth < (SELECT n FROM bound)
)
SELECT snapshot_id, start AS group_uid, node AS member_uid, CAST(min(depth) AS INTEGER) AS depth
FROM reach WHERE start <> node
GROUP BY snapshot_id, start, node
"""

# What the writers report: records per written policy file, per written
# snapshot file of the host report, objects per loaded snapshot.
EXPORT_POLICY_CSV_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, count(*) AS records FROM report GROUP BY snapshot_id, policy
"""

EXPORT_OBJECTS_CSV_SQL = f"""
SELECT snapshot_id, count(*) AS records FROM ({object_report_sql('host')}) GROUP BY snapshot_id
"""

SNAPSHOT_UPSERT_SQL = f"""
SELECT snapshot_id, count(*) AS objects FROM {_OBJECTS}
WHERE snapshot_id IN (SELECT snapshot_id FROM fw_snapshots)
GROUP BY snapshot_id
"""

# The bounded preview of the host report: every row up to 100, else the first
# 50 and the last 50 by snapshot, listing offset and position.
PREVIEW_SQL = f"""
WITH rows AS (
  SELECT r.snapshot_id, r.uid, r.name, o."offset", o.pos
  FROM ({object_report_sql('host')}) r
  JOIN {_OBJECTS} o ON o.snapshot_id = r.snapshot_id AND o.uid = r.uid
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY snapshot_id, "offset", pos, uid) AS row_number,
         count(*) OVER () AS total
  FROM rows
)
SELECT row_number, snapshot_id, uid, name, total, total > 100 AS truncated
FROM numbered
WHERE total <= 100 OR row_number <= 50 OR row_number > total - 50
"""
