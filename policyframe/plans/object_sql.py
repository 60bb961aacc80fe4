"""Reference SQL (DuckDB dialect) of the object reports, over the stored tables
registered as views under their own names. Tests run each statement and the
Spark job on the same tables and compare the rows."""

# Listing command → object kind, and single-object command → object kind.
_LISTING_KIND = """CASE command
      WHEN 'show-hosts' THEN 'host' WHEN 'show-networks' THEN 'network'
      WHEN 'show-groups' THEN 'group' WHEN 'show-simple-gateways' THEN 'simple-gateway'
      WHEN 'show-simple-clusters' THEN 'simple-cluster'
      WHEN 'show-updatable-objects-repository-content' THEN 'updatable-object'
      ELSE 'service' END"""

_LOOKUP_KIND = """CASE command
      WHEN 'show-host' THEN 'host' WHEN 'show-network' THEN 'network'
      WHEN 'show-group' THEN 'group' WHEN 'show-simple-gateway' THEN 'simple-gateway'
      WHEN 'show-simple-cluster' THEN 'simple-cluster' END"""

# The objects table: one row per listed object per snapshot (first place
# kept), plus looked-up objects that no listing of the snapshot has.
OBJECTS_CTE = f"""
WITH ok AS (
  SELECT * FROM object_responses WHERE status = 200 AND json_valid(body)
),
listing AS (
  SELECT snapshot_id, command, coalesce(req_offset, 0) AS off, body
  FROM ok
  WHERE (command IN ('show-hosts', 'show-networks', 'show-groups', 'show-simple-gateways',
                     'show-simple-clusters', 'show-updatable-objects-repository-content')
         OR command LIKE 'show-services-%')
    AND json_type(body, '$.objects') = 'ARRAY'
  QUALIFY row_number() OVER (
    PARTITION BY snapshot_id, command, req_name, coalesce(req_offset, 0)
    ORDER BY fetched_at IS NOT NULL DESC, fetched_at DESC, response_id DESC) = 1
),
elems AS (
  SELECT l.snapshot_id, l.command, l.off, CAST(e.key AS INTEGER) AS pos,
         CAST(e.value AS VARCHAR) AS doc
  FROM listing l, json_each(l.body, '$.objects') e
),
firsts AS (
  SELECT snapshot_id, {_LISTING_KIND} AS kind,
         CASE WHEN command LIKE 'show-services-%' THEN substr(command, 15) END AS protocol,
         doc ->> '$.uid' AS uid, doc ->> '$.name' AS name, doc ->> '$.type' AS type,
         off AS "offset", pos, doc
  FROM elems
  WHERE doc ->> '$.uid' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, doc ->> '$.uid'
                             ORDER BY off, pos, command) = 1
),
lookups AS (
  SELECT snapshot_id, {_LOOKUP_KIND} AS kind, CAST(NULL AS VARCHAR) AS protocol,
         body ->> '$.uid' AS uid, body ->> '$.name' AS name, body ->> '$.type' AS type,
         CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS pos, body AS doc
  FROM ok
  WHERE command IN ('show-host', 'show-network', 'show-group', 'show-simple-gateway',
                    'show-simple-cluster')
    AND body ->> '$.uid' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, body ->> '$.uid'
                             ORDER BY fetched_at IS NOT NULL DESC, fetched_at DESC,
                                      response_id DESC) = 1
),
objects AS (
  SELECT * FROM firsts
  UNION ALL
  SELECT * FROM lookups l
  WHERE NOT EXISTS (SELECT 1 FROM firsts f WHERE f.snapshot_id = l.snapshot_id AND f.uid = l.uid)
)
"""

INGEST_OBJECT_PAGES_SQL = OBJECTS_CTE + """
SELECT snapshot_id, kind, protocol, uid, name, type, "offset", pos, doc FROM objects
"""

OBJECTS_OF_KIND_SQL = OBJECTS_CTE + """
SELECT snapshot_id, uid, name, type FROM objects WHERE kind = 'host'
"""

AUDIT_FIELDS_SQL = OBJECTS_CTE + """
SELECT snapshot_id, uid,
       doc ->> '$."meta-info".creator' AS creator,
       doc ->> '$."meta-info"."creation-time"."iso-8601"' AS creation_time,
       doc ->> '$."meta-info"."last-modifier"' AS last_modifier,
       doc ->> '$."meta-info"."last-modify-time"."iso-8601"' AS last_modify_time,
       doc ->> '$."meta-info"."validation-state"' AS validation_state
FROM objects
"""

NETWORK_ADDRESS_SQL = OBJECTS_CTE + """
SELECT snapshot_id, uid, name,
       coalesce(doc ->> '$.subnet4', doc ->> '$.subnet6') AS subnet,
       CAST(coalesce(doc ->> '$."mask-length4"', doc ->> '$."mask-length6"') AS INTEGER)
         AS mask_length,
       CASE WHEN doc ->> '$.subnet4' IS NOT NULL THEN 4
            WHEN doc ->> '$.subnet6' IS NOT NULL THEN 6 END AS family
FROM objects WHERE kind = 'network' AND "offset" IS NOT NULL
"""

SERVICES_BY_PROTOCOL_SQL = OBJECTS_CTE + """
SELECT snapshot_id, uid, protocol, name, doc ->> '$.port' AS port,
       CAST(doc ->> '$."match-for-any"' AS BOOLEAN) AS match_for_any,
       CAST(doc ->> '$."session-timeout"' AS BIGINT) AS session_timeout
FROM objects WHERE kind = 'service'
"""

DUPLICATE_ADDRESSES_SQL = OBJECTS_CTE + """
SELECT snapshot_id, doc ->> '$."ipv4-address"' AS ipv4_address,
       CAST(count(*) AS INTEGER) AS n_hosts,
       list(uid ORDER BY uid) AS uids, list(name ORDER BY uid) AS names
FROM objects
WHERE kind = 'host' AND "offset" IS NOT NULL AND doc ->> '$."ipv4-address"' IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

GATEWAY_VERSIONS_SQL = OBJECTS_CTE + """
SELECT snapshot_id, kind, doc ->> '$.platform' AS platform, doc ->> '$."os-name"' AS os_name,
       doc ->> '$.version' AS version,
       CASE WHEN kind = 'simple-gateway' THEN doc ->> '$."sic-state"' END AS sic_state,
       count(*) AS n
FROM objects
WHERE kind IN ('simple-gateway', 'simple-cluster') AND "offset" IS NOT NULL
GROUP BY ALL
"""

FLEET_INVENTORY_SQL = OBJECTS_CTE + """
SELECT o.snapshot_id, s.server_name, s.taken_at, o.type, count(*) AS n_objects,
       count(*) FILTER (WHERE length(trim(doc ->> '$.comments')) > 0) AS n_commented
FROM objects o LEFT JOIN fw_snapshots s USING (snapshot_id)
GROUP BY ALL
"""

LATEST_OBJECTS_SQL = OBJECTS_CTE + """, latest AS (
  SELECT lower(server_name) AS server, snapshot_id FROM fw_snapshots
  QUALIFY row_number() OVER (PARTITION BY lower(server_name)
                             ORDER BY taken_at DESC, snapshot_id DESC) = 1
)
SELECT l.server, o.snapshot_id, o.uid, o.kind, o.name, o.type
FROM objects o JOIN latest l USING (snapshot_id)
"""

OBJECT_CHANGES_SQL = OBJECTS_CTE + """, pairs AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY lower(server_name)
                                             ORDER BY taken_at, snapshot_id) AS prev
  FROM fw_snapshots
),
p AS (SELECT * FROM pairs WHERE prev IS NOT NULL),
cur AS (SELECT p.snapshot_id, p.prev, o.uid, o.kind, o.name
        FROM p JOIN objects o ON o.snapshot_id = p.snapshot_id),
old AS (SELECT p.snapshot_id, p.prev, o.uid, o.kind, o.name
        FROM p JOIN objects o ON o.snapshot_id = p.prev)
SELECT coalesce(c.snapshot_id, o.snapshot_id) AS snapshot_id,
       coalesce(c.prev, o.prev) AS previous_snapshot_id,
       coalesce(c.uid, o.uid) AS uid, coalesce(c.kind, o.kind) AS kind,
       CASE WHEN o.uid IS NULL THEN 'added' WHEN c.uid IS NULL THEN 'removed'
            ELSE 'renamed' END AS change,
       CASE WHEN o.uid IS NOT NULL THEN o.name END AS old_name,
       CASE WHEN c.uid IS NOT NULL THEN c.name END AS new_name
FROM cur c FULL OUTER JOIN old o ON c.snapshot_id = o.snapshot_id AND c.uid = o.uid
WHERE o.uid IS NULL OR c.uid IS NULL OR c.name IS DISTINCT FROM o.name
"""

NAME_COLLISIONS_SQL = OBJECTS_CTE + """, keyed AS (
  SELECT snapshot_id, uid, name,
         lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name_key
  FROM objects WHERE name IS NOT NULL
)
SELECT snapshot_id, name_key, CAST(count(*) AS INTEGER) AS n_objects,
       list(uid ORDER BY uid) AS uids, list(name ORDER BY uid) AS names
FROM keyed GROUP BY ALL HAVING count(*) >= 2
"""


def element_names_sql(path: str) -> str:
    """Names of the elements of a JSON list at ``path`` of ``doc``: an embedded
    object's name, a bare text element as itself; [] when the list is absent."""
    return f"""list_filter(list_transform(
      CASE WHEN json_type(doc, '{path}') = 'ARRAY' THEN CAST(doc -> '{path}' AS JSON[])
           ELSE CAST([] AS JSON[]) END,
      lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN x ->> '$.name' ELSE x ->> '$' END),
      lambda n: n IS NOT NULL)"""


NAME_LISTS_SQL = OBJECTS_CTE + f"""
SELECT snapshot_id, uid, {element_names_sql('$.groups')} AS groups, {element_names_sql('$.tags')} AS tags,
       {element_names_sql('$.members')} AS members
FROM objects
"""

# Objects whose name, tag names or comments contain 'audit', ignoring case.
SEARCH_OBJECTS_SQL = OBJECTS_CTE + f""", matched AS (
  SELECT snapshot_id, uid, name,
         CASE WHEN contains(lower(name), 'audit') THEN 'name'
              WHEN coalesce(list_bool_or(list_transform({element_names_sql('$.tags')},
                                                        lambda t: contains(lower(t), 'audit'))),
                            false) THEN 'tags'
              WHEN contains(lower(doc ->> '$.comments'), 'audit') THEN 'comments'
         END AS matched_in
  FROM objects
)
SELECT * FROM matched WHERE matched_in IS NOT NULL
"""


def _feed_field(field: str) -> str:
    return f"""CASE WHEN json_exists(doc, '$."{field}"') THEN doc ->> '$."{field}"'
            WHEN json_exists(doc, '$."additional-properties"."{field}"')
              THEN doc ->> '$."additional-properties"."{field}"'
            ELSE 'N/A' END"""


UPDATABLE_CONTENT_SQL = OBJECTS_CTE + f"""
SELECT snapshot_id, uid,
       doc ->> '$."name-in-updatable-objects-repository"' AS repo_name,
       doc ->> '$."uid-in-updatable-objects-repository"' AS repo_uid,
       {_feed_field('uri')} AS uri, {_feed_field('info-text')} AS info_text,
       {_feed_field('description')} AS description, {_feed_field('info-url')} AS info_url
FROM objects
WHERE kind = 'updatable-object' AND "offset" IS NOT NULL
"""

# Members of listed groups: an embedded member's name, or a bare uid named from
# the snapshot's objects (dropped and counted when unknown).
MEMBERS_CTE = OBJECTS_CTE + """,
grp AS (
  SELECT * FROM objects WHERE kind = 'group' AND "offset" IS NOT NULL
),
member_elems AS (
  SELECT g.snapshot_id, g.uid AS group_uid, CAST(e.key AS INTEGER) AS idx,
         json_type(e.value) <> 'OBJECT' AS bare,
         CASE WHEN json_type(e.value) = 'OBJECT' THEN e.value ->> '$.name' END AS embedded,
         CASE WHEN json_type(e.value) <> 'OBJECT' THEN e.value ->> '$' END AS ref
  FROM grp g, json_each(g.doc, '$.members') e
  WHERE json_type(g.doc, '$.members') = 'ARRAY'
),
named AS (
  SELECT e.*, o.name AS known,
         CASE WHEN e.bare THEN o.name ELSE e.embedded END AS m
  FROM member_elems e
  LEFT JOIN objects o ON o.snapshot_id = e.snapshot_id AND o.uid = e.ref
),
resolved AS (
  SELECT g.snapshot_id, g.uid, g.name,
         coalesce(list(n.m ORDER BY n.idx) FILTER (WHERE n.m IS NOT NULL), []) AS members,
         CAST(count(*) FILTER (WHERE n.bare AND n.known IS NULL) AS INTEGER) AS n_dangling,
         CAST(count(n.idx) AS INTEGER) AS n_elements
  FROM grp g
  LEFT JOIN named n ON n.snapshot_id = g.snapshot_id AND n.group_uid = g.uid
  GROUP BY g.snapshot_id, g.uid, g.name
)
"""

RESOLVE_MEMBERS_SQL = MEMBERS_CTE + """
SELECT snapshot_id, uid, name, members, n_dangling FROM resolved
"""

EMPTY_GROUPS_SQL = MEMBERS_CTE + """
SELECT snapshot_id, uid, name,
       CASE WHEN n_elements = 0 THEN 'no members' ELSE 'dangling only' END AS reason
FROM resolved
WHERE len(members) = 0 AND (n_elements = 0 OR n_dangling = n_elements)
"""

# Objects and packages named exactly 'Standard'.
LOOKUP_BY_NAME_SQL = OBJECTS_CTE + """,
pk_ok AS (
  SELECT * FROM package_responses WHERE status = 200 AND json_valid(body)
),
pk_items AS (
  SELECT snapshot_id, CAST(e.value AS VARCHAR) AS doc, false AS from_lookup, fetched_at,
         response_id
  FROM pk_ok, json_each(pk_ok.body, '$.packages') e
  WHERE command = 'show-packages' AND json_type(pk_ok.body, '$.packages') = 'ARRAY'
  UNION ALL
  SELECT snapshot_id, body, true, fetched_at, response_id FROM pk_ok
  WHERE command = 'show-package'
),
packages AS (
  SELECT snapshot_id, doc ->> '$.uid' AS uid, doc ->> '$.name' AS name,
         doc ->> '$.type' AS type
  FROM pk_items WHERE doc ->> '$.uid' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, doc ->> '$.uid'
    ORDER BY from_lookup DESC, fetched_at IS NOT NULL DESC, fetched_at DESC,
             response_id DESC) = 1
)
SELECT snapshot_id, uid, kind, name, type FROM objects WHERE name = 'Standard'
UNION ALL
SELECT snapshot_id, uid, 'package', name, type FROM packages WHERE name = 'Standard'
"""

# The selectable fields of each listing: top-level keys by first appearance
# (listing order, then key order), then the four audit fields not yet seen.
DISCOVER_FIELDS_SQL = OBJECTS_CTE + """, listed AS (
  SELECT *, CASE kind WHEN 'host' THEN 'show-hosts' WHEN 'network' THEN 'show-networks'
                      WHEN 'group' THEN 'show-groups'
                      WHEN 'simple-gateway' THEN 'show-simple-gateways'
                      WHEN 'simple-cluster' THEN 'show-simple-clusters'
                      WHEN 'updatable-object' THEN 'show-updatable-objects-repository-content'
                      WHEN 'service' THEN 'show-services-' || protocol END AS command
  FROM objects WHERE "offset" IS NOT NULL
),
keys AS (
  SELECT snapshot_id, command, "offset", pos, unnest(json_keys(doc)) AS field,
         generate_subscripts(json_keys(doc), 1) AS kpos
  FROM listed
),
firsts_seen AS (
  SELECT snapshot_id, command, field, min(("offset", pos, kpos)) AS seen
  FROM keys GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, command ORDER BY seen) AS rank
  FROM firsts_seen
),
tops AS (SELECT snapshot_id, command, max(rank) AS top FROM ranked GROUP BY ALL),
audit AS (
  SELECT * FROM (VALUES (0, 'last-modify-time'), (1, 'last-modifier'), (2, 'creation-time'),
                        (3, 'creator')) a(i, field)
),
extra AS (
  SELECT t.snapshot_id, t.command, a.field,
         t.top + row_number() OVER (PARTITION BY t.snapshot_id, t.command ORDER BY a.i) AS rank
  FROM tops t CROSS JOIN audit a
  WHERE NOT EXISTS (SELECT 1 FROM firsts_seen f WHERE f.snapshot_id = t.snapshot_id
                    AND f.command = t.command AND f.field = a.field)
)
SELECT snapshot_id, command, field, CAST(rank AS INTEGER) AS rank FROM ranked
UNION ALL
SELECT snapshot_id, command, field, CAST(rank AS INTEGER) FROM extra
"""
