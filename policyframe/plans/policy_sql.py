"""Reference SQL (DuckDB dialect) of the policy reports, over the stored tables
registered as views under their own names. Tests run each statement and the
Spark job on the same tables and compare the rows."""

# Packages, rulebase pages (one copy per request), layers, entries, nodes,
# policies, the tree with inline layers expanded once, positions, the policy
# dictionaries and the first item of each uid.
POLICY_CTE = """
WITH pk_ok AS (
  SELECT * FROM package_responses WHERE status = 200 AND json_valid(body)
),
pk_items AS (
  SELECT snapshot_id, CAST(e.value AS VARCHAR) AS doc, false AS from_lookup, fetched_at,
         response_id
  FROM pk_ok, json_each(pk_ok.body, '$.packages') e WHERE command = 'show-packages'
  UNION ALL
  SELECT snapshot_id, body, true, fetched_at, response_id FROM pk_ok
  WHERE command = 'show-package'
),
packages AS (
  SELECT snapshot_id, doc ->> '$.uid' AS uid, doc FROM pk_items
  WHERE doc ->> '$.uid' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, doc ->> '$.uid'
    ORDER BY from_lookup DESC, fetched_at IS NOT NULL DESC, fetched_at DESC,
             response_id DESC) = 1
),
rb AS (
  SELECT snapshot_id, req_name AS layer, coalesce(req_offset, 0) AS off, body
  FROM rulebase_responses
  WHERE status = 200 AND command = 'show-access-rulebase' AND json_valid(body)
    AND (json_type(body, '$.rulebase') = 'ARRAY'
         OR json_type(body, '$."objects-dictionary"') = 'ARRAY')
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, req_name, coalesce(req_offset, 0)
    ORDER BY fetched_at IS NOT NULL DESC, fetched_at DESC, response_id DESC) = 1
),
layers AS (
  SELECT snapshot_id, layer, max(body ->> '$.uid') AS layer_uid FROM rb GROUP BY ALL
),
entries AS (
  SELECT rb.snapshot_id, rb.layer, rb.off, CAST(e.key AS BIGINT) AS pos,
         CAST(e.value AS VARCHAR) AS e
  FROM rb, json_each(rb.body, '$.rulebase') e
),
secs AS (
  SELECT *, coalesce(e ->> '$.uid', CAST(off AS VARCHAR) || ':' || CAST(pos AS VARCHAR)) AS skey
  FROM entries WHERE e ->> '$.type' = 'access-section'
),
sec_rules AS (
  SELECT s.snapshot_id, s.layer, [s.off, s.pos, CAST(c.key AS BIGINT)] AS key,
         CAST(c.value AS VARCHAR) AS r, s.skey
  FROM secs s, json_each(s.e, '$.rulebase') c
  WHERE c.value ->> '$.type' = 'access-rule'
),
sec_size AS (
  SELECT snapshot_id, layer, skey, count(*) AS n FROM sec_rules GROUP BY ALL
),
heads AS (
  SELECT s.snapshot_id, s.layer, s.skey, min([s.off, s.pos]) AS at,
         arg_min(s.e ->> '$.uid', [s.off, s.pos]) AS uid,
         arg_min(s.e ->> '$.name', [s.off, s.pos]) AS name
  FROM secs s GROUP BY ALL
),
nodes AS (
  SELECT h.snapshot_id, h.layer, list_concat(h.at, [-1]) AS key, 'access-section' AS node_type,
         h.uid, h.name, CAST(NULL AS BIGINT) AS rule_number, CAST(NULL AS VARCHAR) AS r,
         h.skey, CAST(coalesce(z.n, 0) AS INTEGER) AS section_size
  FROM heads h LEFT JOIN sec_size z USING (snapshot_id, layer, skey)
  UNION ALL
  SELECT snapshot_id, layer, [off, pos, 0], 'access-rule', e ->> '$.uid', e ->> '$.name',
         CAST(e ->> '$."rule-number"' AS BIGINT), e, NULL, NULL
  FROM entries WHERE e ->> '$.type' = 'access-rule'
  UNION ALL
  SELECT snapshot_id, layer, key, 'access-rule', r ->> '$.uid', r ->> '$.name',
         CAST(r ->> '$."rule-number"' AS BIGINT), r, skey, NULL
  FROM sec_rules
),
pol AS (
  SELECT DISTINCT l.snapshot_id, l.layer AS policy, l.layer
  FROM (SELECT p.snapshot_id, a.value ->> '$.uid' AS layer_uid
        FROM packages p, json_each(p.doc, '$."access-layers"') a) x
  JOIN layers l ON l.snapshot_id = x.snapshot_id AND l.layer_uid = x.layer_uid
),
root AS (
  SELECT p.snapshot_id, p.policy, n.*  EXCLUDE (snapshot_id), n.key AS path, 0 AS depth,
         CASE WHEN n.node_type = 'access-rule' THEN [n.rule_number]
              ELSE CAST([] AS BIGINT[]) END AS numbers
  FROM pol p JOIN nodes n ON n.snapshot_id = p.snapshot_id AND n.layer = p.layer
),
inl AS (
  SELECT p.snapshot_id, p.policy, n.* EXCLUDE (snapshot_id),
         list_concat(p.path, n.key) AS path, 1 AS depth,
         CASE WHEN n.node_type = 'access-rule' THEN list_concat(p.numbers, [n.rule_number])
              ELSE p.numbers END AS numbers
  FROM root p
  JOIN layers l ON l.snapshot_id = p.snapshot_id AND l.layer_uid = p.r ->> '$."inline-layer"'
  JOIN nodes n ON n.snapshot_id = p.snapshot_id AND n.layer = l.layer
  WHERE p.node_type = 'access-rule'
),
tree AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, policy ORDER BY path) AS position
  FROM (SELECT * FROM root UNION ALL SELECT * FROM inl)
),
occ AS (
  SELECT snapshot_id, policy, layer, CAST([] AS BIGINT[]) AS occ FROM pol
  UNION ALL
  SELECT p.snapshot_id, p.policy, l.layer, p.path
  FROM root p
  JOIN layers l ON l.snapshot_id = p.snapshot_id AND l.layer_uid = p.r ->> '$."inline-layer"'
  WHERE p.node_type = 'access-rule'
),
items AS (
  SELECT rb.snapshot_id, rb.layer, rb.off, CAST(d.key AS BIGINT) AS pos,
         d.value ->> '$.uid' AS uid, d.value ->> '$.name' AS name, d.value ->> '$.type' AS type
  FROM rb, json_each(rb.body, '$."objects-dictionary"') d
),
merged AS (
  SELECT o.snapshot_id, o.policy, o.layer, o.occ, i.off, i.pos, i.uid, i.name, i.type,
         row_number() OVER (PARTITION BY o.snapshot_id, o.policy ORDER BY o.occ, i.off, i.pos)
           AS seq
  FROM occ o JOIN items i ON i.snapshot_id = o.snapshot_id AND i.layer = o.layer
),
names AS (
  SELECT snapshot_id, policy, uid, arg_min(name, seq) AS name, arg_min(type, seq) AS type,
         min(seq) AS seq
  FROM merged WHERE uid IS NOT NULL GROUP BY ALL
),
refs AS (
  SELECT t.snapshot_id, t.policy, t.position, f.field, CAST(j.key AS INTEGER) AS list_pos,
         j.value ->> '$' AS uid
  FROM tree t,
       (VALUES ('source'), ('destination'), ('service'), ('content'), ('vpn'), ('time'),
               ('install-on'), ('tags')) f(field),
       json_each(t.r, '$."' || f.field || '"') j
  WHERE t.node_type = 'access-rule'
),
named AS (
  SELECT r.*, n.name FROM refs r
  LEFT JOIN names n ON n.snapshot_id = r.snapshot_id AND n.policy = r.policy AND n.uid = r.uid
),
lists AS (
  SELECT snapshot_id, policy, position,
    coalesce(list(name ORDER BY list_pos) FILTER (WHERE field = 'source' AND name IS NOT NULL), []) AS source,
    coalesce(list(name ORDER BY list_pos) FILTER (WHERE field = 'destination' AND name IS NOT NULL), []) AS destination,
    coalesce(list(name ORDER BY list_pos) FILTER (WHERE field = 'service' AND name IS NOT NULL), []) AS service,
    coalesce(list(name ORDER BY list_pos) FILTER (WHERE field = 'content' AND name IS NOT NULL), []) AS content,
    coalesce(list(name ORDER BY list_pos) FILTER (WHERE field = 'vpn' AND name IS NOT NULL), []) AS vpn,
    coalesce(list(name ORDER BY list_pos) FILTER (WHERE field = 'time' AND name IS NOT NULL), []) AS "time",
    coalesce(list(name ORDER BY list_pos) FILTER (WHERE field = 'install-on' AND name IS NOT NULL), []) AS install_on,
    coalesce(list(name ORDER BY list_pos) FILTER (WHERE field = 'tags' AND name IS NOT NULL), []) AS tags
  FROM named GROUP BY ALL
),
rows AS (
  SELECT t.*, a.name AS action, k.name AS track,
         coalesce(l.source, []) AS source, coalesce(l.destination, []) AS destination,
         coalesce(l.service, []) AS service, coalesce(l.content, []) AS content,
         coalesce(l.vpn, []) AS vpn, coalesce(l."time", []) AS "time",
         coalesce(l.install_on, []) AS install_on, coalesce(l.tags, []) AS tags,
         CASE WHEN t.node_type = 'access-rule'
              THEN coalesce(CAST(t.r ->> '$.enabled' AS BOOLEAN), false) END AS enabled
  FROM tree t
  LEFT JOIN lists l USING (snapshot_id, policy, position)
  LEFT JOIN names a ON a.snapshot_id = t.snapshot_id AND a.policy = t.policy
                   AND a.uid = t.r ->> '$.action'
  LEFT JOIN names k ON k.snapshot_id = t.snapshot_id AND k.policy = t.policy
                   AND k.uid = t.r ->> '$.track.type'
),
report AS (
  SELECT snapshot_id, policy, position, depth, layer, node_type, r, section_size, uid,
    CASE WHEN node_type = 'access-section' THEN 'section'
         ELSE array_to_string(list_transform(numbers, lambda x: CAST(x AS VARCHAR)), '.') END AS nr,
    CASE WHEN node_type = 'access-section' THEN 'section'
         WHEN NOT enabled THEN 'disabled'
         WHEN action = 'Inner Layer' THEN 'inline_parent' ELSE 'rule' END AS row_class,
    coalesce(name, '') AS rule_name, enabled, action, track,
    source, destination, service, content, vpn, "time", install_on, tags,
    CASE WHEN node_type = 'access-rule' THEN
      CASE WHEN coalesce(CAST(r ->> '$."source-negate"' AS BOOLEAN), false)
           THEN 'NOT! - ' ELSE '' END || array_to_string(source, chr(10)) END AS source_text,
    CASE WHEN node_type = 'access-rule' THEN
      CASE WHEN coalesce(CAST(r ->> '$."destination-negate"' AS BOOLEAN), false)
           THEN 'NOT! - ' ELSE '' END || array_to_string(destination, chr(10)) END
      AS destination_text,
    CASE WHEN node_type = 'access-rule' THEN
      CASE WHEN coalesce(CAST(r ->> '$."service-negate"' AS BOOLEAN), false)
           THEN 'NOT! - ' ELSE '' END || array_to_string(service, chr(10)) END AS service_text,
    CASE WHEN node_type = 'access-rule' THEN
      CASE WHEN coalesce(CAST(r ->> '$."content-negate"' AS BOOLEAN), false)
           THEN 'NOT! - ' ELSE '' END || array_to_string(content, chr(10)) END AS content_text
  FROM rows
)
"""

POLICY_REPORT_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, position, nr, row_class, uid AS rule_uid, rule_name, enabled,
       source_text AS source, destination_text AS destination, service_text AS service,
       action, section_size
FROM report
"""

NUMBER_RULES_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, position, nr FROM report
"""

ORDER_POLICY_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, position, nr, uid AS rule_uid FROM report
"""

CLASSIFY_ROWS_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, position, row_class FROM report
"""

MARK_NEGATION_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, position, source_text AS source, destination_text AS destination,
       service_text AS service, content_text AS content
FROM report WHERE node_type = 'access-rule'
"""

RESOLVE_RULE_REFS_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, position, source, destination, service, content, vpn, "time",
       install_on, tags
FROM report WHERE node_type = 'access-rule'
"""

RESOLVE_ACTION_TRACK_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, position, action, track FROM report
WHERE node_type = 'access-rule'
"""

MERGE_DICTIONARIES_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, seq, uid, name, type, layer FROM merged
"""

DEDUP_DICTIONARY_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, uid, name, type, seq FROM names
"""

EXPAND_INLINE_LAYERS_SQL = POLICY_CTE + """
SELECT t.snapshot_id, t.policy, t.position, CAST(t.depth AS INTEGER) AS depth, t.layer,
       t.uid AS node_uid, t.node_type, p.position AS parent_position
FROM tree t
LEFT JOIN tree p ON t.depth = 1 AND p.snapshot_id = t.snapshot_id AND p.policy = t.policy
                 AND p.path = t.path[1:3]
"""

PERMISSIVE_RULES_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, position, nr, uid AS rule_uid, rule_name FROM report
WHERE node_type = 'access-rule' AND enabled AND action = 'Accept'
  AND source = ['Any'] AND destination = ['Any'] AND service = ['Any']
  AND NOT coalesce(CAST(r ->> '$."source-negate"' AS BOOLEAN), false)
  AND NOT coalesce(CAST(r ->> '$."destination-negate"' AS BOOLEAN), false)
  AND NOT coalesce(CAST(r ->> '$."service-negate"' AS BOOLEAN), false)
"""

POLICY_STATS_SQL = POLICY_CTE + """, missing AS (
  SELECT snapshot_id, policy, count(*) AS n FROM named WHERE name IS NULL GROUP BY ALL
)
SELECT r.snapshot_id, r.policy,
       count(*) FILTER (WHERE node_type = 'access-section') AS n_sections,
       count(*) FILTER (WHERE node_type = 'access-rule') AS n_rules,
       count(*) FILTER (WHERE row_class = 'disabled') AS n_disabled,
       count(*) FILTER (WHERE row_class = 'inline_parent') AS n_inline_parents,
       coalesce(any_value(m.n), 0) AS n_unresolved,
       CAST(max(depth) AS INTEGER) AS max_depth
FROM report r LEFT JOIN missing m USING (snapshot_id, policy)
GROUP BY r.snapshot_id, r.policy
"""

SECTION_SIZES_SQL = POLICY_CTE + """, tops AS (
  SELECT snapshot_id, layer, skey, "at" FROM heads
  UNION ALL
  SELECT snapshot_id, layer, NULL, [off, pos] FROM entries WHERE e ->> '$.type' = 'access-rule'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, layer ORDER BY "at") AS first_position
  FROM tops
)
SELECT h.snapshot_id, h.layer, h.skey AS section_key, h.name,
       CAST(coalesce(z.n, 0) AS INTEGER) AS size, CAST(k.first_position AS INTEGER)
FROM heads h
LEFT JOIN sec_size z USING (snapshot_id, layer, skey)
JOIN ranked k ON k.snapshot_id = h.snapshot_id AND k.layer = h.layer AND k.skey = h.skey
"""

FLATTEN_SECTIONS_SQL = POLICY_CTE + """
SELECT snapshot_id, layer,
       row_number() OVER (PARTITION BY snapshot_id, layer ORDER BY key) AS ord, node_type, uid,
       name,
       CASE WHEN node_type = 'access-section' THEN uid ELSE
         (SELECT h.uid FROM heads h WHERE h.snapshot_id = n.snapshot_id AND h.layer = n.layer
            AND h.skey = n.skey) END AS section_uid,
       CAST(rule_number AS INTEGER) AS rule_number
FROM nodes n
"""

INGEST_RULEBASE_PAGES_SQL = POLICY_CTE + """
SELECT rb.snapshot_id, rb.layer, rb.body ->> '$.uid' AS layer_uid, 'entry' AS part,
       rb.off AS "offset", CAST(e.key AS INTEGER) AS pos, e.value ->> '$.type' AS node_type,
       e.value ->> '$.uid' AS uid, e.value ->> '$.name' AS name,
       CASE WHEN e.value ->> '$.type' = 'access-section'
            THEN CAST(coalesce(json_array_length(e.value, '$.rulebase'), 0) AS INTEGER)
       END AS n_rules
FROM rb, json_each(rb.body, '$.rulebase') e
UNION ALL
SELECT rb.snapshot_id, rb.layer, rb.body ->> '$.uid', 'dictionary', rb.off,
       CAST(d.key AS INTEGER), d.value ->> '$.type', d.value ->> '$.uid',
       d.value ->> '$.name', CAST(NULL AS INTEGER)
FROM rb, json_each(rb.body, '$."objects-dictionary"') d
"""

DICTIONARY_NAME_CONFLICTS_SQL = POLICY_CTE + """
SELECT snapshot_id, policy, uid, arg_min(name, seq) AS kept_name,
       list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names
FROM merged
WHERE uid IS NOT NULL
GROUP BY snapshot_id, policy, uid
HAVING count(DISTINCT name) >= 2
"""

INLINE_LAYER_GRAPH_SQL = POLICY_CTE + """
SELECT n.snapshot_id, n.layer, n.r ->> '$."inline-layer"' AS child_uid, l.layer AS child_layer,
       count(*) AS n_rules,
       count(*) FILTER (WHERE NOT coalesce(CAST(n.r ->> '$.enabled' AS BOOLEAN), false))
         AS n_disabled
FROM nodes n
LEFT JOIN layers l
  ON l.snapshot_id = n.snapshot_id AND l.layer_uid = n.r ->> '$."inline-layer"'
WHERE n.node_type = 'access-rule' AND n.r ->> '$."inline-layer"' IS NOT NULL
GROUP BY ALL
"""

# References of rule rows that no dictionary item of the policy names: list
# elements, action and track type, and inline layers that are neither in the
# dictionary nor a stored layer of the snapshot.
UNRESOLVED_REFERENCES_SQL = POLICY_CTE + """, singles AS (
  SELECT snapshot_id, policy, position, 'action' AS field, r ->> '$.action' AS uid
  FROM tree WHERE node_type = 'access-rule' AND r ->> '$.action' IS NOT NULL
  UNION ALL
  SELECT snapshot_id, policy, position, 'track', r ->> '$.track.type'
  FROM tree WHERE node_type = 'access-rule' AND r ->> '$.track.type' IS NOT NULL
),
inline_refs AS (
  SELECT snapshot_id, policy, position, 'inline-layer' AS field,
         r ->> '$."inline-layer"' AS uid
  FROM tree WHERE node_type = 'access-rule' AND r ->> '$."inline-layer"' IS NOT NULL
)
SELECT snapshot_id, policy, position, field, list_pos, uid FROM named WHERE name IS NULL
UNION ALL
SELECT s.snapshot_id, s.policy, s.position, s.field, 0, s.uid FROM singles s
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.snapshot_id = s.snapshot_id
                  AND n.policy = s.policy AND n.uid = s.uid)
UNION ALL
SELECT i.snapshot_id, i.policy, i.position, i.field, 0, i.uid FROM inline_refs i
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.snapshot_id = i.snapshot_id
                  AND n.policy = i.policy AND n.uid = i.uid)
  AND NOT EXISTS (SELECT 1 FROM layers l WHERE l.snapshot_id = i.snapshot_id
                  AND l.layer_uid = i.uid)
"""

# Rule rows last modified before 2023-01-01 00:00 UTC; times carry their own
# +hhmm offset.
STALE_RULES_SQL = POLICY_CTE + """, timed AS (
  SELECT snapshot_id, policy, position, uid AS rule_uid,
         CAST(timezone('UTC', try_strptime(r ->> '$."meta-info"."last-modify-time"."iso-8601"',
                                           '%Y-%m-%dT%H:%M%z')) AS TIMESTAMP) AS last_modified,
         r ->> '$."meta-info"."last-modifier"' AS last_modifier
  FROM tree WHERE node_type = 'access-rule'
)
SELECT * FROM timed WHERE last_modified < TIMESTAMP '2023-01-01 00:00:00'
"""

PACKAGE_RULE_COUNTS_SQL = POLICY_CTE + """, per_policy AS (
  SELECT snapshot_id, policy,
         count(*) FILTER (WHERE node_type = 'access-rule') AS r,
         count(*) FILTER (WHERE node_type = 'access-section') AS s
  FROM tree GROUP BY ALL
),
stored AS (
  SELECT DISTINCT l.snapshot_id, l.layer_uid, p.policy
  FROM pol p JOIN layers l ON l.snapshot_id = p.snapshot_id AND l.layer = p.layer
),
pkg_layers AS (
  SELECT p.snapshot_id, p.uid, a.value ->> '$.uid' AS l_uid
  FROM packages p, json_each(p.doc, '$."access-layers"') a
  WHERE json_type(p.doc, '$."access-layers"') = 'ARRAY'
),
counted AS (
  SELECT k.snapshot_id, k.uid, count(*) AS n_layers,
         count(*) FILTER (WHERE st.policy IS NULL) AS n_missing,
         sum(pp.r) AS r, sum(pp.s) AS s
  FROM pkg_layers k
  LEFT JOIN stored st ON st.snapshot_id = k.snapshot_id AND st.layer_uid = k.l_uid
  LEFT JOIN per_policy pp ON pp.snapshot_id = k.snapshot_id AND pp.policy = st.policy
  GROUP BY ALL
)
SELECT p.snapshot_id, p.uid AS package_uid, p.doc ->> '$.name' AS package_name,
       CAST(coalesce(c.n_layers, 0) AS INTEGER) AS n_layers,
       CAST(coalesce(c.n_missing, 0) AS INTEGER) AS n_missing_layers,
       CAST(coalesce(c.r, 0) AS BIGINT) AS n_rules, CAST(coalesce(c.s, 0) AS BIGINT) AS n_sections
FROM packages p LEFT JOIN counted c ON c.snapshot_id = p.snapshot_id AND c.uid = p.uid
"""

# The catalog: the first item of each uid of a policy with its JSON text, name
# lists from embedded names or from the catalog item a bare uid names.
OBJECT_CATALOG_CTE = POLICY_CTE + """, ditems AS (
  SELECT rb.snapshot_id, rb.layer, rb.off, CAST(d.key AS BIGINT) AS pos,
         CAST(d.value AS VARCHAR) AS doc
  FROM rb, json_each(rb.body, '$."objects-dictionary"') d
),
firsts AS (
  SELECT m.snapshot_id, m.policy, m.uid, m.seq, m.name, m.type, d.doc
  FROM merged m
  JOIN names n ON n.snapshot_id = m.snapshot_id AND n.policy = m.policy AND n.uid = m.uid
              AND n.seq = m.seq
  JOIN ditems d ON d.snapshot_id = m.snapshot_id AND d.layer = m.layer AND d.off = m.off
               AND d.pos = m.pos
),
cat AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, policy ORDER BY seq) AS cseq
  FROM firsts
),
cat_elems AS (
  SELECT c.snapshot_id, c.policy, c.uid, f.field, CAST(e.key AS INTEGER) AS idx,
         CASE WHEN json_type(e.value) = 'OBJECT' THEN e.value ->> '$.name' END AS embedded,
         CASE WHEN json_type(e.value) <> 'OBJECT' THEN e.value ->> '$' END AS ref
  FROM cat c, (VALUES ('members'), ('tags'), ('groups')) f(field),
       json_each(c.doc, '$.' || f.field) e
  WHERE json_type(c.doc, '$.' || f.field) = 'ARRAY'
),
cat_elem_names AS (
  SELECT e.snapshot_id, e.policy, e.uid, e.field, e.idx,
         coalesce(e.embedded, k.name) AS n
  FROM cat_elems e
  LEFT JOIN cat k ON k.snapshot_id = e.snapshot_id AND k.policy = e.policy AND k.uid = e.ref
),
cat_lists AS (
  SELECT snapshot_id, policy, uid,
         list(n ORDER BY idx) FILTER (WHERE field = 'members' AND n IS NOT NULL) AS members,
         list(n ORDER BY idx) FILTER (WHERE field = 'tags' AND n IS NOT NULL) AS tags,
         list(n ORDER BY idx) FILTER (WHERE field = 'groups' AND n IS NOT NULL) AS groups
  FROM cat_elem_names GROUP BY ALL
),
catalog AS (
  SELECT c.snapshot_id, c.policy, c.uid, c.cseq AS seq, c.name, c.type,
         coalesce(l.members, []) AS members, coalesce(l.tags, []) AS tags,
         coalesce(l.groups, []) AS groups,
         c.doc ->> '$."meta-info".creator' AS creator,
         c.doc ->> '$."meta-info"."creation-time"."iso-8601"' AS creation_time,
         c.doc ->> '$."meta-info"."last-modifier"' AS last_modifier,
         c.doc ->> '$."meta-info"."last-modify-time"."iso-8601"' AS last_modify_time,
         c.doc ->> '$."meta-info"."validation-state"' AS validation_state
  FROM cat c LEFT JOIN cat_lists l USING (snapshot_id, policy, uid)
)
"""

OBJECT_CATALOG_SQL = OBJECT_CATALOG_CTE + """
SELECT * FROM catalog
"""

OBJECT_TYPES_SQL = OBJECT_CATALOG_CTE + """
SELECT snapshot_id, policy, type,
       CAST(row_number() OVER (PARTITION BY snapshot_id, policy ORDER BY min(seq)) AS INTEGER)
         AS rank,
       count(*) AS n_objects
FROM catalog GROUP BY snapshot_id, policy, type
"""


def _union_names(path: str) -> str:
    """A union-typed field of ``doc`` (text, one object or a list) as a name list."""
    return f"""CASE json_type(doc, '{path}')
      WHEN 'ARRAY' THEN list_transform(CAST(doc -> '{path}' AS JSON[]),
        lambda x: coalesce(x ->> '$.name',
                           CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' END))
      WHEN 'OBJECT' THEN [doc ->> '{path}.name']
      WHEN 'NULL' THEN NULL
      ELSE [doc ->> '{path}'] END"""


FLATTEN_EXCLUSION_GROUPS_SQL = OBJECT_CATALOG_CTE + f"""
SELECT snapshot_id, policy, uid, name, {_union_names('$.include')} AS include,
       {_union_names('$.except')} AS "except"
FROM cat WHERE type = 'group-with-exclusion'
"""

FLATTEN_ACCESS_ROLES_SQL = OBJECT_CATALOG_CTE + f"""
SELECT snapshot_id, policy, uid, {_union_names('$.networks')} AS networks,
       {_union_names('$.users')} AS users, {_union_names('$.machines')} AS machines,
       {_union_names('$."remote-access-client"')} AS remote_access_client
FROM cat WHERE type = 'access-role'
"""

FLATTEN_DATA_CENTERS_SQL = OBJECT_CATALOG_CTE + f"""
SELECT snapshot_id, policy, uid, name, {_union_names('$."data-centers"')} AS data_centers
FROM cat WHERE type = 'data-center-query'
"""

POPULATED_COLUMNS_SQL = OBJECT_CATALOG_CTE + """, counts AS (
  SELECT snapshot_id, policy, type,
         count(uid) AS c_uid, count(seq) AS c_seq, count(name) AS c_name,
         count(type) AS c_type, count(members) AS c_members, count(tags) AS c_tags,
         count(groups) AS c_groups, count(creator) AS c_creator,
         count(creation_time) AS c_creation_time, count(last_modifier) AS c_last_modifier,
         count(last_modify_time) AS c_last_modify_time,
         count(validation_state) AS c_validation_state
  FROM catalog GROUP BY snapshot_id, policy, type
),
long AS (
  UNPIVOT counts ON COLUMNS('^c_') INTO NAME column_name VALUE n_values
)
SELECT snapshot_id, policy, type, substr(column_name, 3) AS column_name,
       CAST(n_values AS BIGINT) AS n_values
FROM long WHERE n_values > 0
"""

# Layers that reach themselves through inline-layer links, by a depth-bounded
# recursive walk over the edges whose child layer is stored.
INLINE_LAYER_CYCLES_SQL = POLICY_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """, edges AS (
  SELECT DISTINCT n.snapshot_id, n.layer AS src, l.layer AS dst
  FROM nodes n
  JOIN layers l ON l.snapshot_id = n.snapshot_id AND l.layer_uid = n.r ->> '$."inline-layer"'
  WHERE n.node_type = 'access-rule'
),
bound AS (SELECT count(*) + 1 AS n FROM layers),
reach(snapshot_id, start, node, depth) AS (
  SELECT snapshot_id, src, dst, 1 FROM edges
  UNION
  SELECT r.snapshot_id, r.start, e.dst, r.depth + 1
  FROM reach r JOIN edges e ON e.snapshot_id = r.snapshot_id AND e.src = r.node
  WHERE r.depth < (SELECT n FROM bound) AND r.start <> r.node
)
SELECT snapshot_id, start AS layer, CAST(min(depth) AS INTEGER) AS cycle_length
FROM reach WHERE start = node
GROUP BY snapshot_id, start
"""

# Policy rows whose root rules mention 'audit' in name, comments or tag names,
# with the inline layers under them and their root headers, sizes recounted.
SEARCH_RULES_SQL = POLICY_CTE + """, located AS (
  SELECT rp.*, t.path, t.skey
  FROM report rp JOIN tree t USING (snapshot_id, policy, position)
),
hits AS (
  SELECT * FROM located
  WHERE depth = 0 AND node_type = 'access-rule'
    AND (contains(lower(rule_name), 'audit')
         OR coalesce(contains(lower(r ->> '$.comments'), 'audit'), false)
         OR coalesce(list_bool_or(list_transform(tags, lambda t: contains(lower(t), 'audit'))),
                     false))
),
under AS (
  SELECT l.* FROM located l
  WHERE l.depth > 0 AND EXISTS (SELECT 1 FROM hits h WHERE h.snapshot_id = l.snapshot_id
                                AND h.policy = l.policy AND h.path = l.path[1:3])
),
kept_sizes AS (
  SELECT snapshot_id, policy, skey, count(*) AS n FROM hits WHERE skey IS NOT NULL GROUP BY ALL
),
kept_heads AS (
  SELECT l.snapshot_id, l.policy, l.position, l.nr, l.rule_name, CAST(k.n AS INTEGER) AS size
  FROM located l JOIN kept_sizes k USING (snapshot_id, policy, skey)
  WHERE l.depth = 0 AND l.node_type = 'access-section'
)
SELECT snapshot_id, policy, position, nr, rule_name, section_size FROM hits
UNION ALL
SELECT snapshot_id, policy, position, nr, rule_name, section_size FROM under
UNION ALL
SELECT snapshot_id, policy, position, nr, rule_name, size FROM kept_heads
"""
