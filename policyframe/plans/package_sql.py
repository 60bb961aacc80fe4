"""Reference SQL (DuckDB dialect) of the package and response-health reports, over
the stored tables registered as views under their own names. Tests run each
statement and the Spark job on the same tables and compare the rows."""

# One row per package per snapshot: a show-package answer wins over the
# listing's copy; among several, the newest by fetch time, then response id.
PACKAGES_CTE = """
WITH ok AS (
  SELECT * FROM package_responses WHERE status = 200 AND json_valid(body)
),
candidates AS (
  SELECT ok.snapshot_id, ok.fetched_at, ok.response_id, CAST(e.value AS VARCHAR) AS doc,
         false AS from_lookup
  FROM ok, json_each(ok.body, '$.packages') e
  WHERE ok.command = 'show-packages' AND json_type(ok.body, '$.packages') = 'ARRAY'
  UNION ALL
  SELECT snapshot_id, fetched_at, response_id, body AS doc, true AS from_lookup
  FROM ok WHERE command = 'show-package'
),
packages AS (
  SELECT snapshot_id, doc ->> '$.uid' AS uid, doc, from_lookup
  FROM candidates
  WHERE doc ->> '$.uid' IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY snapshot_id, doc ->> '$.uid'
    ORDER BY from_lookup DESC, fetched_at IS NOT NULL DESC, fetched_at DESC,
             response_id DESC) = 1
)
"""

# Installation targets read as a union: text, one object, or a list.
_TARGETS = """CASE json_type(doc, '$."installation-targets"')
      WHEN 'VARCHAR' THEN [doc ->> '$."installation-targets"']
      WHEN 'OBJECT' THEN [doc ->> '$."installation-targets".name']
      WHEN 'ARRAY' THEN list_transform(
        CAST(doc -> '$."installation-targets"' AS JSON[]),
        lambda x: coalesce(x ->> '$.name',
                           CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' END))
      END"""

INGEST_PACKAGES_SQL = PACKAGES_CTE + """
SELECT snapshot_id, uid, doc ->> '$.name' AS name, doc ->> '$.type' AS type,
       doc ->> '$.comments' AS comments,
       CAST(CASE WHEN json_type(doc, '$."access-layers"') = 'ARRAY'
                 THEN json_array_length(doc, '$."access-layers"') ELSE 0 END AS INTEGER)
         AS n_access_layers,
       CAST(CASE WHEN json_type(doc, '$."threat-layers"') = 'ARRAY'
                 THEN json_array_length(doc, '$."threat-layers"') ELSE 0 END AS INTEGER)
         AS n_threat_layers,
       coalesce(json_type(doc, '$."https-inspection-layers"') <> 'NULL', false) AS has_https,
       from_lookup
FROM packages
"""

PACKAGE_TARGETS_SQL = PACKAGES_CTE + f"""
SELECT snapshot_id, uid, doc ->> '$.name' AS name, doc ->> '$.type' AS type,
       doc ->> '$.domain.name' AS domain_name, {_TARGETS} AS targets
FROM packages
"""

# One row per layer a package uses: access and threat layers by 1-based
# position, and the two HTTPS inspection layers at position 1.
PACKAGE_LAYERS_CTE = PACKAGES_CTE + """,
layers AS (
  SELECT p.snapshot_id, p.uid AS package_uid, 'access' AS role,
         CAST(e.key AS INTEGER) + 1 AS position,
         e.value ->> '$.name' AS layer_name, e.value ->> '$.uid' AS layer_uid,
         e.value ->> '$.domain.name' AS domain_name, e.value ->> '$.domain.uid' AS domain_uid
  FROM packages p, json_each(p.doc, '$."access-layers"') e
  WHERE json_type(p.doc, '$."access-layers"') = 'ARRAY'
  UNION ALL
  SELECT p.snapshot_id, p.uid, 'threat', CAST(e.key AS INTEGER) + 1,
         e.value ->> '$.name', e.value ->> '$.uid',
         e.value ->> '$.domain.name', e.value ->> '$.domain.uid'
  FROM packages p, json_each(p.doc, '$."threat-layers"') e
  WHERE json_type(p.doc, '$."threat-layers"') = 'ARRAY'
  UNION ALL
  SELECT snapshot_id, uid, 'https-inbound', 1,
         doc ->> '$."https-inspection-layers"."inbound-https-layer".name',
         doc ->> '$."https-inspection-layers"."inbound-https-layer".uid',
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM packages
  WHERE json_type(doc, '$."https-inspection-layers"."inbound-https-layer"') = 'OBJECT'
  UNION ALL
  SELECT snapshot_id, uid, 'https-outbound', 1,
         doc ->> '$."https-inspection-layers"."outbound-https-layer".name',
         doc ->> '$."https-inspection-layers"."outbound-https-layer".uid',
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM packages
  WHERE json_type(doc, '$."https-inspection-layers"."outbound-https-layer"') = 'OBJECT'
)
"""

PACKAGE_LAYERS_SQL = PACKAGE_LAYERS_CTE + """
SELECT snapshot_id, package_uid, role, position, layer_name, layer_uid, domain_name,
       domain_uid
FROM layers
"""

PACKAGE_SUMMARY_SQL = PACKAGE_LAYERS_CTE + f"""
SELECT l.snapshot_id, l.package_uid, p.doc ->> '$.name' AS package_name,
       p.doc ->> '$.domain.name' AS domain_name,
       {_TARGETS.replace("doc", "p.doc")} AS targets,
       l.role, l.position, l.layer_name, l.layer_uid
FROM layers l JOIN packages p ON p.snapshot_id = l.snapshot_id AND p.uid = l.package_uid
"""

# The three response tables as one, with the table's name.
RESPONSES_CTE = """
WITH resp AS (
  SELECT 'object_responses' AS "table", * FROM object_responses
  UNION ALL
  SELECT 'rulebase_responses', * FROM rulebase_responses
  UNION ALL
  SELECT 'package_responses', * FROM package_responses
)
"""

ERROR_RESPONSES_SQL = RESPONSES_CTE + """,
good AS (
  SELECT DISTINCT "table", snapshot_id, command, req_name, coalesce(req_offset, 0) AS off
  FROM resp WHERE status = 200
)
SELECT DISTINCT r."table", r.response_id, r.snapshot_id, r.command, r.req_name, r.status,
       CASE WHEN json_valid(r.body) AND json_type(r.body) = 'OBJECT'
            THEN r.body ->> '$.code' END AS code,
       g."table" IS NOT NULL AS retried
FROM resp r
LEFT JOIN good g
  ON g."table" = r."table" AND g.snapshot_id = r.snapshot_id AND g.command = r.command
 AND g.req_name IS NOT DISTINCT FROM r.req_name AND g.off = coalesce(r.req_offset, 0)
WHERE r.status <> 200 OR r.body IS NULL OR NOT json_valid(r.body)
   OR json_type(r.body) <> 'OBJECT'
"""

DUPLICATE_RESPONSES_SQL = RESPONSES_CTE + """
SELECT "table", snapshot_id, command, req_name, coalesce(req_offset, 0) AS req_offset,
       CAST(count(*) AS INTEGER) AS copies, CAST(count(DISTINCT body) AS INTEGER)
         AS distinct_bodies,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM resp
WHERE status = 200
GROUP BY "table", snapshot_id, command, req_name, coalesce(req_offset, 0)
HAVING count(*) >= 2
"""

# Page coverage written the direct way: order each listing's pages by offset
# and compare every page with the one before it.
PAGE_COVERAGE_CTE = RESPONSES_CTE + """,
req AS (
  SELECT snapshot_id, command, req_name, coalesce(req_offset, 0) AS off, status, fetched_at,
         response_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN TRY_CAST(body ->> '$.total' AS BIGINT) END AS total,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN TRY_CAST(body ->> '$.to' AS BIGINT) END AS "to"
  FROM resp
  WHERE command NOT IN ('show-host', 'show-network', 'show-group', 'show-simple-gateway',
                        'show-simple-cluster', 'show-package')
),
considered AS (
  SELECT *, status = 200 AND total IS NOT NULL AS good FROM req
  WHERE status <> 200 OR total IS NOT NULL
),
per_req AS (
  SELECT snapshot_id, command, req_name, off, bool_or(good) AS ok,
         max(CASE WHEN good THEN total END) AS total
  FROM considered GROUP BY ALL
),
newest AS (
  SELECT snapshot_id, command, req_name, off, "to"
  FROM considered WHERE good
  QUALIFY row_number() OVER (
    PARTITION BY snapshot_id, command, req_name, off
    ORDER BY fetched_at IS NOT NULL DESC, fetched_at DESC, response_id DESC) = 1
),
pages AS (
  SELECT n.*, lag(n."to") OVER w AS prev_to, row_number() OVER w AS k
  FROM newest n
  WINDOW w AS (PARTITION BY snapshot_id, command, req_name ORDER BY off)
),
chain AS (
  SELECT snapshot_id, command, req_name,
         bool_and(CASE WHEN k = 1 THEN off = 0 ELSE off = prev_to END) AS linked,
         arg_max("to", off) AS last_to, count(*) AS n_pages, sum("to" - off) AS n_items
  FROM pages GROUP BY ALL
),
listing AS (
  SELECT snapshot_id, command, req_name, bool_or(NOT ok) AS failed, max(total) AS total
  FROM per_req GROUP BY ALL
),
coverage AS (
  SELECT l.snapshot_id, l.command, l.req_name,
         CASE WHEN l.failed THEN 'failed'
              WHEN l.total = 0 THEN 'empty'
              WHEN c.linked AND c.last_to = l.total THEN 'complete'
              ELSE 'incomplete' END AS status,
         CAST(coalesce(c.n_pages, 0) AS INTEGER) AS n_pages,
         CAST(coalesce(c.n_items, 0) AS BIGINT) AS n_items, l.total
  FROM listing l
  LEFT JOIN chain c
    ON c.snapshot_id = l.snapshot_id AND c.command = l.command
   AND c.req_name IS NOT DISTINCT FROM l.req_name
)
"""

PAGE_COVERAGE_SQL = PAGE_COVERAGE_CTE + """
SELECT snapshot_id, command, req_name, status, n_pages, n_items, total FROM coverage
"""
