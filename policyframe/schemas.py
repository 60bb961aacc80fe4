"""Declared schemas of the stored API bodies.

Bodies are parsed with ``from_json`` against these DDL strings, so only the
fields a report needs are materialised. Nested parts whose shape varies
(objects of a listing, dictionary items) are declared ``STRING``: Spark then
keeps each element as its own JSON text, to be read again only where needed.
"""

# A stored API call.
RESPONSE = ("response_id BIGINT, snapshot_id STRING, command STRING, req_name STRING, "
            "req_offset BIGINT, req_limit INT, status INT, fetched_at TIMESTAMP, body STRING")

META_INFO = (
    "creator STRING, `last-modifier` STRING, `validation-state` STRING, "
    "`creation-time` STRUCT<`iso-8601`: STRING>, "
    "`last-modify-time` STRUCT<`iso-8601`: STRING>"
)

# One access rule, as sent in a rulebase page.
RULE_FIELDS = (
    "uid STRING, type STRING, name STRING, `rule-number` BIGINT, enabled BOOLEAN, "
    "comments STRING, `inline-layer` STRING, "
    "source ARRAY<STRING>, `source-negate` BOOLEAN, "
    "destination ARRAY<STRING>, `destination-negate` BOOLEAN, "
    "service ARRAY<STRING>, `service-negate` BOOLEAN, "
    "content ARRAY<STRING>, `content-negate` BOOLEAN, "
    "vpn ARRAY<STRING>, `time` ARRAY<STRING>, `install-on` ARRAY<STRING>, "
    "tags ARRAY<STRING>, action STRING, track STRUCT<type: STRING>, "
    "`custom-fields` STRUCT<`field-1`: STRING, `field-2`: STRING, `field-3`: STRING>, "
    f"`meta-info` STRUCT<{META_INFO}>"
)

# A top-level entry of a rulebase page: a rule, or a section holding rules.
ENTRY_FIELDS = f"{RULE_FIELDS}, rulebase ARRAY<STRUCT<{RULE_FIELDS}>>"

RULEBASE_PAGE = (
    "uid STRING, name STRING, `from` BIGINT, `to` BIGINT, total BIGINT, "
    f"rulebase ARRAY<STRUCT<{ENTRY_FIELDS}>>, `objects-dictionary` ARRAY<STRING>"
)

LISTING_PAGE = "`from` BIGINT, `to` BIGINT, total BIGINT, objects ARRAY<STRING>"

PACKAGE_LISTING = "`from` BIGINT, `to` BIGINT, total BIGINT, packages ARRAY<STRING>"

# Cursor fields shared by every paged answer, and the error shape.
CURSOR = "`from` BIGINT, `to` BIGINT, total BIGINT, code STRING, message STRING"

IDENTITY = "uid STRING, name STRING, type STRING"

# Fields of a listed object used by the reports. Embedded lists are kept as
# JSON text per element: a group member may be an object or a bare uid.
OBJECT_FIELDS = (
    "uid STRING, name STRING, type STRING, comments STRING, color STRING, icon STRING, "
    "groups ARRAY<STRING>, tags ARRAY<STRING>, members ARRAY<STRING>, "
    "`ipv4-address` STRING, `ipv6-address` STRING, "
    "subnet4 STRING, `mask-length4` INT, subnet6 STRING, `mask-length6` INT, "
    "port STRING, `match-for-any` BOOLEAN, `session-timeout` BIGINT, "
    "platform STRING, `os-name` STRING, version STRING, `sic-state` STRING, "
    f"`meta-info` STRUCT<{META_INFO}>"
)

LAYER_REF = "uid STRING, name STRING, domain STRUCT<uid: STRING, name: STRING>"

PACKAGE_FIELDS = (
    "uid STRING, name STRING, type STRING, comments STRING, "
    "domain STRUCT<uid: STRING, name: STRING>, "
    f"`access-layers` ARRAY<STRUCT<{LAYER_REF}>>, "
    f"`threat-layers` ARRAY<STRUCT<{LAYER_REF}>>, "
    "`https-inspection-layers` STRUCT<"
    "`inbound-https-layer`: STRUCT<uid: STRING, name: STRING>, "
    "`outbound-https-layer`: STRUCT<uid: STRING, name: STRING>>"
)
