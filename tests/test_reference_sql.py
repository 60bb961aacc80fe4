"""Each job against its reference SQL, run by DuckDB on the same stored tables."""

import pytest

from policyframe.plans import (catalog_jobs, fleet_jobs, fleet_sql, object_jobs, object_sql,
                               package_jobs, package_sql, policy_jobs, policy_sql)
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import scale_dir

CASES = {
    "ingest_object_pages": (object_jobs.ingest_object_pages, object_sql.INGEST_OBJECT_PAGES_SQL),
    "objects_of_kind": (object_jobs.objects_of_kind, object_sql.OBJECTS_OF_KIND_SQL),
    "audit_fields": (object_jobs.audit_fields, object_sql.AUDIT_FIELDS_SQL),
    "network_address": (object_jobs.network_address, object_sql.NETWORK_ADDRESS_SQL),
    "services_by_protocol": (object_jobs.services_by_protocol,
                             object_sql.SERVICES_BY_PROTOCOL_SQL),
    "duplicate_addresses": (object_jobs.duplicate_addresses, object_sql.DUPLICATE_ADDRESSES_SQL),
    "gateway_versions": (fleet_jobs.gateway_versions, object_sql.GATEWAY_VERSIONS_SQL),
    "fleet_inventory": (fleet_jobs.fleet_inventory, object_sql.FLEET_INVENTORY_SQL),
    "latest_objects": (fleet_jobs.latest_objects, object_sql.LATEST_OBJECTS_SQL),
    "object_changes": (fleet_jobs.object_changes, object_sql.OBJECT_CHANGES_SQL),
    "name_collisions": (object_jobs.name_collisions, object_sql.NAME_COLLISIONS_SQL),
    "policy_report": (policy_jobs.policy_report, policy_sql.POLICY_REPORT_SQL),
    "classify_rows": (policy_jobs.classify_rows, policy_sql.CLASSIFY_ROWS_SQL),
    "mark_negation": (policy_jobs.mark_negation, policy_sql.MARK_NEGATION_SQL),
    "resolve_rule_refs": (policy_jobs.resolve_rule_refs, policy_sql.RESOLVE_RULE_REFS_SQL),
    "resolve_action_track": (policy_jobs.resolve_action_track,
                             policy_sql.RESOLVE_ACTION_TRACK_SQL),
    "merge_dictionaries": (policy_jobs.merge_dictionaries, policy_sql.MERGE_DICTIONARIES_SQL),
    "dedup_dictionary": (policy_jobs.dedup_dictionary, policy_sql.DEDUP_DICTIONARY_SQL),
    "expand_inline_layers": (policy_jobs.expand_inline_layers,
                             policy_sql.EXPAND_INLINE_LAYERS_SQL),
    "permissive_rules": (policy_jobs.permissive_rules, policy_sql.PERMISSIVE_RULES_SQL),
    "policy_stats": (policy_jobs.policy_stats, policy_sql.POLICY_STATS_SQL),
    "section_sizes": (policy_jobs.section_sizes, policy_sql.SECTION_SIZES_SQL),
    "flatten_sections": (policy_jobs.flatten_sections, policy_sql.FLATTEN_SECTIONS_SQL),
    "ingest_packages": (package_jobs.ingest_packages, package_sql.INGEST_PACKAGES_SQL),
    "package_targets": (package_jobs.package_targets, package_sql.PACKAGE_TARGETS_SQL),
    "package_layers": (package_jobs.package_layers, package_sql.PACKAGE_LAYERS_SQL),
    "package_summary": (package_jobs.package_summary, package_sql.PACKAGE_SUMMARY_SQL),
    "error_responses": (fleet_jobs.error_responses, package_sql.ERROR_RESPONSES_SQL),
    "duplicate_responses": (fleet_jobs.duplicate_responses,
                            package_sql.DUPLICATE_RESPONSES_SQL),
    "page_coverage": (fleet_jobs.page_coverage, package_sql.PAGE_COVERAGE_SQL),
    "ingest_rulebase_pages": (policy_jobs.ingest_rulebase_pages,
                              policy_sql.INGEST_RULEBASE_PAGES_SQL),
    "dictionary_name_conflicts": (policy_jobs.dictionary_name_conflicts,
                                  policy_sql.DICTIONARY_NAME_CONFLICTS_SQL),
    "inline_layer_graph": (policy_jobs.inline_layer_graph, policy_sql.INLINE_LAYER_GRAPH_SQL),
    "unresolved_references": (policy_jobs.unresolved_references,
                              policy_sql.UNRESOLVED_REFERENCES_SQL),
    "stale_rules": (policy_jobs.stale_rules, policy_sql.STALE_RULES_SQL),
    "package_rule_counts": (policy_jobs.package_rule_counts, policy_sql.PACKAGE_RULE_COUNTS_SQL),
    "name_lists": (object_jobs.name_lists, object_sql.NAME_LISTS_SQL),
    "search_objects": (object_jobs.search_objects, object_sql.SEARCH_OBJECTS_SQL),
    "updatable_content": (object_jobs.updatable_content, object_sql.UPDATABLE_CONTENT_SQL),
    "resolve_members": (object_jobs.resolve_members, object_sql.RESOLVE_MEMBERS_SQL),
    "empty_groups": (object_jobs.empty_groups, object_sql.EMPTY_GROUPS_SQL),
    "lookup_by_name": (object_jobs.lookup_by_name, object_sql.LOOKUP_BY_NAME_SQL),
    "object_history": (fleet_jobs.object_history, fleet_sql.OBJECT_HISTORY_SQL),
    "cross_server_conflicts": (fleet_jobs.cross_server_conflicts,
                               fleet_sql.CROSS_SERVER_CONFLICTS_SQL),
    "snapshot_summary": (fleet_jobs.snapshot_summary, fleet_sql.SNAPSHOT_SUMMARY_SQL),
    "rule_changes": (fleet_jobs.rule_changes, fleet_sql.RULE_CHANGES_SQL),
    "rule_content_changes": (fleet_jobs.rule_content_changes, fleet_sql.RULE_CONTENT_CHANGES_SQL),
    "admin_activity": (fleet_jobs.admin_activity, fleet_sql.ADMIN_ACTIVITY_SQL),
    "objects_by_tag": (fleet_jobs.objects_by_tag, fleet_sql.OBJECTS_BY_TAG_SQL),
    "rules_per_target": (fleet_jobs.rules_per_target, fleet_sql.RULES_PER_TARGET_SQL),
    "group_membership": (object_jobs.group_membership, fleet_sql.GROUP_MEMBERSHIP_SQL),
    "object_report": (object_jobs.object_report, fleet_sql.OBJECT_REPORT_SQL),
    "unused_objects": (object_jobs.unused_objects, fleet_sql.UNUSED_OBJECTS_SQL),
    "object_rule_usage": (object_jobs.object_rule_usage, fleet_sql.OBJECT_RULE_USAGE_SQL),
    "object_catalog": (catalog_jobs.object_catalog, policy_sql.OBJECT_CATALOG_SQL),
    "object_types": (catalog_jobs.object_types, policy_sql.OBJECT_TYPES_SQL),
    "flatten_exclusion_groups": (catalog_jobs.flatten_exclusion_groups,
                                 policy_sql.FLATTEN_EXCLUSION_GROUPS_SQL),
    "flatten_access_roles": (catalog_jobs.flatten_access_roles,
                             policy_sql.FLATTEN_ACCESS_ROLES_SQL),
    "flatten_data_centers": (catalog_jobs.flatten_data_centers,
                             policy_sql.FLATTEN_DATA_CENTERS_SQL),
    "populated_columns": (catalog_jobs.populated_columns, policy_sql.POPULATED_COLUMNS_SQL),
    "transitive_group_members": (object_jobs.transitive_group_members,
                                 fleet_sql.TRANSITIVE_GROUP_MEMBERS_SQL),
    "inline_layer_cycles": (policy_jobs.inline_layer_cycles, policy_sql.INLINE_LAYER_CYCLES_SQL),
    "render_cells": (object_jobs.render_cells, fleet_sql.RENDER_CELLS_SQL),
    "search_rules": (policy_jobs.search_rules, policy_sql.SEARCH_RULES_SQL),
    "discover_fields": (object_jobs.discover_fields, object_sql.DISCOVER_FIELDS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    folder = scale_dir(scale)
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, folder))
    want = rows_of_sql(duck(folder), sql)
    assert got == want, diff(got, want)
