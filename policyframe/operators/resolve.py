"""Replacing a rule's UIDs by names from its policy's dictionary.

All references of all rules are exploded once, joined once to the policy's
first dictionary items on (snapshot, policy, uid), and gathered back per rule
in list order. A hot uid (``Any`` in every rule of a large policy) makes one
join key large; AQE's skew handling splits that partition of the rule side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.operators.tree import TREE_KEY

# Report column → rule field holding a list of UIDs.
LIST_FIELDS = {
    "source": "source",
    "destination": "destination",
    "service": "service",
    "content": "content",
    "vpn": "vpn",
    "time": "time",
    "install_on": "install-on",
    "tags": "tags",
}

ROW_KEY = [*TREE_KEY, "position"]


def references(rules: DataFrame) -> DataFrame:
    """One row per reference of a rule: field, 0-based list position and uid.

    ``action`` and ``track`` are single references at list position 0.
    """
    lists = [F.struct(F.lit(out).alias("field"), F.col(f"rule.`{src}`").alias("uids"))
             for out, src in LIST_FIELDS.items()]
    singles = [
        F.struct(F.lit("action").alias("field"),
                 F.when(F.col("rule.action").isNotNull(), F.array("rule.action")).alias("uids")),
        F.struct(F.lit("track").alias("field"),
                 F.when(F.col("rule.track.type").isNotNull(), F.array("rule.track.type"))
                 .alias("uids")),
    ]
    fields = rules.select(*ROW_KEY, F.explode(F.array(*lists, *singles)).alias("f"))
    return fields.select(*ROW_KEY, F.col("f.field").alias("field"),
                         F.posexplode("f.uids").alias("list_pos", "uid"))


def gather(rules: DataFrame, names: DataFrame) -> DataFrame:
    """Per rule row with at least one reference: ``refs``, its references as
    (field, list position, name) in order; ``name`` is null for an unknown uid.
    ``n_unresolved`` counts the unknown uids of the eight lists.

    ``names`` has snapshot_id, policy, uid, name.
    """
    refs = references(rules).join(names.select(*TREE_KEY, "uid", "name", F.lit(True).alias("known")),
                                  [*TREE_KEY, "uid"], "left")
    return refs.groupBy(*ROW_KEY).agg(
        F.array_sort(F.collect_list(F.struct("field", "list_pos", "name"))).alias("refs"),
        F.count_if(F.col("known").isNull() & F.col("field").isin(*LIST_FIELDS)).alias("n_unresolved"))


def named_columns(gathered: DataFrame) -> dict[str, Column]:
    """The eight name lists (unknown UIDs dropped) and the action and track names,
    read from a row joined to ``gathered``; a row without references gets empty
    lists and null names."""
    refs = F.coalesce("refs", F.array().cast(gathered.schema["refs"].dataType))

    def names_of(field: str) -> Column:
        kept = F.filter(refs, lambda x: (x["field"] == field) & x["name"].isNotNull())
        return F.transform(kept, lambda x: x["name"])

    def single(field: str) -> Column:
        return F.try_element_at(names_of(field), F.lit(1))

    return {**{f: names_of(f) for f in LIST_FIELDS},
            "action": single("action"), "track": single("track")}


def resolve(rules: DataFrame, names: DataFrame) -> DataFrame:
    """Per rule row: each list field as names in order (unknown UIDs dropped), and the
    action and track names (null when empty or unknown).

    ``names`` has snapshot_id, policy, uid, name. Rows with no reference at
    all still get a row, with empty lists.
    """
    gathered = gather(rules, names)
    out = rules.select(*ROW_KEY).join(gathered, ROW_KEY, "left")
    return out.select(*ROW_KEY, *[c.alias(n) for n, c in named_columns(gathered).items()])


def unresolved(rules: DataFrame, names: DataFrame) -> DataFrame:
    """References of rules whose uid has no dictionary item in the policy."""
    refs = references(rules)
    return refs.join(names.select(*TREE_KEY, "uid"), [*TREE_KEY, "uid"], "left_anti")
