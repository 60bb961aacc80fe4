"""Policy packages: the ``show-packages`` listing and ``show-package`` lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyframe import schemas

PACKAGE_COLUMNS = ["snapshot_id", "uid", "name", "type", "comments", "n_access_layers",
                   "n_threat_layers", "has_https", "from_lookup", "doc"]


def ingest_packages(responses: DataFrame) -> DataFrame:
    """One row per package per snapshot, with its JSON text in ``doc``.

    A ``show-package`` answer wins over the listing's copy; among several
    answers the newest (``fetched_at``, then ``response_id``) wins.
    """
    ok = responses.filter(F.col("status") == 200)
    listed = (ok.filter(F.col("command") == "show-packages")
              .select("snapshot_id", "fetched_at", "response_id",
                      F.explode(F.from_json("body", schemas.PACKAGE_LISTING)["packages"])
                      .alias("doc"),
                      F.lit(False).alias("from_lookup")))
    looked = (ok.filter(F.col("command") == "show-package")
              .select("snapshot_id", "fetched_at", "response_id", F.col("body").alias("doc"),
                      F.lit(True).alias("from_lookup")))
    both = listed.unionByName(looked).withColumn(
        "p", F.from_json("doc", schemas.PACKAGE_FIELDS)).filter(F.col("p.uid").isNotNull())
    order = F.struct("from_lookup", F.col("fetched_at").isNotNull(), "fetched_at",
                     "response_id")
    best = (both.groupBy("snapshot_id", F.col("p.uid").alias("uid"))
            .agg(F.max_by(F.struct("doc", "from_lookup", "p"), order).alias("b")))
    p = F.col("b.p")
    return best.select(
        "snapshot_id", "uid", p["name"].alias("name"), p["type"].alias("type"),
        p["comments"].alias("comments"),
        F.coalesce(F.size(p["access-layers"]), F.lit(0)).cast("int").alias("n_access_layers"),
        F.coalesce(F.size(p["threat-layers"]), F.lit(0)).cast("int").alias("n_threat_layers"),
        F.get_json_object("b.doc", "$.https-inspection-layers").isNotNull().alias("has_https"),
        F.col("b.from_lookup").alias("from_lookup"), F.col("b.doc").alias("doc"))


def with_fields(packages: DataFrame) -> DataFrame:
    """Adds ``p``: the package's fields parsed from ``doc``."""
    return packages.withColumn("p", F.from_json("doc", schemas.PACKAGE_FIELDS))
