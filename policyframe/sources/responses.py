"""Stored responses: reading, copy selection, quarantine and page coverage.

A stored response is one API call: the request (command, name, page offset)
and the answer (HTTP status and JSON body). The collector may store the same
call twice (same ``response_id``) or fetch a page again later (new id). Every
report counts one copy per request: the newest answer, by ``fetched_at`` and
then ``response_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe import schemas
from policyframe.session import checkpoint_dir

RESPONSE_TABLES = ("object_responses", "rulebase_responses", "package_responses")

# Commands that fetch one object by name; all other commands are paged.
LOOKUP_COMMANDS = (
    "show-host", "show-network", "show-group", "show-simple-gateway",
    "show-simple-cluster", "show-package",
)

# Up to this many short rows (some ten megabytes) are broadcast.
BROADCAST_ROWS = 100_000

REQUEST_COLUMNS = ("snapshot_id", "command", "req_name", "req_offset")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, as Parquet under ``tables_dir``; responses have a declared schema."""
    reader = spark.read.schema(schemas.RESPONSE) if name.endswith("_responses") else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def page_offset() -> Column:
    """The page offset asked for; a first page often stores none."""
    return F.coalesce(F.col("req_offset"), F.lit(0)).cast("bigint")


def newest_order() -> Column:
    """Orders copies of one request: a known fetch time first, then later, then higher id."""
    return F.struct(
        F.col("fetched_at").isNotNull(), F.col("fetched_at"), F.col("response_id")
    )


def sized(df: DataFrame) -> DataFrame:
    """``df`` written once and counted: broadcast where that is safe, else joined by key."""
    checkpoint_dir(df.sparkSession)
    written = df.checkpoint()
    return F.broadcast(written) if written.count() <= BROADCAST_ROWS else written


def one_copy_per_request(responses: DataFrame, keys: list[str], parse: Callable[[DataFrame], DataFrame],
                         columns: list[str]) -> DataFrame:
    """The newest copy of each request that ``parse`` keeps, as ``keys`` and ``columns``.

    ``parse`` adds the columns and drops answers it can't use. Most requests are
    stored once. Which ones aren't is found from the keys alone, without reading
    a body; only the bodies of those are shuffled to be compared, by an
    aggregation that never buffers a request's copies. All others are parsed
    where they are read.
    """
    same = [F.col(c).eqNullSafe(F.col(f"_again_{c}")) for c in keys]
    again = sized(responses.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                  .select(*[F.col(c).alias(f"_again_{c}") for c in keys]))
    once = parse(responses.join(again, same, "left_anti")).select(*keys, *columns)
    newest = F.max_by(F.struct(*columns), newest_order()).alias("_newest")
    several = parse(responses.join(again, same, "left_semi")).groupBy(*keys).agg(newest)
    return once.unionByName(several.select(*keys, "_newest.*"))


def set_aside(responses: DataFrame) -> DataFrame:
    """Responses that failed or whose body isn't a JSON object."""
    readable = F.coalesce(F.json_object_keys("body").isNotNull(), F.lit(False))
    return responses.where((F.col("status") != 200) | ~readable)


def all_responses(spark: SparkSession, tables_dir: str,
                  columns: tuple[str, ...] = ("response_id", *REQUEST_COLUMNS, "status",
                                              "fetched_at", "body"),
                  tables: tuple[str, ...] = RESPONSE_TABLES) -> DataFrame:
    """The response tables as one, with the source table's name in ``table``."""
    parts = [
        read_table(spark, tables_dir, t).select(F.lit(t).alias("table"), *columns)
        for t in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def error_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: responses that failed or whose body is not a JSON object.

    ``code`` is the server's error code when the body is an object, and
    ``retried`` tells whether the same request also has a 200 answer.
    """
    resp = all_responses(spark, tables_dir).withColumn("req_offset", page_offset())
    is_object = F.json_object_keys("body").isNotNull()
    bad = resp.filter((F.col("status") != 200) | ~F.coalesce(is_object, F.lit(False)))
    bad = bad.select(
        "table", "response_id", "snapshot_id", "command", "req_name", "req_offset", "status",
        F.when(is_object, F.get_json_object("body", "$.code")).alias("code"),
    )
    ok = (resp.filter(F.col("status") == 200)
          .select("table", "snapshot_id", "command", "req_name", "req_offset")
          .distinct()
          .withColumn("retried", F.lit(True)))
    keys = ["table", "snapshot_id", "command", "req_name", "req_offset"]
    joined = bad.join(ok, on=[bad[k].eqNullSafe(ok[k]) for k in keys], how="left")
    return (joined.select(
        bad["table"], bad["response_id"], bad["snapshot_id"], bad["command"], bad["req_name"],
        bad["status"], bad["code"], F.coalesce(ok["retried"], F.lit(False)).alias("retried"))
        .dropDuplicates(["table", "response_id"]))


def duplicate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests answered with 200 more than once, and whether the copies agree.

    Bodies are compared by SHA-256 digest so that only 32 bytes per row reach
    the shuffle instead of the body text.
    """
    resp = (all_responses(spark, tables_dir)
            .filter(F.col("status") == 200)
            .withColumn("req_offset", page_offset()))
    return (resp.groupBy("table", "snapshot_id", "command", "req_name", "req_offset")
            .agg(F.count(F.lit(1)).cast("int").alias("copies"),
                 F.count_distinct(F.sha2("body", 256)).cast("int").alias("distinct_bodies"),
                 F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched"))
            .filter(F.col("copies") >= 2))


def listing_pages(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = RESPONSE_TABLES) -> DataFrame:
    """Paged requests of the response tables with their cursors, one row per request.

    ``ok`` tells whether the request has a 200 answer with cursors, ``failed``
    that it has no 200 answer at all; ``to`` is that of its newest answer with
    cursors and ``total`` the largest any answer gave.
    """
    resp = (all_responses(spark, tables_dir, tables=tables)
            .filter(~F.col("command").isin(*LOOKUP_COMMANDS))
            .select("snapshot_id", "command", "req_name", page_offset().alias("req_offset"),
                    "status", "fetched_at", "response_id",
                    F.from_json("body", schemas.CURSOR).alias("page")))
    has_cursor = (F.col("status") == 200) & F.col("page.total").isNotNull()
    ordering = F.when(has_cursor, newest_order())
    return (resp
            .groupBy("snapshot_id", "command", "req_name", "req_offset")
            .agg(F.max(has_cursor).alias("ok"), (F.max(F.col("status") == 200) == F.lit(False)).alias("failed"),
                 F.max((F.col("status") != 200) | F.col("page.total").isNotNull()).alias("paged"),
                 F.max_by(F.col("page.to"), ordering).alias("to"),
                 F.max(F.when(has_cursor, F.col("page.total"))).alias("total"))
            .filter("paged").drop("paged"))


def page_coverage(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = RESPONSE_TABLES) -> DataFrame:
    """One status per listing: failed, empty, incomplete or complete.

    A listing is complete when its pages, in offset order, start at 0, each
    start where the previous ended, and the last ends at ``total``. The check
    is written without ordering the pages of a listing: exactly one page (the
    last) may lack another page starting at its ``to`` (an equi-join on page
    keys), the first starts at 0, and the lengths add up to the last ``to``.
    Pages that chain from 0 and cover the span with no length to spare can
    only form the ordered chain, so the result is the same, and no listing is
    ever gathered into a single task.
    """
    pages = listing_pages(spark, tables_dir, tables)
    listing = ["snapshot_id", "command", "req_name"]
    good = pages.filter("ok")
    starts = good.select(*listing, F.col("req_offset").alias("next_offset")).withColumn(
        "has_next", F.lit(True))
    linked = good.join(
        starts,
        on=[good[k].eqNullSafe(starts[k]) for k in listing]
        + [good["to"] == starts["next_offset"], good["req_offset"] != starts["next_offset"]],
        how="left",
    ).select(good["*"], F.coalesce(starts["has_next"], F.lit(False)).alias("has_next"))
    per_page = linked.select(
        *listing, "req_offset", "to", "total", "has_next", "ok", "failed")
    without = pages.filter(~F.col("ok")).select(
        *listing, "req_offset", F.lit(None).cast("bigint").alias("to"),
        F.lit(None).cast("bigint").alias("total"), F.lit(False).alias("has_next"),
        "ok", "failed")
    rows = per_page.unionByName(without)
    agg = rows.groupBy(*listing).agg(
        F.max("failed").alias("failed"),
        F.count_if("ok").cast("int").alias("n_pages"),
        F.sum(F.when(F.col("ok"), F.col("to") - F.col("req_offset"))).alias("n_items"),
        F.max("total").alias("total"),
        F.min(F.when(F.col("ok"), F.col("req_offset"))).alias("first_offset"),
        F.max_by(F.col("to"), F.when(F.col("ok"), F.col("req_offset"))).alias("last_to"),
        F.count_if(F.col("ok") & ~F.col("has_next")).alias("n_unlinked"),
    )
    chained = (
        (F.col("first_offset") == 0)
        & (F.col("last_to") == F.col("total"))
        & (F.col("n_items") == F.col("last_to"))
        & (F.col("n_unlinked") == 1)
    )
    status = (F.when(F.col("failed"), "failed")
              .when(F.col("total") == 0, "empty")
              .when(chained, "complete")
              .otherwise("incomplete"))
    return agg.select(*listing, status.alias("status"), "n_pages",
                      F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"), "total")
