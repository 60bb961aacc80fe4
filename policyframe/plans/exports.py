"""Exports: policy and object reports as CSV, policy bundles as datasets, and the
incremental jobs that keep exports and the objects table current across runs.

Unless a folder is given, output goes under the session's checkpoint folder
(``spark.checkpoint.dir``), in a subfolder named for the job and the input.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.functions.columns import text_cell
from policyframe.operators import catalog, membership, report, views
from policyframe.operators.objects import listed, normalise_kind, search_objects
from policyframe.operators.tree import TREE_KEY
from policyframe.plans.inputs import Inputs
from policyframe.plans.object_jobs import report_of
from policyframe.plans.policy_jobs import incomplete_layers
from policyframe.session import checkpoint_dir, job_dir
from policyframe.sinks import csv as csv_sink
from policyframe.sinks.tables import read_if_exists, read_snapshots, replace_snapshots, write_table
from policyframe.sources import objects as obj
from policyframe.sources.responses import all_responses, read_table, sized

POLICY_COLUMNS = ["position", "nr", "row_class", "rule_uid", "rule_name", "enabled", "source",
                  "destination", "service", "action", "section_size"]


def output_dir(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    place = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{job_dir(spark, job)}/{tag}"


def as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Typed report columns → CSV text cells (keys left as they are)."""
    types = dict(df.dtypes)
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, *[text_cell(F.col(c), types[c]).alias(c) for c in columns])


def _round_trip(written: DataFrame, expected: DataFrame) -> None:
    """Fails when the cells read back differ from the cells that were written.

    Rows are compared by SHA-256 digest, so that only 32 bytes of each reach the shuffle.
    """
    def digested(rows: DataFrame, times: int) -> DataFrame:
        cells = F.to_json(F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in expected.columns]))
        return rows.select(F.unhex(F.sha2(cells, 256)).alias("row"), F.lit(times).alias("times"))

    both = digested(written, 1).union(digested(expected, -1))
    if not both.groupBy("row").agg(F.sum("times").alias("times")).where("times != 0").isEmpty():
        raise RuntimeError("CSV round trip changed some cells")


def policy_text(inp: Inputs) -> DataFrame:
    """The policy report of every snapshot and policy as CSV text cells."""
    return as_text(report.policy_report(inp.table_rows), POLICY_COLUMNS)


def write_policy_csv(text: DataFrame, path: str) -> DataFrame:
    """Writes one CSV folder per snapshot and policy, checks the round trip and returns
    the records per policy read back from the files.

    The cells are written and then compared, so they are kept rather than built twice."""
    checkpoint_dir(text.sparkSession)
    text = text.checkpoint()
    # Positions are numbers written as text: shorter ones come first.
    csv_sink.write_partitioned_csv(text, path, TREE_KEY, [F.length("position"), "position"])
    back = csv_sink.read_partitioned_csv(text.sparkSession, path, POLICY_COLUMNS, TREE_KEY)
    _round_trip(back, text.select(*TREE_KEY, *POLICY_COLUMNS))
    return back.groupBy(*TREE_KEY).agg(F.count(F.lit(1)).alias("records"))


def export_policy_csv(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Writes every policy table as CSV in document order; returns records per file."""
    path = output_dir(spark, "export_policy_csv", tables_dir, out_dir)
    return write_policy_csv(policy_text(Inputs(spark, tables_dir)), path)


OBJECT_TEXT_COLUMNS = [c for c in views.REPORT_COLUMNS if c != "snapshot_id"]


def export_objects_csv(spark: SparkSession, tables_dir: str, kind: str = "host",
                       out_dir: str | None = None) -> DataFrame:
    """Writes the object report of ``kind`` as one CSV per snapshot; returns records."""
    path = output_dir(spark, f"export_objects_csv_{kind}", tables_dir, out_dir)
    rep = report_of(Inputs(spark, tables_dir), kind)
    text = as_text(rep.select(*views.REPORT_COLUMNS, "offset", "pos"), OBJECT_TEXT_COLUMNS)
    csv_sink.write_partitioned_csv(text.drop("offset", "pos"), path, ["snapshot_id"], ["uid"])
    back = csv_sink.read_partitioned_csv(spark, path, OBJECT_TEXT_COLUMNS, ["snapshot_id"])
    _round_trip(back, text.select("snapshot_id", *OBJECT_TEXT_COLUMNS))
    return back.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("records"))


def column_widths(spark: SparkSession, tables_dir: str, pad: int = 5) -> DataFrame:
    """Per policy and report column: the longest line of any cell or the header, + pad."""
    text = policy_text(Inputs(spark, tables_dir))
    widths = text.groupBy(*TREE_KEY).agg(*[
        F.max(F.array_max(F.transform(F.split(F.col(c), "\n"), lambda s: F.length(s))))
        .alias(c) for c in POLICY_COLUMNS])
    long = widths.unpivot(TREE_KEY, POLICY_COLUMNS, "column_name", "w")
    header = F.length(F.col("column_name"))
    return long.select(*TREE_KEY, "column_name",
                       (F.greatest(F.coalesce("w", F.lit(0)), header) + F.lit(pad))
                       .cast("int").alias("width"))


BUNDLE_KEY = [*TREE_KEY, "dataset"]


def _bundle_rows(inp: Inputs) -> DataFrame:
    """All rows of a bundle with their ``dataset`` and the columns that it shows (``shown``).

    ``at`` is the row's place in the dataset. The catalog is built once.
    """
    cols = [c for c in catalog.CATALOG_COLUMNS if c not in TREE_KEY]
    cat = inp.keep(catalog.object_catalog(inp.catalog_items).select(*catalog.CATALOG_COLUMNS))
    everything = cat.withColumn("dataset", F.lit("all_objects")).withColumn("shown", F.array(*map(F.lit, cols)))
    sets = catalog.populated_columns(cat, cols).groupBy(
        *TREE_KEY, F.coalesce("type", F.lit("untyped")).alias("dataset")).agg(
        F.array_sort(F.collect_set("column_name")).alias("shown"))
    typed = cat.withColumn("dataset", F.coalesce("type", F.lit("untyped"))).join(sets, BUNDLE_KEY)
    policy = report.policy_report(inp.table_rows).withColumn("dataset", F.lit("policy")).withColumn(
        "shown", F.array(*map(F.lit, POLICY_COLUMNS)))
    return (policy.withColumn("at", F.col("position").cast("bigint"))
            .unionByName(everything.unionByName(typed).withColumn("at", F.col("seq")), allowMissingColumns=True))


def export_bundle(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  fmt: str = "csv") -> DataFrame:
    """Writes per snapshot and policy the datasets ``policy``, ``all_objects`` and one per
    object type holding only its populated columns, under ``dataset=<name>`` folders.

    CSV files are written in one pass, each with its own columns. A Parquet writer has one
    schema, so ``fmt="parquet"`` takes a pass per distinct set of columns (only these sets
    are collected, never rows).
    """
    path = output_dir(spark, "export_bundle", tables_dir, out_dir)
    inp = Inputs(spark, tables_dir)
    rows = inp.keep(_bundle_rows(inp))
    if fmt == "csv":
        text = as_text(rows, [c for c in rows.columns if c not in (*BUNDLE_KEY, "shown", "at")])
        csv_sink.write_partitioned_csv(text, path, BUNDLE_KEY, ["at"], leave_out=["at"], shown="shown")
    else:
        for i, row in enumerate(rows.select("shown").distinct().collect()):
            part = rows.where(F.col("shown") == F.array(*map(F.lit, row.shown)))
            (part.select(*BUNDLE_KEY, *[c for c in rows.columns if c in row.shown]).repartition(*BUNDLE_KEY)
             .write.mode("append" if i else "overwrite").partitionBy(*BUNDLE_KEY).format(fmt).save(path))
    return rows.groupBy(*BUNDLE_KEY).agg(F.count(F.lit(1)).alias("records"),
                                         F.size(F.first("shown")).cast("int").alias("n_columns"))


def digests(responses: DataFrame, keys: list[str], out: str = "fingerprint") -> DataFrame:
    """Per ``keys``, an order-free digest of the responses' ids and times.

    Built from per-row hashes with sums and xors, so it is combined map-side and
    a policy with very many pages never gathers its response list in one task.
    """
    wide = F.xxhash64("response_id", "fetched_at").cast("decimal(38,0)")
    narrow = F.hash("response_id", "fetched_at")
    return responses.groupBy(*keys).agg(
        F.concat_ws(":", *[c.cast("string") for c in (F.count(F.lit(1)), F.sum(wide), F.bit_xor(narrow))]).alias(out))


def policy_fingerprints(inp: Inputs) -> DataFrame:
    """Per snapshot and policy, a digest of every stored response its export reads:
    the rulebase responses of its layer occurrences and the snapshot's package responses."""
    rb = inp.table("rulebase_responses").select(
        "snapshot_id", F.col("req_name").alias("layer"), "response_id", "fetched_at")
    layers = inp.occurrences.select(*TREE_KEY, "layer").distinct()
    used = layers.join(rb, ["snapshot_id", "layer"]).select(*TREE_KEY, "response_id",
                                                              "fetched_at")
    pk = inp.table("package_responses").select(
        "snapshot_id", "response_id", "fetched_at")
    pk_used = inp.policies.select(*TREE_KEY).distinct().join(pk, "snapshot_id")
    return digests(used.unionByName(pk_used).distinct(), TREE_KEY)


MANIFEST_SCHEMA = ("snapshot_id STRING, policy STRING, fingerprint STRING, records BIGINT, "
                   "export_run INT, run INT")
SOURCES_SCHEMA = "snapshot_id STRING, responses STRING, run INT"


def incremental_policy_export(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Re-exports only policies whose responses changed since the last committed run.

    State: ``exports/run=<k>`` holds the CSV folders written by run k, and
    ``manifest/run=<k>`` the complete manifest after run k (which run holds
    each policy's current export, its record count and the digest of the
    responses it used). A run commits by appending its manifest partition;
    a run stopped before that is simply done again by the next one.
    ``sources/run=<k>`` holds a digest of all responses of each snapshot. It is
    compared first, without reading a body: only snapshots with new or removed
    responses are parsed, and none at all when nothing changed.
    """
    base = output_dir(spark, "incremental_policy_export", tables_dir, out_dir)
    manifests = read_if_exists(spark, f"{base}/manifest", MANIFEST_SCHEMA)
    sources = read_if_exists(spark, f"{base}/sources", SOURCES_SCHEMA)
    last = manifests.agg(F.max("run")).first()[0] if manifests is not None else 0
    prev = (manifests.filter(F.col("run") == last) if last else spark.createDataFrame([], MANIFEST_SCHEMA)).drop("run")
    stored = all_responses(spark, tables_dir, ("snapshot_id", "response_id", "fetched_at"),
                           ("rulebase_responses", "package_responses"))
    now = digests(stored.distinct(), ["snapshot_id"], "responses")
    known = (sources.filter(F.col("run") == last) if sources is not None
             else spark.createDataFrame([], SOURCES_SCHEMA)).select("snapshot_id", F.col("responses").alias("before"))
    touched = sized(now.join(known, "snapshot_id", "full").where("not responses <=> before").select("snapshot_id"))
    if last and touched.isEmpty():
        return prev.select(*TREE_KEY, "records", F.lit(False).alias("written"))

    run = last + 1
    inp = Inputs(spark, tables_dir, snapshots=touched)
    cur = inp.keep(policy_fingerprints(inp))
    changed = sized(cur.join(prev.select(*TREE_KEY, "fingerprint"), [*TREE_KEY, "fingerprint"],
                             "left_anti"))
    text = policy_text(inp).join(changed.select(*TREE_KEY), TREE_KEY, "left_semi")
    counts = write_policy_csv(text, f"{base}/exports/run={run}")
    fresh = changed.join(counts, TREE_KEY, "left").select(
        *TREE_KEY, "fingerprint", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.lit(run).alias("export_run"))
    untouched = prev.join(touched, "snapshot_id", "left_anti").select(*prev.columns)
    same = prev.join(cur.select(*TREE_KEY, "fingerprint"), [*TREE_KEY, "fingerprint"],
                     "left_semi")
    manifest = untouched.unionByName(same).unionByName(fresh).withColumn("run", F.lit(run))
    manifest.write.mode("append").partitionBy("run").parquet(f"{base}/manifest")
    now.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{base}/sources")
    done = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{base}/manifest").filter(F.col("run") == run)
    return done.select(*TREE_KEY, "records", (F.col("export_run") == run).alias("written"))


def snapshot_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads newly stored object responses into a snapshot-partitioned objects table.

    Each run finds responses not yet in the load log, rebuilds the objects of
    every snapshot touched by one (from all of that snapshot's stored
    responses), replaces those snapshot partitions, and then appends the new
    response ids to the log. A stop before the log is written leaves those
    responses unlogged, so the next run rebuilds the same snapshots again;
    rebuilding is idempotent, so no snapshot is duplicated or lost.
    """
    base = output_dir(spark, "snapshot_upsert", tables_dir, out_dir)
    responses = read_table(spark, tables_dir, "object_responses")
    listed_snaps = read_table(spark, tables_dir, "fw_snapshots").select("snapshot_id")
    responses = responses.join(listed_snaps, "snapshot_id", "left_semi")
    log = read_if_exists(spark, f"{base}/loaded", "response_id BIGINT, snapshot_id STRING")
    new = responses.select("response_id", "snapshot_id")
    if log is not None:
        new = new.join(log, ["response_id", "snapshot_id"], "left_anti")
    new = new.distinct().persist()
    touched = new.select("snapshot_id").distinct()
    if not touched.isEmpty():
        batch = responses.join(touched, "snapshot_id", "left_semi")
        replace_snapshots(obj.ingest_object_pages(batch), touched, f"{base}/objects")
        new.write.mode("append").parquet(f"{base}/loaded")
    new.unpersist()
    table = read_snapshots(spark, f"{base}/objects", obj.OBJECT_SCHEMA).join(
        listed_snaps, "snapshot_id", "left_semi")
    return table.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("objects"))


def incomplete_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layers of each policy, inline ones included, whose stored pages don't cover the whole layer."""
    return incomplete_layers(Inputs(spark, tables_dir))


def full_policy_export(spark: SparkSession, tables_dir: str, text: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Writes whole policies, or only the rules matching ``text``, with all 22 report columns.

    One CSV per snapshot and policy goes to ``policies``, and the layers with
    missing pages to ``missing_pages``. Returns the written rows.
    """
    path = output_dir(spark, "full_policy_export", tables_dir, out_dir)
    inp = Inputs(spark, tables_dir)
    rows = report.rule_rows(report.search_rules(inp.table_rows, text)).drop("section_size")
    rows = rows.withColumn("rule_uid", F.when(F.col("nr") != "section", F.col("rule_uid")))
    columns = [name for _, name in report.POLICY_HEADERS]
    cells = inp.keep(as_text(rows, columns).select(*TREE_KEY, "position", *columns))
    # The position orders the file but is no column of it.
    csv_sink.write_partitioned_csv(cells, f"{path}/policies", TREE_KEY, ["position"], leave_out=["position"],
                                   headers={name: header for header, name in report.POLICY_HEADERS})
    incomplete_layers(inp).write.mode("overwrite").parquet(f"{path}/missing_pages")
    return cells.withColumnsRenamed({"install_on": "policy_target", "rule_uid": "rule_id"})


def filtered_object_export(spark: SparkSession, tables_dir: str, kind: str = "unused-objects",
                           text: str | None = None, fields="name,uid,comments",
                           out_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """Writes one kind of object, or the unused ones, with chosen fields, as one dataset per snapshot.

    With ``text`` only objects whose name, tags or comments hold it are kept.
    ``fmt`` is ``csv`` or ``parquet``. Returns the written rows.
    """
    path = output_dir(spark, f"filtered_object_export_{kind}", tables_dir, out_dir)
    inp = Inputs(spark, tables_dir)
    if kind == "unused-objects":
        rows = membership.unused_objects(inp.objects, inp.nodes, inp.dictionary, inp.packages)
    else:
        rows = listed(inp.objects).filter(F.col("kind") == normalise_kind(kind))
    if text:
        rows = rows.join(search_objects(inp.objects, text), ["snapshot_id", "uid"], "left_semi")
    cells = inp.keep(views.object_fields(inp.objects, rows, fields))
    write_report(cells, path, fmt)
    return cells


def write_report(cells: DataFrame, path: str, fmt: str) -> None:
    """Writes text cells as ``csv`` or ``parquet``, one folder per snapshot, in the order of the columns."""
    order = [c for c in cells.columns if c != "snapshot_id"]
    if fmt == "csv":
        csv_sink.write_partitioned_csv(cells, path, ["snapshot_id"], order)
    elif fmt == "parquet":
        write_table(cells, path, ["snapshot_id"], order)
    else:
        raise ValueError(f"unknown format {fmt!r}; choose csv or parquet")
