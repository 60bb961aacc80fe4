"""Export requests: reports on packages, services or named objects, each with its own fields."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyframe.operators import views
from policyframe.operators.objects import listed, normalise_kind, services_of
from policyframe.plans.exports import output_dir, write_report
from policyframe.plans.inputs import Inputs


@dataclass(frozen=True)
class Request:
    """One report: its title, the kind of object, the fields to show and, if wanted, one exact name.

    Reports on services also need their ``protocols``.
    """

    title: str
    kind: str
    fields: str
    name: str | None = None
    protocols: tuple[str, ...] = ()


PACKAGE = "package"

COMMON_REQUESTS = (
    Request("packages", PACKAGE, "name, type, comments, creator"),
    Request("services", "service", "name, port, session-timeout, last-modify-time", protocols=("tcp", "udp")),
    Request("host", "host", "name, ipv4-address, tags, icon", name="srv-ams-0000"),
)


def export_requests(spark: SparkSession, tables_dir: str, requests: Sequence[Request] = COMMON_REQUESTS,
                    out_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """Answers all ``requests`` in one run and writes each as a report with its fields as columns.

    A report lies in a folder named by its title, as ``csv`` or ``parquet``, and is empty if
    nothing has the name asked for. Returns one row per snapshot, report, object and field.
    An absent key gives ``N/A`` and a JSON null stays null. Unknown kinds, fields and
    protocols are errors, found before anything is written.
    """
    path = output_dir(spark, "export_requests", tables_dir, out_dir)
    if len({r.title for r in requests}) < len(requests):
        raise ValueError("two requests have the same title")
    inp = Inputs(spark, tables_dir)
    kinds = {r: PACKAGE if r.kind in (PACKAGE, "packages") else normalise_kind(r.kind) for r in requests}
    wanted = set(kinds.values()) - {PACKAGE}
    # Only groups need the names of all other objects.
    objects = inp.objects if "group" in wanted else inp.objects_of(*wanted) if wanted else None

    def answer(request: Request) -> DataFrame:
        kind = kinds[request]
        if kind == PACKAGE:
            rows = inp.packages.select("snapshot_id", "uid", "name", F.lit(PACKAGE).alias("kind"),
                                       F.lit(0).alias("offset"), "doc")
        elif kind == "service":
            rows = services_of(objects, request.protocols)
        else:
            # Groups that were looked up by name have members too.
            rows = objects.where(F.col("kind") == kind).withColumn("offset", F.coalesce("offset", F.lit(0)))
        found = rows if request.name is None else rows.where(F.col("name") == request.name)
        found, columns = views.field_columns(found, rows, rows if objects is None else listed(objects), request.fields)
        return found.select("snapshot_id", "uid", F.struct(*[c.alias(f) for f, c in columns.items()]).alias("cells"))

    answers = {r.title: answer(r) for r in requests}
    written = []
    for title, rows in answers.items():
        rows = inp.keep(rows)
        write_report(rows.select("snapshot_id", "cells.*"), f"{path}/{quote(title, safe='')}", fmt)
        cells = [F.struct(F.lit(i).alias("position"), F.lit(f).alias("field"), F.col("cells")[f].alias("value"))
                 for i, f in enumerate(rows.schema["cells"].dataType.names, 1)]
        written.append(rows.select("snapshot_id", F.lit(title).alias("report"), "uid", F.inline(F.array(*cells))))
    return reduce(DataFrame.unionByName, written)
