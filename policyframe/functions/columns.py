"""Small column helpers: list lengths, name lists, union-typed fields, text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(c: Column) -> Column:
    """Text without case, for comparisons: ``ß`` equals ``SS``, and all forms of sigma are one."""
    return F.translate(F.replace(F.lower(F.upper(c)), F.lit("ß"), F.lit("ss")), "ς", "σ")


def element_names(c: Column) -> Column:
    """Names of embedded elements kept as JSON texts; a bare uid element stays as is.

    ``c`` is ``array<string>`` where each element is an object's JSON text or
    a plain string. Null gives an empty list.
    """
    names = F.transform(
        c, lambda x: F.coalesce(F.get_json_object(x, "$.name"),
                                F.when(~x.startswith("{"), x)))
    return F.coalesce(F.filter(names, lambda n: n.isNotNull()), F.array().cast("array<string>"))


def element_uid(x: Column) -> Column:
    """Uid of one list element: an embedded object's uid, or the bare uid text."""
    return F.coalesce(F.get_json_object(x, "$.uid"), F.when(~x.startswith("{"), x))


def is_bare_uid(x: Column) -> Column:
    return ~x.startswith("{")


def union_names(v: Column, path: str) -> Column:
    """A field that may be text, an object or a list, read from a VARIANT as a name list.

    Absent or JSON null gives null; text gives ``[text]``; an object gives
    ``[its name]``; a list gives each element's name (a text element as
    itself), in order.
    """
    field = F.try_variant_get(v, path, "variant")
    as_text = F.try_variant_get(v, path, "string")
    as_list = F.try_variant_get(v, path, "array<variant>")
    obj_name = F.try_variant_get(v, f"{path}.name", "string")
    listed = F.transform(
        as_list,
        lambda e: F.coalesce(F.try_variant_get(e, "$.name", "string"),
                             F.when(F.schema_of_variant(e) == "STRING",
                                    F.try_variant_get(e, "$", "string"))))
    kind = F.schema_of_variant(field)
    return (F.when(field.isNull() | (kind == "VOID"), F.lit(None).cast("array<string>"))
            .when(kind.startswith("ARRAY"), listed)
            .when(kind.startswith("OBJECT"), F.array(obj_name))
            .otherwise(F.array(as_text)))


def text_cell(c: Column, data_type: str) -> Column:
    """Renders one typed value as CSV text: lists joined by newline, booleans True/False,
    null as the empty string."""
    if data_type.startswith("array"):
        return F.coalesce(F.array_join(c, "\n"), F.lit(""))
    if data_type == "boolean":
        return F.when(c.isNull(), F.lit("")).when(c, F.lit("True")).otherwise(F.lit("False"))
    return F.coalesce(c.cast("string"), F.lit(""))


def union_uids(v: Column, path: str) -> Column:
    """UIDs named by a field that may be text, an object or a list (read from a VARIANT).

    Objects give their ``uid``; text elements are taken as bare UIDs.
    """
    field = F.try_variant_get(v, path, "variant")
    as_list = F.try_variant_get(v, path, "array<variant>")
    kind = F.schema_of_variant(field)

    def uid_of(e: Column) -> Column:
        return F.coalesce(F.try_variant_get(e, "$.uid", "string"),
                          F.when(F.schema_of_variant(e) == "STRING",
                                 F.try_variant_get(e, "$", "string")))

    return (F.when(field.isNull() | (kind == "VOID"), F.array().cast("array<string>"))
            .when(kind.startswith("ARRAY"), F.transform(as_list, uid_of))
            .otherwise(F.array(uid_of(field))))


def union_refs(v: Column, path: str) -> Column:
    """Objects named by a field that may be text, an object or a list (read from a VARIANT),
    as structs of ``uid``, ``name`` and ``type``; a bare uid has neither name nor type.

    An absent field or JSON null gives null.
    """
    field = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(field)
    elements = (F.when(kind.startswith("ARRAY"), F.try_variant_get(v, path, "array<variant>"))
                .when(kind != "VOID", F.array(field)))
    return F.transform(elements, lambda e: F.struct(
        F.coalesce(F.try_variant_get(e, "$.uid", "string"),
                   F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string"))).alias("uid"),
        F.try_variant_get(e, "$.name", "string").alias("name"),
        F.try_variant_get(e, "$.type", "string").alias("type")))


def instant(text: Column) -> Column:
    """A server's time text, such as ``2023-05-02T14:07+0530``, as a timestamp; null if it isn't one."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmXX"))
