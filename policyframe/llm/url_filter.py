"""Judges URLs by host and path rules, with one sorted sweep over reversed-host keys."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyframe.llm.common import kept, shuffle_partitions


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) after the first ``://``, and the path up to ``?`` or ``#``.

    Both are empty for a null URL or one without ``://``.
    """
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return _lower(part(1)), part(2)


def _key(labels: Column, path: Column) -> Column:
    """Reversed host and path as bytes, so that what a rule covers is one interval of keys."""
    return F.concat(F.array_join(F.reverse(labels), "."), path).cast("binary")


def _in_force(events: DataFrame) -> DataFrame:
    """``events`` sorted by key, each URL's with the innermost rule open there.

    ``events`` has ``key``, ``step`` (1 opens a rule, -1 closes it, 0 is a URL)
    and ``rule``. Rules nest, so those open at a place form a stack: the number
    of open ones is its height, and the rule opened last at that height is on
    top. Each range of keys is swept by itself, starting from the stack that the
    ranges before it leave.
    """
    spark = events.sparkSession
    n = shuffle_partitions(spark)
    # Equal keys may be many; the hash lets them fall into several ranges.
    order = ["key", F.desc(F.abs("step")), F.xxhash64("host", "path")]
    events = kept(events.repartitionByRange(n, *order).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    heights = events.groupBy("range").agg(F.sum("step").alias("steps")).select(
        "range", F.coalesce(F.sum("steps").over(before), F.lit(0)).alias("base"))  # a row per range
    so_far = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.join(F.broadcast(heights), "range").withColumn(
        "height", F.col("base") + F.sum("step").over(so_far))
    # What a range leaves at each height holds until a later range opens a rule there.
    opened = swept.where("step = 1").groupBy("range", "height").agg(F.max_by("rule", "key").alias("carried"))
    until = F.coalesce(F.lead("range").over(Window.partitionBy("height").orderBy("range")), F.lit(n - 1))
    carried = opened.withColumn("until", until).where("range < until").select(
        "height", "carried", F.explode(F.sequence(F.col("range") + 1, "until")).alias("range"))
    at_height = Window.partitionBy("range", "height").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    top = F.last(F.when(F.col("step") == 1, F.col("rule")), ignorenulls=True).over(at_height)
    return (swept.withColumn("top", top).where("step = 0")
            .join(carried, ["range", "height"], "left")
            .select("host", "path", F.when(F.col("height") > 0, F.coalesce("top", "carried")).alias("rule")))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Each page's verdict by the longest rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's; an empty path
    fits any. Of rules equal but for the verdict the alphabetically last one
    counts, so ``block`` beats ``allow``. Rules with nulls are left out.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``,
    ``rule`` (host and path, null if none fits) and ``verdict``. Distinct URLs
    are judged once, however many pages share them; each is looked up as its
    host and as every parent domain that may have rules.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = (rules.select(_lower(F.col("host")).alias("host"), "path", "verdict").dropna()
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    labels = F.split("host", r"\.")
    deepest = rules.agg(F.max(F.size(labels))).first()[0] or 0
    rule = F.struct((F.length("host") + F.length("path")).alias("size"),
                    F.concat("host", "path").alias("rule"), "verdict")
    key = _key(labels, F.col("path"))
    opens = rules.select("host", "path", key.alias("key"), F.lit(1).alias("step"), rule.alias("rule"))
    # No UTF-8 text has the byte FF, so this key follows all that begin with the rule's.
    closes = opens.withColumn("key", F.concat("key", F.lit(bytearray([255])))).withColumn("step", F.lit(-1))
    levels = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))
    urls = (pages.select("host", "path").distinct().where(F.lit(deepest > 0))
            .withColumn("level", F.explode(levels))
            .select("host", "path", _key(F.slice(labels, -F.col("level"), F.col("level")), F.col("path"))
                    .alias("key"), F.lit(0).alias("step"), F.lit(None).cast(opens.schema["rule"].dataType)
                    .alias("rule")))
    fitting = (_in_force(opens.union(closes).union(urls)).where("rule is not null")
               .groupBy("host", "path").agg(F.max("rule").alias("fit")))
    return pages.join(fitting, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
