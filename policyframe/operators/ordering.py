"""Dense 1-based document order within a group, without holding a group in one task.

A plain ``row_number()`` window sorts each group inside one task, so one very
large policy or layer would be numbered by a single core. Here the rows are
range-partitioned on (group, order) instead: Spark samples the keys to choose
the bounds, so a group larger than a partition is cut into consecutive
pieces, each numbered in its own task. A piece's offset is the number of the
group's rows in earlier pieces: a running sum over one row per piece, at most
(groups + partitions) rows. These are counted before they are joined back: a
small table is broadcast, which spares the ranked rows a second shuffle, and a
large one is joined by key. The range bounds come from a
sample of rows whose order may differ between two evaluations, so the
numbered rows are written once with a reliable ``checkpoint()`` to the
session's checkpoint folder and both uses read the same pieces; the write
also cuts the lineage, so a lost executor never recomputes the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyframe.session import checkpoint_dir

_ROW = "_rank_row"
_PIECE = "_rank_piece"
_BASE = "_rank_base"

# Up to this many running sums (some ten megabytes) are broadcast.
BROADCAST_ROWS = 100_000


def document_rank(df: DataFrame, group: list[str], order: list[str], out: str) -> DataFrame:
    """Adds ``out``: the row's 1-based rank by ``order`` within ``group``.

    ``order`` must be unique within a group (the order keys in this library
    are offsets and positions, so it is); then the rank does not depend on
    how the rows are partitioned.

    After the range shuffle each partition is sorted by (group, order), so a
    group's rows in it are one run. ``monotonically_increasing_id`` is used
    only as the row's index inside its sorted partition (its high bits are
    the partition), never as an order key across partitions. A row's rank is
    the rows of its group in earlier partitions, plus its distance from the
    first row of its run, plus one.
    """
    checkpoint_dir(df.sparkSession)
    rows = (df.repartitionByRange(*group, *order)
            .sortWithinPartitions(*group, *order)
            .withColumn(_ROW, F.monotonically_increasing_id())
            .withColumn(_PIECE, F.shiftright(F.col(_ROW), 33))
            .checkpoint(eager=True))
    runs = rows.groupBy(*group, _PIECE).agg(F.min(_ROW).alias("_first"),
                                            F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(_PIECE).rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.select(
        *[F.col(c).alias(f"_r_{c}") for c in group], F.col(_PIECE).alias("_r_piece"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias(_BASE)).checkpoint()
    if runs.count() <= BROADCAST_ROWS:
        runs = F.broadcast(runs)
    same = reduce(lambda a, b: a & b,
                  [rows[c].eqNullSafe(runs[f"_r_{c}"]) for c in group],
                  rows[_PIECE] == runs["_r_piece"])
    return rows.join(runs, same).select(
        *df.columns, (F.col(_BASE) + F.col(_ROW) + 1).cast("bigint").alias(out))
