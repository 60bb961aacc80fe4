"""The distributed document rank against a plain window, with a very hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from policyframe.operators.ordering import document_rank


def test_rank_matches_window_with_hot_and_null_groups(spark):
    # Most rows share one group, some have a null group; order keys are arrays
    # as in policy paths. The input is shuffled so its order is not fixed.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot"))
        .when(F.col("id") % 10 == 7, F.lit(None))
        .otherwise((F.col("id") % 31).cast("string")).alias("g"),
        F.array(F.col("id") * 7919 % 20011, F.col("id")).alias("k"),
    ).repartition(5, "k")
    got = document_rank(df, ["g"], ["k"], "r")
    want = df.withColumn("r", F.row_number().over(
        Window.partitionBy("g").orderBy("k")).cast("bigint"))
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_rank_is_dense_and_starts_at_one(spark):
    df = spark.createDataFrame([("a", [0, 1]), ("a", [0, 0]), ("a", [1]), ("b", [5])],
                               "g string, k array<bigint>")
    got = {(r["g"], tuple(r["k"])): r["r"] for r in document_rank(df, ["g"], ["k"], "r").collect()}
    assert got == {("a", (0, 0)): 1, ("a", (0, 1)): 2, ("a", (1,)): 3, ("b", (5,)): 1}
