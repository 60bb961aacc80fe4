"""The corpus pipeline over the smallest tables."""

import corpus_pipeline
from tests.conftest import scale_dir


def test_each_stage_works_on_what_the_last_one_kept(spark):
    tables = scale_dir("sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, ids = docs.schema, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.kept(stage(spark, docs, tables))
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.schema == columns and left and left <= ids
        ids = left
    assert docs.where("n_chars != length(text)").isEmpty()
    assert {r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").collect()} == ids


def test_rows_are_removed_whatever_their_ids(spark, tmp_path):
    # Made-up texts.
    text, *others = (" ".join(f"{name}{i}" for i in range(40)) for name in ("copied", "first", "second", "third"))
    schema = "doc_id bigint, text string"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text), (7, others[0]), (None, others[1]),
                                  (None, others[2]), (None, others[2])], schema)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(
        [(7, text), (7, others[0]), (None, others[1]), (None, others[2])], key=repr)
    spark.createDataFrame([(1, text)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(
        [(7, others[0]), (None, others[1]), (None, others[2]), (None, others[2])], key=repr)
