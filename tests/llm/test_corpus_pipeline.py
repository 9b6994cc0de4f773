"""Pipeline stages on rows without ids of their own; all texts here are made up."""

import corpus_pipeline
import pytest
from linkrank.session import names_in

SCHEMA = "doc_id long, text string"


@pytest.fixture()
def tables(spark, tmp_dir):
    labels = [(i, int(i % 3 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    item = "which of the seven old bridges over the river was built before the town hall burned down"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir, item


def test_rows_without_an_id_are_judged_one_by_one(spark, tables):
    folder, item = tables
    plain = "the river runs to town with idle boats and green hills ahead"
    labelled = [(i, f"{plain} {'moron' if i % 3 == 0 else 'n' + str(i)}") for i in range(300)]
    odd = [(None, plain), (None, f"{plain} moron"), (900, plain), (900, f"{plain} moron")]
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(labelled + odd, SCHEMA), folder)
    assert [tuple(r) for r in kept.where("doc_id is null or doc_id = 900").orderBy("doc_id").collect()] == [(None, plain), (900, plain)]

    docs = spark.createDataFrame([(None, plain), (None, item), (5, plain), (5, item)], SCHEMA)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert [tuple(r) for r in kept.orderBy("doc_id").collect()] == [(None, plain), (5, plain)]


def test_one_copy_stays_whatever_the_ids(spark, tables):
    folder, item = tables
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (4, item), (4, item), (None, item), (3, item), (None, None), (None, "")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(None, "a b c d e f"), (3, item), (None, None), (None, "")], key=repr)


def test_rows_with_ids_of_their_own_are_not_copied(spark, tables):
    folder, item = tables
    docs = spark.createDataFrame([(1, item), (2, "a b c d e f"), (3, item)], SCHEMA)
    before = set(names_in(spark, spark.sparkContext.getCheckpointDir()))
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert sorted(map(tuple, kept.collect())) == [(1, item), (2, "a b c d e f")]
    written = set(names_in(spark, spark.sparkContext.getCheckpointDir())) - before
    assert written and not [name for name in written if "near-copies-rows" in name]
