import corpus_pipeline
from geopulse.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.conftest import sentence


def test_stages_keep_columns_and_meet_odd_rows(spark, documents, nothing):
    folder = data_dir("sf0.001")
    for docs in (documents, nothing):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns, name
            stage(spark, docs, folder).collect()
        assert corpus_pipeline.shard(spark, docs, folder).count() == docs.count()


def test_documents_that_share_four_fifths_are_copies(spark):
    # 104 words have 100 runs of five; n other words at the end leave 100 - n of 100 + n in common.
    rows = []
    for i, n in enumerate([10, 11, 12]):
        words = [f"{word}{i}{k}" for k, word in enumerate(sentence(i, 104).split())]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[: 104 - n] + [f"new{k}" for k in range(n)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id // 2 if r.doc_id < 4 else r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()}
    assert kept == {0, 1, 4, 5}


def test_different_texts_under_one_id_all_stay(spark):
    rows = [(1, sentence(1, 30)), (1, sentence(2, 30)), (1, sentence(2, 30)), (1, None), (None, "a"), (None, "b")]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted(set(rows), key=repr)


def test_whole_pipeline(spark):
    folder = data_dir("sf0.001")
    made = corpus_pipeline.run(spark, folder)
    docs = read_table(spark, folder, "documents")
    assert made.select(*docs.columns).subtract(docs).count() == 0 and made.count() > 0
    assert made.groupBy("shard", "slot").count().where("count > 1").count() == 0
