import corpus_pipeline
from tests.llm.test_near_duplicates import plain_groups
from tests.llm.texts import documents, words


def test_one_document_of_each_group_is_packed_whole(spark, tmp_path):
    # The texts and the password are made up for the test.
    rows = [(i, words(500 + i, 60)) for i in range(8)]
    rows += [(20, rows[0][1]), (1, words(600, 60)), (None, words(601, 60)), (21, words(602, 30) + " " * 1_100_000 + words(603, 30)), (22, words(604, 40) + ' password = "hunter2hunter2"')]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    firsts = [r.doc_id for r in got if r.piece == 0]
    assert len(plain_groups(rows)) == len(firsts) + 1
    assert sorted(firsts, key=str) == sorted((i for i, _ in rows if i != 20), key=str)
    assert all(r.length == len(r.token_ids) <= 1024 for r in got)
