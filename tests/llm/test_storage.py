from pyspark.sql import functions as F

from shipmart.llm.storage import likely_rows


def test_rows_without_a_partner_stay_out_of_the_shuffle(spark):
    rows = spark.range(-20_000, 20_000).select(F.expr("if(id = 5, NULL, id)").alias("doc_id"), F.lit("text").alias("text"))
    rows = rows.unionByName(rows.where("doc_id = 7"))
    keys = rows.where("doc_id IS NULL OR doc_id % 100 = 7").select(F.col("doc_id").alias("holder"))
    kept = likely_rows(rows, "doc_id", keys)
    assert kept.columns == rows.columns
    wanted = kept.where("doc_id IS NULL OR doc_id % 100 = 7")
    assert wanted.count() == keys.count() == 202
    assert kept.count() < 220
    assert likely_rows(rows, "doc_id", keys.limit(0)).count() == 0
