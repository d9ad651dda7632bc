import os

from pyspark.sql import functions as F

from shopfloor.llm import quality


def test_held_out_accuracy(spark, data_dir):
    tables = [spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels")]
    scored = quality.score_quality(*tables)
    assert scored.count() == tables[0].count()
    right = (scored.where("held_out").join(tables[1], "doc_id").groupBy("quality")
             .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect())
    assert len(right) == 2 and all(share > 0.95 for _, share in right)


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(1, None), (2, 1), (None, 1)], "doc_id bigint, quality int")
    scored = quality.score_quality(odd_documents, labels).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.score <= 1 for r in scored)
    none = labels.where("doc_id < 0")
    assert {r.score for r in quality.score_quality(odd_documents, none).collect()} == {0.5}
    assert quality.score_quality(no_documents, labels).count() == 0
