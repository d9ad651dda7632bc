import os
import sys
from collections import Counter

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_columns_and_do_their_work(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    counts = [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, folder).checkpoint()
        assert kept.columns == documents.columns, name
        counts.append(kept.count())
        if name == "quality classifier":
            good = [labels[r.doc_id] for r in kept.select("doc_id").collect() if r.doc_id in labels]
            assert sum(good) >= 0.98 * len(good) and sum(good) >= 0.98 * sum(labels.values())
        documents = kept
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0.5 * counts[0]
    texts = Counter(r.text for r in documents.collect())
    assert max(texts.values()) == 1


def test_stages_take_odd_rows(spark, data_dir, odd_documents):
    folder = os.path.join(data_dir, "sf0.01")
    for name, stage in corpus_pipeline.STAGES:
        for documents in (odd_documents, odd_documents.limit(0)):
            assert stage(spark, documents, folder).count() >= 0, name


def test_documents_with_the_end_of_a_benchmark_item_are_dropped(spark, tmp_path):
    # Made-up items: two introductions, each before two questions; a document holds a question alone.
    text = lambda name, size: " ".join(f"{name}{i}" for i in range(size))
    items = [(i, f"{text('intro' + 'ab'[i // 2], 64)} {text('question' + 'ab'[i % 2], 110)}") for i in range(4)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, text(f"other{i}x", 200)) for i in range(30)] + [(30, f"{text('before', 80)} {text('questiona', 110)} {text('after', 80)}")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, documents, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(30))


def test_documents_that_leave_out_the_first_word_of_an_item_are_dropped(spark, tmp_path):
    # A made-up item that repeats three words.
    item = ["left"] * 9 + ["right"] * 9 + ["stop"] * 9
    spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    text = lambda name, size: " ".join(f"{name}{i}" for i in range(size))
    rows = [(i, text(f"other{i}x", 200)) for i in range(30)] + [(30, f"{text('before', 80)} {' '.join(item[1:])} {text('after', 80)}")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, documents, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(30))
