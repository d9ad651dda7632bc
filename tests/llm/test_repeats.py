import os
import random

import numpy as np

from shopfloor.llm import repeats


def slow_removal(texts, least):
    """(n_bytes, n_removed, n_spans, kept) by id, from the first document of every string."""
    data = {i: (text or "").encode() for i, text in texts}
    first = {}
    for i in sorted(data):
        for at in range(len(data[i]) - least + 1):
            first.setdefault(data[i][at:at + least], i)
    found = {}
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, int)
        for at in range(len(text) - least + 1):
            if first[text[at:at + least]] < i:
                gone[at] += 1
                gone[at + least] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        found[i] = (len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    return found


def check(spark, texts, least, partitions=3):
    table = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(partitions)
    rows = repeats.remove_repeats(table, least).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == slow_removal(texts, least)


def test_random_texts_with_many_repeats(spark):
    draw = random.Random(8)
    source = "".join(draw.choice("abcé \n") for _ in range(3000))
    texts = []
    for i in range(150):
        parts = [source[a:a + draw.randrange(10, 200)] for a in (draw.randrange(2900) for _ in range(draw.randrange(5)))]
        texts.append((997 * i % 151, "".join(x + "".join(draw.choice("xyz") for _ in range(draw.randrange(30))) for x in parts)))
    texts += [(500, None), (501, ""), (502, "a" * 400), (503, "a" * 60), (504, "ab" * 300), (505, "\0" * 90), (506, "\0" * 70)]
    check(spark, texts, 50)
    check(spark, texts, 12)


def test_landed_documents(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text").collect()
    check(spark, [tuple(r) for r in rows], 50)


def test_odd_rows(spark, odd_documents, no_documents):
    assert repeats.remove_repeats(odd_documents).count() == odd_documents.count()
    assert repeats.remove_repeats(no_documents).count() == 0
    unnamed = spark.createDataFrame([(None, "x" * 80), (4, "x" * 80)], "doc_id bigint, text string")
    assert {r.n_removed for r in repeats.remove_repeats(unnamed).collect()} == {0}
