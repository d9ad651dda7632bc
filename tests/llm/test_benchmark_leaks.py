import os
import random

import numpy as np

from shopfloor.llm import benchmark_leaks as leaks


def test_every_verbatim_item_is_found_and_little_else(spark, data_dir):
    documents, benchmark = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "benchmark"))
    found = {(r.doc_id, r.item_id): r.matched_share for r in leaks.benchmark_leaks(documents, benchmark).collect()}
    texts = [(r.doc_id, r.text) for r in documents.collect()]
    expected = {(i, b.item_id) for b in benchmark.collect() for i, text in texts if b.text in text}
    assert len(expected) > 100
    assert len(expected & set(found)) >= 0.98 * len(expected)
    assert len(set(found) - expected) <= 0.02 * len(expected)


def test_common_subsequence_equals_dynamic_programming():
    draw = random.Random(2)
    for _ in range(200):
        a, b = ([draw.randrange(6) for _ in range(draw.randrange(1, 25))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next_row(row, x, b)
        masks = {}
        for place, word in enumerate(b):
            masks[word] = masks.get(word, 0) | 1 << place
        assert leaks.common_subsequence(a, masks, len(b)) == row[-1]


def _next_row(row, word, other):
    new = [0]
    for j, y in enumerate(other):
        new.append(row[j] + 1 if word == y else max(row[j + 1], new[j]))
    return new


def test_paraphrases_need_the_answer(spark, no_documents, odd_documents):
    # Made-up questions with their answers at the end.
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(40)] + [(98, None), (99, ""), (7, "one two three")]
    filler = lambda n: " ".join(word() for _ in range(n))
    changed = items[5][1].split()
    for i in (2, 5, 8, 11, 14, 17, 20, 23):
        changed[i] = word()
    no_answer = [*changed[:25], word(), word(), word(), changed[28], changed[29]]
    rows = [(i, filler(200)) for i in range(60)] + [
        (100, f"{filler(83)} {items[3][1].upper()}! {filler(41)}"), (101, f"{filler(50)}\n{' '.join(changed)}\n{filler(50)}"),
        (102, f"{filler(50)}\n{' '.join(no_answer)}\n{filler(50)}"), (103, None), (104, ""), (105, items[9][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(documents, benchmark).collect()}
    assert found == {(100, 3), (101, 5), (105, 9)}
    assert leaks.benchmark_leaks(no_documents, benchmark).count() == 0
    short = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(odd_documents, benchmark).collect()}
    assert short == {(r.doc_id, 7) for r in odd_documents.collect() if (r.text or "").lower() == "one two three"}
    assert leaks.benchmark_leaks(documents, benchmark.where("item_id > 90")).count() == 0


def test_items_that_many_documents_hold_are_found(spark):
    # Made-up items: one stands in a third of the documents, one is changed in two words there, one has three words.
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(3))
    filler = lambda n: " ".join(word() for _ in range(n))
    items = [(i, filler(30)) for i in range(40)] + [(50, filler(3))]
    changed = items[2][1].split()
    changed[7], changed[19] = word(), word()
    held = {0: (1, items[1][1]), 1: (2, " ".join(changed)), 2: (50, items[-1][1])}
    rows = [(i, f"{filler(50 + i % 16)} {held[i % 3][1]} {filler(40)}") for i in range(300)]
    tables = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(*tables).collect()}
    assert found == {(i, held[i % 3][0]) for i in range(300)}


def test_later_parts_of_items_are_found(spark):
    # Made-up items: introductions, each before two questions; documents hold a question alone.
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(3))
    filler = lambda n: " ".join(word() for _ in range(n))
    sizes = [(24, 38), (24, 38), (64, 110), (64, 110), (150, 240), (150, 240)]
    parts = [(filler(first), filler(then)) for first, then in sizes]
    items = [(10 * i + j, f"{parts[i][0]} {parts[j][1]}") for i in range(6) for j in range(6) if i // 2 == j // 2]
    rows = [(j, f"{filler(90)} {parts[j][1]} {filler(70)}") for j in range(6)] + [(i, filler(200)) for i in range(20, 80)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = leaks.benchmark_leaks(documents, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i % 10, i) for i, _ in items}


def test_copies_without_the_first_words_of_items_are_found(spark):
    # Made-up items that repeat a few words; documents leave out the first ones.
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(3))
    items = [(i, [w for w in (word(), word(), word()) for _ in range(4 + i)]) for i in range(12)]
    filler = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, f"{filler(60)} {' '.join(item[1 + i % 2:])} {filler(50)}") for i, item in items] + [(i, filler(150)) for i in range(20, 80)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id bigint, text string")
    found = leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}


def test_shared_runs_equal_brute_force(monkeypatch):
    draw = np.random.default_rng(5)
    items = [leaks.Item(i, draw.integers(0, 2, size, dtype=np.uint64)) for i, size in enumerate(draw.integers(1, 30, 40))]
    offsets = np.concatenate([[0], np.cumsum(draw.integers(0, 60, 30))])
    words = draw.integers(0, 2, offsets[-1], dtype=np.uint64)
    expected = set()
    for item in items:
        width, first = min(item.words.size, 8), {}
        for start in range(item.words.size - width + 1):
            first.setdefault(tuple(item.words[start:start + width]), start)
        expected |= {(text, item.name, at - first[run]) for text, (low, high) in enumerate(zip(offsets, offsets[1:]))
                     for at in range(low, high - width + 1) if (run := tuple(words[at:at + width])) in first}
    for at_once in (1 << 20, 50):
        monkeypatch.setattr(leaks, "RUNS_AT_ONCE", at_once)
        assert {hit for part in leaks.SharedRuns(items)(words, offsets) for hit in zip(*part.tolist())} == expected


def test_terms_that_share_a_slot_are_all_found():
    draw = np.random.default_rng(3)
    near = draw.integers(0, 2**63, 50, dtype=np.uint64)[:, None] + np.arange(4, dtype=np.uint64)
    hashes = np.unique(np.concatenate([near.ravel(), draw.integers(0, 2**63, 5000, dtype=np.uint64), [np.uint64(2**64 - 3)]]))
    words = np.concatenate([draw.permutation(hashes), hashes + np.uint64(1), draw.integers(0, 2**63, 5000, dtype=np.uint64)])
    at, terms = leaks.Terms(hashes)(words)
    numbers = {int(x): i for i, x in enumerate(hashes)}
    assert list(zip(at.tolist(), terms.tolist())) == [(i, numbers[int(x)]) for i, x in enumerate(words) if int(x) in numbers]
