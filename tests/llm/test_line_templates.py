import random

import numpy as np
import pytest
from pyspark.sql import Row

from shopfloor.llm import line_templates


def test_lines_of_frequent_templates_go(spark):
    # Made-up pages: own prose, a notice with variable fields and a line that few pages share.
    draw = random.Random(6)
    prose = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(40))
    names = [prose().split()[0] for _ in range(40)]
    notice = lambda i: f"Posted on page {i} by user {names[i]} with all the usual terms"
    rare = "Only a few pages hold this one line"
    own = [prose() for _ in range(40)]
    texts = [f"{own[i]}\n{notice(i)}\n\n{rare if i < 9 else prose()}" for i in range(40)]
    copied = "\n".join(prose() for _ in range(3))
    rows = [(i, texts[i], "x") for i in range(40)] + [(100 + i, copied, "y") for i in range(30)] + [(200, None, "z"), (201, "", "z")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, line string")
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(table).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        assert found[i] == Row(doc_id=i, text=text.replace(notice(i) + "\n", ""), line="x", dropped_lines=1)
    assert {found[100 + i].text for i in range(30)} == {copied}
    assert found[200].text is None and found[201].text == ""


def test_odd_rows(odd_documents, no_documents):
    found = line_templates.drop_recurring_lines(odd_documents, least_documents=5)
    assert found.count() == odd_documents.count()
    assert found.columns == [*odd_documents.columns, "dropped_lines"]
    kept = {(r.doc_id, r.text) for r in found.where("dropped_lines = 0").collect()}
    assert kept <= {(r.doc_id, r.text) for r in odd_documents.collect()}
    assert line_templates.drop_recurring_lines(no_documents).count() == 0


def test_short_pages_lose_boilerplate_that_is_most_of_their_text(spark):
    # Made-up pages: a long notice under a few words of their own.
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    notice = "All prices include taxes and every order ships within two working days from our store"
    own = [" ".join(word() for _ in range(6)) for _ in range(30)]
    table = spark.createDataFrame([(i, f"{text}\n{notice}") for i, text in enumerate(own)], "doc_id bigint, text string")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(table).collect()}
    assert found == {i: (text, 1) for i, text in enumerate(own)}


def test_like_lines_of_one_document_stay(spark):
    # A made-up table whose rows differ in numbers and one word.
    draw = random.Random(10)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    prose = " ".join(word() for _ in range(400))
    text = "\n".join([prose, *(f"Size of part {i} in {word()} boxes is {i * 7} by {i * 3} mm" for i in range(20))])
    table = spark.createDataFrame([(1, text), (2, prose[:900])], "doc_id bigint, text string")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(table).collect()}
    assert found == {1: (text, 0), 2: (prose[:900], 0)}


@pytest.mark.parametrize("width, likeness", [(1, 0.6), (3, 0.6), (4, 0.6), (5, 0.6), (8, 0.6), (13, 0.6), (13, 0.9), (9, 1.0)])
def test_templates_equal_comparing_all_lines(width, likeness):
    """Made-up lines of few words, each compared with all lines left."""
    draw = np.random.default_rng(width)
    words = draw.integers(0, 5, (12, width), dtype=np.uint16)[draw.integers(0, 12, 400)]
    words = np.unique(np.where(draw.random(words.shape) < 0.3, draw.integers(0, 400, words.shape), words).astype(np.uint16), axis=0)
    documents = np.sort(draw.integers(1, 6, len(words)))[::-1]
    expected, left = [-1] * len(words), list(range(len(words)))
    while left:
        own = words[left[0], line_templates.LEADING_WORDS:]
        alike = [i for i in left if sum(words[i, line_templates.LEADING_WORDS:] == own) >= likeness * len(own)]
        for i in alike:
            expected[i] = left[0] if sum(documents[alike]) >= 7 else -1
        left = [i for i in left if i not in alike]
    assert line_templates.templates_in_leaf(words, documents, 7, likeness).tolist() == expected
    assert max(expected) >= 0 or likeness == 1
