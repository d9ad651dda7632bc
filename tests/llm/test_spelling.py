import random
import re
from collections import Counter

import pytest

from shopfloor.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def vocabulary():
    """Made-up words over few letters, so that many are one edit apart, with long and accented ones."""
    draw = random.Random(11)
    words = {"".join(draw.choice("abßé") for _ in range(draw.randrange(4, 9))) for _ in range(900)}
    words |= {"a" * 300, "a" * 301, "ab" * 150, "x" * 4, "éééé", "ßßßß", "éßéß"}
    return {word: draw.choice((2, 3, 20, 30, 400)) for word in words}


def test_near_words_are_all_pairs_one_edit_apart(spark, vocabulary):
    rows = spark.createDataFrame(list(vocabulary.items()), "word string, n bigint").repartition(5)
    found = {(x.word, x.near, x.near_n) for x in near_words(rows).collect()}
    assert found == {(a, b, vocabulary[b]) for a in vocabulary for b in vocabulary if one_edit(a, b)}


def test_variants_follow_the_most_frequent_near_words(spark, vocabulary):
    rows = spark.createDataFrame(list(vocabulary.items()), "word string, n bigint")
    near = {a: [b for b in vocabulary if one_edit(a, b)] for a in vocabulary}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-vocabulary[x], x), default=None)
        form[word] = best if best and vocabulary[best] >= 10 * vocabulary[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), vocabulary.get(form[w])) for w, n in vocabulary.items()}
    assert {tuple(x) for x in spelling_variants(rows).collect()} == expected


def test_words_are_counted_over_whole_texts(spark, odd_documents, no_documents):
    texts = [x.text for x in odd_documents.collect() if x.text]
    lowered = ["".join(c.lower() if c.isascii() else c for c in text) for text in texts]
    expected = Counter(w for text in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", text) if len(w) >= 4)
    assert {x.word: x.n for x in word_counts(odd_documents, min_length=4).collect()} == expected
    assert spelling_variants(word_counts(no_documents)).count() == 0


def test_a_text_of_several_megabytes_is_counted_whole(spark):
    rows = spark.createDataFrame([(1, "Lengthy words " * 300_000)], "doc_id bigint, text string")
    assert {x.word: x.n for x in word_counts(rows).collect()} == {"lengthy": 300_000}
