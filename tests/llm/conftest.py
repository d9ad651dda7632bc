import random

import pytest

# Made-up texts with unusual shapes: null, empty, white space of many kinds, repeated rows and long words.
ODD_TEXTS = [
    None, "", " ", "\n\n \t\n", "one", "One two three", "one two three", "a b c d", "A  b\tc\r\nd\x0be\x0cf",
    "wide space  and　more  \n  x", "naïve café  déjà vu\n\nnaïve café  déjà vu\n", "é" * 300,
    "x\n x\nx\n\ny", "the the the the the the the", "it's we'll DON'T 12345 678 -- ... !!! ###", "tail space   ",
    "\x1c odd \x1f control \x85 marks", "日本語 の テキスト 日本語 の テキスト", "one two three", "word " * 3000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts and random ones, with repeated rows and extra columns named like results."""
    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choice("ab \n#é.") for _ in range(draw.randrange(200))) for _ in range(60)]
    rows = [(i, text, "x", 1.5) for i, text in enumerate(texts)] + [(5, texts[5], "x", 1.5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")
