import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopfloor.llm import packing
from shopfloor.llm.jobs import tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def check(documents, tokenizer, most_unused):
    pieces = packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for row in documents.dropDuplicates(["doc_id"]).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        own = sorted(by_document[row.doc_id], key=lambda p: p.start)
        copies = sum(p.length for p in own) // len(ids)
        assert [p.start for p in own if p.start == 0] == [0] * copies
        assert {p.doc_tokens for p in own} == {len(ids)}
        for p in own:
            assert np.frombuffer(p.tokens, "<u4").tolist() == ids[p.start:p.start + p.length]
        if copies == 1:
            assert sum(p.length for p in own) == len(ids)
            assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    unused = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        total = sum(p.length for p in own)
        assert 0 < total <= 1024
        unused += 0 if total & (total - 1) == 0 else 1024 - total
    assert unused <= most_unused * sum(p.length for p in pieces)


def test_every_id_lies_in_one_piece(odd_documents, tokenizer):
    check(odd_documents, tokenizer, 0.05)


def test_landed_documents_pack_with_little_padding(spark, data_dir, tokenizer):
    check(spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")), tokenizer, 0.02)


def test_cut_lengths_fill_their_class():
    for tokens in range(1, 3000):
        cuts = list(packing.cut_lengths(tokens, 1024))
        assert sum(length for length, _ in cuts) == tokens
        assert all(length * share <= 1024 for length, share in cuts)
        assert all(length * share >= 1024 * 0.5 for length, share in cuts)


def test_empty_table(no_documents):
    assert packing.pack_documents(no_documents, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_added_tokens_get_their_ids(spark):
    # Made-up texts that hold the tokenizer's end marker.
    texts = ["one <|endoftext|> two", "a  <|endoftext|>\n\n b<|endoftext|><|endoftext|>", "<|endoftext|>", "<|endof text|> x", "plain"]
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    added = packing.read_added_tokens(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.pack_documents(table, tokenizer_file("byte_bpe_50k.tiktoken"), added_tokens=added).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(p.tokens for p in pieces if p.doc_id == i), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids + [0]
