import os

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from shopfloor.llm import token_counts
from shopfloor.llm.jobs import tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    """A tokenizer that builds all tokens of the same vocabulary."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    found = Tokenizer(models.Unigram(vocabulary, 0, True))
    found.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    return found


def check(documents, tokenizer):
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model")).collect()}
    rows = documents.collect()
    assert counted == {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in rows}


def test_counts_equal_a_full_tokenizer(odd_documents, tokenizer):
    check(odd_documents, tokenizer)


def test_counts_of_landed_documents(spark, data_dir, tokenizer):
    check(spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")), tokenizer)


def test_empty_table(no_documents):
    assert token_counts.count_tokens(no_documents, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_names_of_control_pieces_are_ordinary_text(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    names = {"<unk>", "<s>", "</s>", *(f"<0x{i:02X}>" for i in range(256))}
    ordinary = Tokenizer(models.Unigram([x for x in token_counts.read_vocabulary(model) if x[0] not in names], 0, False))
    ordinary.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = ["<s>", "a </s> b", "the <unk> word", "line<0x0A>end", "<s>struck</s> out"]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), ordinary)
