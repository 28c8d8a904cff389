import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bugscope.llm.bpe import SPLIT_PATTERN, ByteBpe, encode_documents, merge_piece, read_ranks, token_digests


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def both(ranks):
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return ByteBpe(ranks), reference


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=200) | st.text(alphabet=" \n\t'srelvmtdA1!é\x1c\x85", max_size=60))
def test_same_ids_as_the_public_library(both, text):
    bpe, reference = both
    ids = next(bpe.encode([text]))
    assert ids.tolist() == reference.encode_ordinary(text)
    assert bpe.decode(ids) == text.encode()


def test_short_and_long_pieces_merge_alike(both, ranks):
    bpe, reference = both
    piece = "abcdefgh" * 2000
    assert next(bpe.encode([piece])).tolist() == reference.encode_ordinary(piece)
    for length in (2, 3, 8, 9, 16, 17):
        assert next(bpe.encode([piece[:length]])).tolist() == list(merge_piece(piece[:length].encode(), ranks))


def test_documents_keep_their_rows_and_columns(spark, ranks):
    rows = [(1, "Hello  world", "x"), (1, "Hello  world", "x"), (2, None, "y"), (3, "", "z"), (None, "é" * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = encode_documents(docs, ranks).collect()
    assert len(got) == 5 and got[0].asDict().keys() == {"doc_id", "text", "token_ids", "decoded"}
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in got)
    digests = {r.doc_id: r for r in token_digests(docs, ranks).collect()}
    assert digests[2].n_tokens == digests[3].n_tokens == 0 and digests[2].ids_sha256 == digests[3].ids_sha256
    assert encode_documents(docs.where("false"), ranks).count() == 0
