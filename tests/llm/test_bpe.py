import hashlib
import os
import random

import pytest
import tiktoken

from armfold.llm import bpe


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=bpe.read_ranks(bpe.default_rank_file()))


def odd_texts():
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n  x", "it's 12 o'clock", "Straße über　alles", "👩‍👩‍👧 ok", "<|endoftext|>", "a" * 5000,
             "".join(rng.choice("abeno") for _ in range(30_000))]
    return texts + ["".join(rng.choice("ab \n\t'st19,. é ") for _ in range(rng.randint(0, 14))) for _ in range(400)]


def test_ids_and_bytes_match_the_library(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    both = bpe.decode_documents(bpe.encode_documents(docs)).collect()
    digests = {r.doc_id: r for r in bpe.round_trip_digests(docs).collect()}
    assert len(both) == len(digests) == len(texts)
    for row in both:
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.token_ids == ids
        assert bytes(row.decoded) == text.encode()
        digest = digests[row.doc_id]
        assert (digest.n_tokens, digest.is_exact) == (len(ids), True)
        assert digest.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_lower_rank_that_comes_up_goes_first():
    ranks = {bytes([b]): 10 + b for b in range(256)} | {b"bc": 5, b"abc": 1, b"abcd": 3, b"de": 4}
    codec = bpe.BytePairCodec(ranks)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice("abcde") for _ in range(rng.randint(1, 12)))
        assert next(codec.encode_all([text])).tolist() == library.encode_ordinary(text)


def test_rank_file_is_an_argument_and_empty_table_gives_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert bpe.encode_documents(docs, path).count() == 0
