import random

from armfold.llm import bpe, token_counts


def test_every_limit_matches_plain_sums(spark):
    rng = random.Random(6)
    texts = [None, "", "a b"] + [" x" * rng.choice([1, 2, 3, 5, 900, 4096, 4097, 9000]) for _ in range(60)]
    codec = bpe.BytePairCodec(bpe.read_ranks(bpe.default_rank_file()))
    lengths = sorted(len(ids) for ids in codec.encode_all(texts))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    histogram = token_counts.length_histogram(docs)
    totals = token_counts.context_limit_totals(histogram)
    rows = totals.collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r.context_limit
        within = [n for n in lengths if n <= limit]
        assert (r.n_docs, r.docs_longer, r.docs_within) == (lengths.count(limit), len(lengths) - len(within), len(within))
        assert (r.tokens_within, r.truncated_tokens) == (sum(within), sum(min(n, limit) for n in lengths))
    cut = token_counts.truncated_totals(histogram, [0, 7, 10**6]).first()
    assert list(cut) == [sum(min(n, x) for n in lengths) for x in (0, 7, 10**6)]
    middle = token_counts.length_quantiles(totals, [0.5, 1]).first()
    assert list(middle) == [lengths[(len(lengths) + 1) // 2 - 1], lengths[-1]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert token_counts.context_limit_totals(token_counts.length_histogram(docs)).count() == 0
