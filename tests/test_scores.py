import numpy as np

from armfold.functions import betadist
from armfold.functions.sampling import with_thompson_score


def _versions(spark, pairs, copies):
    rows = [(f"issue-{i % 97}", f"label-{i}", n, a, b)
            for i in range(copies) for n, (a, b) in enumerate(pairs, start=2)]
    return spark.createDataFrame(rows, "issue string, label string, n long, alpha long, beta long")


def test_first_version_scores_zero(spark):
    df = spark.createDataFrame([("i", "l", 1, 0, 1), ("i", "m", 1, 1, -1)],
                               "issue string, label string, n long, alpha long, beta long")
    assert [r.score for r in with_thompson_score(df).collect()] == [0.0, 0.0]


def test_scores_follow_the_beta_law(spark):
    pairs = [(1, 1), (6, 25), (61, 40), (11, 1)]
    rows = with_thompson_score(_versions(spark, pairs, 3000)).collect()
    for n, (a, b) in enumerate(pairs, start=2):
        sample = np.sort([r.score for r in rows if r.n == n])
        cdf = betadist.beta_cdf(sample, a, b)
        m = len(sample)
        ks = max(np.max(np.arange(1, m + 1) / m - cdf), np.max(cdf - np.arange(0, m) / m))
        assert ks < 1.63 / np.sqrt(m) + 0.005, (a, b, ks)


def test_scores_depend_only_on_identity(spark):
    df = _versions(spark, [(6, 25)], 200)
    one = {(r.issue, r.label): r.score for r in with_thompson_score(df.repartition(1)).collect()}
    many = {(r.issue, r.label): r.score for r in with_thompson_score(df.repartition(7)).collect()}
    assert one == many
    other_seed = {(r.issue, r.label): r.score for r in with_thompson_score(df, seed=7).collect()}
    assert sum(one[k] == other_seed[k] for k in one) == 0
