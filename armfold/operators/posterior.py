"""Posterior summaries of the arms' Beta(alpha, beta) weights.

Candidates of an issue are its registered arms with at least two events (the
fold keeps their weights at 1 or more).  Per-issue work runs with
``applyInPandas`` grouped by issue: a group holds one issue's registered
candidates, which the registry bounds, and never grows with the event log.
Per-arm quantiles run as an Arrow-batched scalar UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armfold.functions import betadist
from armfold.functions.sampling import DEFAULT_SEED, with_beta_sample


def candidates(registered: DataFrame) -> DataFrame:
    """Registered arms whose weights are a proper Beta posterior (n >= 2)."""
    return registered.where(F.col("n") >= 2)


@F.pandas_udf(T.DoubleType())
def beta_quantile(p: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(betadist.beta_ppf(p.to_numpy(float), a.to_numpy(float), b.to_numpy(float)))


def credible_intervals(arms: DataFrame, level: float = 0.95) -> DataFrame:
    """Posterior mean and equal-tailed credible interval per arm with n >= 2."""
    tail = (1.0 - level) / 2.0
    cand = arms.where(F.col("n") >= 2)
    a, b = F.col("alpha").cast("double"), F.col("beta").cast("double")
    return cand.select(
        "issue", "label", "alpha", "beta",
        (a / (a + b)).alias("mean"),
        beta_quantile(F.lit(tail), a, b).alias("lower"),
        beta_quantile(F.lit(1.0 - tail), a, b).alias("upper"))


_PROB_BEST_SCHEMA = "issue string, label string, pos int, alpha bigint, beta bigint, prob_best double"
_LOSS_SCHEMA = "issue string, label string, alpha bigint, beta bigint, loss double"


def _prob_best_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("pos").reset_index(drop=True)
    probs = betadist.prob_best(pdf["alpha"].to_numpy(float), pdf["beta"].to_numpy(float))
    total = probs.sum()
    if total > 0:
        probs = probs / total
    return pdf.assign(prob_best=probs)[["issue", "label", "pos", "alpha", "beta", "prob_best"]]


def prob_best_arm(registered: DataFrame) -> DataFrame:
    """Probability that each candidate has the highest reward rate in its issue."""
    cand = candidates(registered).select("issue", "label", "pos", "alpha", "beta")
    return cand.groupBy("issue").applyInPandas(_prob_best_group, _PROB_BEST_SCHEMA)


def _loss_group(pdf: pd.DataFrame) -> pd.DataFrame:
    a = pdf["alpha"].to_numpy(float)
    b = pdf["beta"].to_numpy(float)
    if len(pdf) == 1:
        loss = [0.0]
    else:
        best = betadist.expected_max(a, b)
        loss = [max(0.0, best - ai / (ai + bi)) for ai, bi in zip(a, b)]
    return pdf.assign(loss=loss)[["issue", "label", "alpha", "beta", "loss"]]


def expected_loss(registered: DataFrame) -> DataFrame:
    """E[max_k X_k - X_i] for each candidate i of its issue."""
    cand = candidates(registered).select("issue", "label", "alpha", "beta")
    return cand.groupBy("issue").applyInPandas(_loss_group, _LOSS_SCHEMA)


def assign_requests(requests: DataFrame, registered: DataFrame,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Pick a variant per snapshot request by a fresh Thompson draw.

    Each (request, candidate) gets its own Beta(alpha, beta) sample keyed by
    (seed, request_id, label); the request takes the candidate with the largest
    draw.  Requests whose issue has no candidate give no row.
    """
    cand = candidates(registered).select("issue", "label", "alpha", "beta")
    pairs = requests.where(F.col("issue").isNotNull()).select("request_id", "issue").join(cand, "issue")
    key = F.concat(F.lit(f"{int(seed)}:request:"), F.col("request_id").cast("string"),
                   F.lit(":"), F.md5(F.col("label")))
    pairs = with_beta_sample(pairs.withColumn("_key", key), "alpha", "beta", "_key", "_x")
    return (pairs.groupBy("request_id", "issue")
            .agg(F.max_by("label", "_x").alias("label")))
