import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from armfold.llm import quality


@pytest.mark.parametrize("split", ["test", "second", "third"])
def test_accuracy_on_labels_not_seen(spark, sf01, split):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(split)), F.lit(2)) == 0
    scores = quality.quality_scores(docs, labels.where(~unseen))
    assert scores.count() == docs.count()
    judged = scores.join(labels.where(unseen), "doc_id").select("keep", "quality").collect()
    good = [r.keep for r in judged if r.quality == 1]
    bad = [r.keep for r in judged if r.quality == 0]
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_left_out_odds_equal_counting_anew():
    rng = np.random.default_rng(1)
    bins, labels = rng.integers(0, 4, (30, 3)).astype(np.uint8), rng.integers(0, 2, 30)
    got = quality.log_odds_without(quality.table_of(bins, labels), bins, labels)
    for i in range(30):
        others = np.arange(30) != i
        assert np.isclose(got[i], quality.log_odds(quality.table_of(bins[others], labels[others]), bins[i:i + 1])[0])


def test_odd_rows_and_kept_columns(spark):
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (2, "", "en", "s", 0), (None, "some words here", "en", "s", 15),
            (5, "word " * 300_000, "xx", "t", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn(
        "score", F.lit("clash"))
    labels = spark.createDataFrame([(1, 0), (2, 1), (5, 0), (None, 1), (7, None)], "doc_id long, quality int")
    assert quality.quality_scores(docs, labels).count() == 5
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    kept.count()
    assert quality.good_documents(docs, labels.where("false")).count() == 5
    assert quality.quality_scores(docs.where("false"), labels).count() == 0
