"""Quality scores from two classifiers that teach each other.

One classifier sees only what a text says, the other only what is recorded about its page:
source, language and length.  Each round, every document that one
of them is sure about becomes a training example for the other.  Both are naive Bayes
models over binned features, so training is nothing but counting, and a round is one
aggregation over all documents.  A last model calibrates and combines the two.  It is fitted on
labelled documents, each judged by counts that leave this document out, as new ones will be.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.llm.common import read_table, row_slices, stored
from armfold.llm.logistic import fit_logistic
from armfold.llm.words import words_of

BINS = 32
ROUNDS = 3
SURE = 0.98
PSEUDO_WEIGHT = 0.5
MAX_LABELLED = 50_000
KEEP_SCORE = 0.5
SLICE_CHARS = 1 << 21
TEXT_FEATURES, PAGE_FEATURES = 9, 3


def log_bin(values: np.ndarray, least: float, most: float) -> np.ndarray:
    """Bins of equal ratio between two bounds; what lies outside falls into the outer bins."""
    place = np.log(np.maximum(values, least) / least) / np.log(most / least) * (BINS - 1)
    return np.clip(place, 0, BINS - 1).astype(np.uint8)


def text_bins(texts: list[str | None]) -> np.ndarray:
    """Binned content features: characters by kind, word lengths, and how words repeat."""
    out = np.zeros((len(texts), TEXT_FEATURES), dtype=np.uint8)
    byte = np.arange(256)
    lower, upper = (byte >= 97) & (byte < 123), (byte >= 65) & (byte < 91)
    digit, space, wide = (byte >= 48) & (byte < 58), (byte == 32) | ((byte > 8) & (byte < 14)), byte >= 128
    kinds = np.select([lower | wide, upper, digit, space], [0, 1, 2, 3], 4).astype(np.uint8)
    for start, stop in row_slices(texts, SLICE_CHARS):
        part = texts[start:stop]
        words = words_of(part)
        counts = np.zeros((len(part), 5))
        for i, text in enumerate(part):
            if text:
                counts[i] = np.bincount(kinds[np.frombuffer(text.encode(), dtype=np.uint8)], minlength=5)
        # Shares of a text of a few words say little: added amounts draw them towards plain prose.
        n_bytes, n_words = counts.sum(axis=1) + 60, words.counts + 10
        row = np.repeat(np.arange(len(part)), words.counts)
        again = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])][:len(row)]
        order = np.lexsort((words.hashes, row))
        new = np.r_[True, (np.diff(row[order]) != 0) | (np.diff(words.hashes[order]) != 0)][:len(row)]
        distinct = np.bincount(row[order][new], minlength=len(part))
        first = np.flatnonzero(new)
        most = np.zeros(len(part))
        np.maximum.at(most, row[order][first], np.diff(np.r_[first, len(row)]))
        share = [counts[:, 1] / n_bytes, counts[:, 2] / n_bytes, counts[:, 3] / n_bytes, counts[:, 4] / n_bytes,
                 counts[:, 4] / n_words, np.bincount(row[again], minlength=len(part)) / n_words,
                 (words.counts - distinct) / n_words, most / n_words]
        out[start:stop] = np.stack([*(log_bin(s, 1e-3, 2.0) for s in share), log_bin(n_bytes / n_words, 1, 50)], axis=1)
    return out


def page_bins(source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> np.ndarray:
    """Binned metadata features: source, language and recorded length."""
    named = [np.array([crc32(str(v).encode()) % BINS if v is not None else 0 for v in column], dtype=np.uint8)
             for column in (source, lang)]
    return np.stack([*named, log_bin(n_chars.fillna(0).to_numpy(dtype=float) + 1, 1, 1e6)], axis=1)


def table_of(bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Counts by label, feature and bin."""
    width = bins.shape[1]
    at = (labels[:, None] * width + np.arange(width)) * BINS + bins
    return np.bincount(at.ravel(), minlength=2 * width * BINS).reshape(2, width, BINS).astype(float)


def log_odds(counts: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The naive Bayes log odds of label 1, averaged down for features that say the same."""
    smooth = counts + 0.5
    each = np.log(smooth[1] / smooth[1].sum(axis=1, keepdims=True)) - np.log(smooth[0] / smooth[0].sum(axis=1, keepdims=True))
    n = counts[:, 0].sum(axis=1) + 1
    width = bins.shape[1]
    return np.log(n[1] / n[0]) + each[np.arange(width), bins].sum(axis=1) / np.sqrt(width)


def log_odds_without(counts: np.ndarray, bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The log odds of rows that ``counts`` include, each as if its own row had not been counted."""
    own = np.stack([labels == 0, labels == 1]).astype(float)
    width = bins.shape[1]
    n = counts[:, 0].sum(axis=1)[:, None] - own
    each = (counts[:, np.arange(width), bins] + 0.5 - own[:, :, None]) / (n + 0.5 * BINS)[:, :, None]
    return np.log((n[1] + 1) / (n[0] + 1)) + np.log(each[1] / each[0]).sum(axis=1) / np.sqrt(width)


class QualityModel:
    """Counts of both views and the model that combines their log odds."""

    def __init__(self, text: np.ndarray, page: np.ndarray, judge):
        self.text, self.page, self.judge = text, page, judge

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return self.judge.predict(np.c_[log_odds(self.text, text), log_odds(self.page, page)])


def binned_documents(docs: DataFrame) -> DataFrame:
    """The binned features of both views of every document, a few bytes each: doc_id, text_bins, page_bins."""

    @F.pandas_udf("text_bins binary, page_bins binary")
    def bins(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"text_bins": [b.tobytes() for b in text_bins(list(text))],
                             "page_bins": [b.tobytes() for b in page_bins(source, lang, n_chars)]})

    return docs.select("doc_id", bins("text", F.col("source").cast("string"), F.col("lang").cast("string"),
                                      F.col("n_chars").cast("double")).alias("bins")).select("doc_id", "bins.*")


def as_bins(column: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint8).reshape(-1, width)


def exchanged_counts(features: DataFrame, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count, over all documents, the examples that each view is sure about for the other one."""
    limit = np.log(SURE / (1 - SURE))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for_text, for_page = np.zeros_like(text), np.zeros_like(page)
        for batch in batches:
            own, other = as_bins(batch["text_bins"], TEXT_FEATURES), as_bins(batch["page_bins"], PAGE_FEATURES)
            by_text, by_page = log_odds(text, own), log_odds(page, other)
            sure = np.abs(by_page) > limit
            for_text += table_of(own[sure], (by_page[sure] > 0).astype(np.int64))
            sure = np.abs(by_text) > limit
            for_page += table_of(other[sure], (by_text[sure] > 0).astype(np.int64))
        every = np.r_[for_text.ravel(), for_page.ravel()]
        at = np.flatnonzero(every)
        yield pd.DataFrame({"at": at, "n": every[at]})

    total = np.zeros(text.size + page.size)
    counted = (features.select("text_bins", "page_bins").mapInPandas(count, "at long, n double")
               .groupBy("at").agg(F.sum("n").alias("n")).toPandas())
    total[counted["at"].to_numpy(dtype=np.int64)] = counted["n"]
    return total[:text.size].reshape(text.shape), total[text.size:].reshape(page.shape)


def train_quality(features: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                  rounds: int = ROUNDS) -> QualityModel:
    """Train both views from ``labels`` (doc_id, quality) and all documents' features.

    At most ``max_labelled`` labelled documents start and calibrate the models; every other
    document takes part through the exchange.  Pseudo-labelled counts are scaled so that they
    weigh no more than half of the labelled ones.  Null labels are left out.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled))
    known = features.join(F.broadcast(chosen), "doc_id").select("text_bins", "page_bins", "quality").toPandas()
    label = known["quality"].to_numpy(dtype=np.int64)
    own, other = as_bins(known["text_bins"], TEXT_FEATURES), as_bins(known["page_bins"], PAGE_FEATURES)
    text = first_text = table_of(own, label)
    page = first_page = table_of(other, label)
    for _ in range(rounds if len(set(label)) == 2 else 0):
        more_text, more_page = exchanged_counts(features, text, page)
        text, page = joined(first_text, more_text), joined(first_page, more_page)
    unseen = np.c_[log_odds_without(text, own, label), log_odds_without(page, other, label)]
    judge = fit_logistic(unseen, label.astype(float))
    return QualityModel(text, page, judge)


def joined(labelled: np.ndarray, pseudo: np.ndarray) -> np.ndarray:
    """Add pseudo-labelled counts, class by class, at half the weight of the labelled ones at most."""
    n, m = labelled[:, :1].sum(axis=2, keepdims=True), pseudo[:, :1].sum(axis=2, keepdims=True)
    return labelled + pseudo * np.minimum(1.0, PSEUDO_WEIGHT * n / np.maximum(m, 1))


def scored(features: DataFrame, model: QualityModel) -> DataFrame:
    @F.pandas_udf("double")
    def score(text: pd.Series, page: pd.Series) -> pd.Series:
        return pd.Series(model.score(as_bins(text, TEXT_FEATURES), as_bins(page, PAGE_FEATURES)))

    return features.withColumn("score", score("text_bins", "page_bins"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each document is of good quality: doc_id, score, keep.

    Null and empty texts are scored like others.  Without labels of both kinds all documents
    get the same score: the share of good labels, or 1 without any label.
    """
    features = stored(binned_documents(docs), "quality-features")
    if labels.where("quality is not null").isEmpty():
        return features.select("doc_id", F.lit(1.0).alias("score"), F.lit(True).alias("keep"))
    model = train_quality(features, labels)
    return scored(features, model).select("doc_id", "score", (F.col("score") >= KEEP_SCORE).alias("keep"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents whose quality score is at least one half, with all their columns."""
    if labels.where("quality is not null").isEmpty():
        return docs
    model = train_quality(stored(binned_documents(docs), "quality-features"), labels)

    @F.pandas_udf("boolean")
    def keep(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_bins(list(text)), page_bins(source, lang, n_chars)) >= KEEP_SCORE)

    return docs.where(keep("text", F.col("source").cast("string"), F.col("lang").cast("string"),
                           F.col("n_chars").cast("double")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
