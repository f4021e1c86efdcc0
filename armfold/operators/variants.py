"""Variants that producers spell in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from armfold.operators.blocks import Blocks
from armfold.operators.fold import fold_weights
from armfold.operators.joins import join_per_key

ARM = ["issue", "label"]


@F.pandas_udf(StringType())
def plain_label(labels: pd.Series) -> pd.Series:
    """Labels without outer spaces, case and composition, none of which readers see as a difference."""
    return labels.map(lambda label: unicodedata.normalize("NFC", label.strip(" ").casefold()))


def split_variants(deltas: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Variants with several spellings, folded as one arm: ``issue, variant, labels, events, alpha, beta``.

    The weights come from all events in log order; the spellings' own weights do not add up to them.
    Labels are compared once per arm, and only events of split variants are folded.
    """
    arms = deltas.select(*ARM).distinct().withColumn("variant", plain_label("label"))
    split = (arms.groupBy("issue", "variant").agg(F.array_sort(F.collect_set("label")).alias("labels"))
             .where(F.size("labels") > 1))
    spellings = split.select("issue", "variant", F.explode("labels").alias("label"))
    merged = join_per_key(deltas, spellings, ARM).withColumn("label", F.col("variant")).drop("variant")
    weights = fold_weights(merged, blocks=blocks).withColumnsRenamed({"label": "variant", "n": "events"})
    return split.join(weights, ["issue", "variant"]).select("issue", "variant", "labels", "events", "alpha", "beta")
