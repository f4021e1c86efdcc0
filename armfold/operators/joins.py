"""Joins in which one key may hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows to a table with one row per key, dealing a busy key over several tasks.

    Adaptive execution splits the partition of a busy key only where both sides reach the join
    straight from a shuffle.  An aggregate computed on the join's keys doesn't: it shares its
    shuffle with the join.  The hint moves its few rows once more and so sets it apart.
    """
    return rows.join(per_key.hint("rebalance"), keys, how)
