"""The registry of running experiments and the read side built on it.

The registry lists, per issue, its labels in display order (``pos``).  It is a
curated dimension table; every group collected here is one issue's registered
labels, so no group grows with the event log.  Joins against it are left to the
adaptive planner, which broadcasts the side it measures small and otherwise
uses a skew-split sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armfold.operators.events import arm_key

ARM = ["issue", "label"]
ARM_DOC_FIELDS = ["issue", "label", "alpha", "beta", "score"]


def arm_doc(prefix: str = "") -> Column:
    """struct(issue, label, alpha, beta, score): the published form of an arm."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ARM_DOC_FIELDS])


def arm_json(prefix: str = "") -> Column:
    """Compact JSON ``{"issue","label","alpha","beta","score"}`` of an arm."""
    return F.to_json(arm_doc(prefix))


def published_records(changes: DataFrame) -> DataFrame:
    """Arm versions as published records: key = arm key, value = arm JSON."""
    return changes.select("seq", "issue", "label", "n", "alpha", "beta", "score",
                          arm_key(F.col("issue"), F.col("label")).alias("key"), arm_json().alias("value"))


def requested_issues(requests: DataFrame) -> DataFrame:
    """Distinct non-null requested issues."""
    return requests.where(F.col("issue").isNotNull()).select("issue").distinct()


def _ordered(values: Column, pos: Column) -> Column:
    """Collect ``values`` of a group in ``pos`` order (nulls from outer joins dropped)."""
    pairs = F.array_sort(F.collect_list(F.when(values.isNotNull(), F.struct(pos.alias("p"),
                                                                           values.alias("v")))))
    return F.transform(pairs, lambda x: x["v"])


def resolve_registry(issues: DataFrame, registry: DataFrame) -> DataFrame:
    """Each issue with its registered labels in ``pos`` order; ``[]`` when unregistered."""
    joined = issues.join(registry.select("issue", "pos", "label"), "issue", "left")
    return joined.groupBy("issue").agg(_ordered(F.col("label"), F.col("pos")).alias("labels"))


def registered_arms(registry: DataFrame, arms: DataFrame) -> DataFrame:
    """Registered arms that have state: ``issue, label, pos, alpha, beta, n, score``."""
    return (registry.select("issue", "label", "pos")
            .join(arms.select(*ARM, "alpha", "beta", "n", "score"), ARM)
            .select(*ARM, "pos", "alpha", "beta", "n", "score"))


def issue_snapshots(issues: DataFrame, registry: DataFrame, arms: DataFrame) -> DataFrame:
    """Each issue with its registered arm states in registry order (``[]`` when none)."""
    reg = registered_arms(registry, arms)
    joined = issues.join(reg, "issue", "left")
    return joined.groupBy("issue").agg(
        _ordered(F.when(F.col("label").isNotNull(), arm_doc()), F.col("pos")).alias("arms"))


def snapshot_json(issue: Column, arms: Column) -> Column:
    """Compact JSON ``{"issue":I,"arms":[...]}``."""
    return F.to_json(F.struct(issue.alias("issue"), arms.alias("arms")))


def best_arm(registered: DataFrame) -> DataFrame:
    """Per issue, the registered arm with the highest stored score (ties: smaller pos)."""
    order = Window.partitionBy("issue").orderBy(F.col("score").desc(), F.col("pos").asc())
    return (registered.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("issue", "label", "pos", "alpha", "beta", "n", "score"))


def lookup_arms(requests: DataFrame, arms: DataFrame) -> DataFrame:
    """Answer single-arm lookups against the current arm table.

    ``status`` is ``bad_request`` when issue or arm_label is null, ``found``
    when the exact pair has state (registered or not), else ``not_found``.
    """
    state = arms.select(F.col("issue").alias("_i"), F.col("label").alias("_l"),
                        "alpha", "beta", "n", "score")
    joined = requests.join(state, (requests["issue"] == state["_i"])
                           & (requests["arm_label"] == state["_l"]), "left")
    status = (F.when(F.col("issue").isNull() | F.col("arm_label").isNull(), F.lit("bad_request"))
              .when(F.col("_i").isNotNull(), F.lit("found"))
              .otherwise(F.lit("not_found")))
    found = F.col("_i").isNotNull()
    doc = F.to_json(F.struct(F.col("_i").alias("issue"), F.col("_l").alias("label"),
                             "alpha", "beta", "score"))
    return joined.select("request_id", "issue", "arm_label", status.alias("status"),
                         "alpha", "beta", "n", "score", F.when(found, doc).alias("document"))


def answer_snapshot_requests(requests: DataFrame, registry: DataFrame,
                             arms: DataFrame) -> DataFrame:
    """One row per snapshot request: ``request_id, issue, status, arm_labels, document``.

    Snapshots are built once per distinct requested issue and joined back to
    the requests, so a popular issue is not rebuilt per request.
    """
    snaps = issue_snapshots(requested_issues(requests), registry, arms)
    joined = requests.join(snaps.withColumnRenamed("issue", "_si"),
                           requests["issue"] == F.col("_si"), "left")
    ok = F.col("issue").isNotNull()
    return joined.select(
        "request_id", "issue",
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad_request")).alias("status"),
        F.when(ok, F.transform(F.col("arms"), lambda a: a["label"])).alias("arm_labels"),
        F.when(ok, snapshot_json(F.col("issue"), F.col("arms"))).alias("document"))


def export_snapshots(registry: DataFrame, arms: DataFrame) -> DataFrame:
    """One JSON snapshot per registered issue: ``issue, arm_count, document``."""
    snaps = issue_snapshots(registry.select("issue").distinct(), registry, arms)
    return snaps.select("issue", F.size("arms").alias("arm_count"),
                        snapshot_json(F.col("issue"), F.col("arms")).alias("document"))


def registry_gaps(registry: DataFrame, arms: DataFrame) -> DataFrame:
    """Arms in exactly one of the registry and the arm table, by exact (issue, label).

    ``gap``: ``registered_unseen``, ``unregistered_label`` (issue registered,
    label not) or ``unregistered_issue``.  ``events`` is the arm's n (0 if unseen).
    """
    reg = registry.select("issue", "label", F.lit(True).alias("_reg"))
    seen = arms.select("issue", "label", "n")
    both = reg.join(seen, ARM, "full_outer").where(F.col("_reg").isNull() | F.col("n").isNull())
    reg_issues = registry.select(F.col("issue").alias("_ri")).distinct()
    both = both.join(reg_issues, both["issue"] == F.col("_ri"), "left")
    gap = (F.when(F.col("n").isNull(), F.lit("registered_unseen"))
           .when(F.col("_ri").isNotNull(), F.lit("unregistered_label"))
           .otherwise(F.lit("unregistered_issue")))
    return both.select("issue", "label", gap.alias("gap"),
                       F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("events"))
