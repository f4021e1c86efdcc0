"""The bandit stream: fold event records into arm weights as they arrive.

Each micro-batch continues the arms' stored weights with the batch fold, which splits a hot
arm over many tasks.  It scores and publishes every arm version, stores the arms that changed
and, with a registry, the best arm of each experiment.  Lookups, snapshots and best-arm reads
take the newest committed version, one micro-batch behind the stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armfold.functions.sampling import DEFAULT_SEED, with_thompson_score
from armfold.operators import registry as reg
from armfold.operators.blocks import even_blocks
from armfold.operators.events import arm_key, delta_columns
from armfold.operators.fold import fold_changelog
from armfold.sources.records import OK
from armfold.streaming.log_stream import LogStream

ARM = ["issue", "label"]


def newest_arms(versions: DataFrame) -> DataFrame:
    """Each arm's latest weights; a late record never moves last_seq back."""
    # One aggregate per number: for a struct of them all, Spark would have to sort the versions first.
    return versions.groupBy(*ARM).agg(F.max("n").alias("n"), F.max("last_seq").alias("last_seq"),
                                      *[F.max_by(c, "n").alias(c) for c in ("alpha", "beta", "score")])


@dataclass
class BanditStream(LogStream):
    """One deployment of the stream.

    ``publish`` is called with each batch's arm records, for example to send them to a message
    bus.  It runs before the batch is committed, so after a failure records may be sent again.
    """

    registry: DataFrame | None = None
    seed: int = DEFAULT_SEED
    publish: Callable[[DataFrame], None] | None = None

    def without_copies(self, records: DataFrame, folder: str) -> DataFrame:
        """All records: the fold drops copies where it has an arm's records in order, which takes no shuffle of its own."""
        return records

    def write_log(self, fresh: DataFrame, folder: str) -> None:
        earlier = self.folders()
        deltas = fresh.where(F.col("status") == OK).select(
            "seq", "issue", F.col("arm_label").alias("label"), *delta_columns(F.col("action")))
        start = None
        if earlier:
            start = newest_arms(self.read("arms", earlier)).select(
                *ARM, F.col("alpha").alias("a0"), F.col("beta").alias("b0"), F.col("n").alias("n0"))
        changes = with_thompson_score(fold_changelog(deltas, start, even_blocks(fresh)), self.seed)
        reg.published_records(changes).write.parquet(f"{folder}/changelog")

    def changed_tables(self, log: str, earlier: list[str]) -> dict[str, DataFrame]:
        published = self.read("changelog", [log])
        if self.publish is not None:
            self.publish(published)
        changed = newest_arms(published.withColumnRenamed("seq", "last_seq"))
        if self.registry is None:
            return {"arms": changed}
        known = newest_arms(self.read("arms", earlier).unionByName(changed)) if earlier else changed
        return {"arms": changed, "best_arms": reg.best_arm(reg.registered_arms(self.registry, known))}

    def full_tables(self, folders: list[str]) -> dict[str, DataFrame]:
        tables = {"arms": newest_arms(self.read("arms", folders))}
        if self.registry is not None:
            tables["best_arms"] = self.read("best_arms", folders[-1:])
        return tables

    def changelog(self) -> DataFrame:
        """All arm records published so far."""
        return self.read_log("changelog")

    def current_arms(self) -> DataFrame:
        """The arm table of the newest version."""
        return newest_arms(self.read("arms", self.folders()))

    def arm(self, issue: str, label: str) -> DataFrame:
        """The current state of one arm: one row, or none if it was never seen."""
        return self.current_arms().where((F.col("issue") == issue) & (F.col("label") == label))

    def best_arms(self) -> DataFrame:
        return self.read("best_arms", self.folders()[-1:])

    def state_dump(self) -> DataFrame:
        """Every arm the stream has stored, registered or not, with its published key."""
        return self.current_arms().select(arm_key(F.col("issue"), F.col("label")).alias("arm_key"),
                                          "issue", "label", "n", "alpha", "beta", "score")
