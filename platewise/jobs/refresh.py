"""Incrementally refreshed tables derived from the review table.

Profiles and pair counts share the version number of the review table they reflect. A refresh
applies each pending version in its own atomic commit, so it can be interrupted and rerun
without double counting.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from platewise.jobs.upsert import DUMP_VERSION, ReviewStore
from platewise.operators import aspects, cooccurrence
from platewise.operators.cooccurrence import PAIR_KEY
from platewise.operators.ratings import VISIT_KEY, rating_matrix, usable_ratings
from platewise.plans.scratch import materialize
from platewise.sources.stored import CounterTable, KeyedTable, VersionedTable


def _missing_versions(
    derived_table: VersionedTable, review_store: ReviewStore
) -> range:
    return range(derived_table.version + 1, review_store.table.version + 1)


class ProfileStore:
    """Aspect profiles, stored as running sums so that reviews can be added and retracted.

    Retracting a replaced review requires rescoring it, so the lexicon must not change.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, ["business_id"])

    def read(self) -> DataFrame:
        return aspects.profile_means(self.table.read())

    def apply(self, changes: DataFrame, lexicon: DataFrame, version: int) -> None:
        """Add reviews with `sign` 1, retract those with -1, and upsert the affected profiles."""
        signed_df = changes.withColumn("review_id", concat_ws(" ", "review_id", "sign"))
        positivity = aspects.review_positivity(
            signed_df, lexicon, "business_id", "stars", "sign"
        )
        sums = aspects.profile_sums(positivity, "sign")
        if self.table.version >= 0:
            deltas = materialize(sums)
            sums = aspects.add_profile_sums(self.table.read(only=deltas), deltas)
        self.table.merge(sums, version, delete_when=col("review_count") == 0)

    def refresh(self, review_store: ReviewStore, lexicon: DataFrame) -> None:
        for version in _missing_versions(self.table, review_store):
            self.apply(review_store.changes(version), lexicon, version)


class _PairTable(CounterTable):
    def _combine(self, base: DataFrame, change_sets: list[DataFrame]) -> DataFrame:
        df = reduce(DataFrame.unionByName, change_sets, base)
        totals = cooccurrence.sum_pairs(
            df, df, f"sum({self.counter}) AS {self.counter}"
        )
        return totals.filter(col(self.counter) != 0)


class PairCountStore:
    """Co-occurrence counts, with each unordered pair stored once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = _PairTable(spark, folder, PAIR_KEY, "cooccurrence")

    def refresh(self, review_store: ReviewStore) -> None:
        for version in _missing_versions(self.table, review_store):
            ratings = usable_ratings(review_store.changes(version))
            deltas = (
                ratings.groupBy(VISIT_KEY)
                .agg(F.sum("sign").alias("n"))
                .filter("n != 0")
            )
            if version == DUMP_VERSION:
                increments = cooccurrence.pair_counts(materialize(deltas))
            else:
                previous_ratings = rating_matrix(review_store.read(version - 1))
                increments = cooccurrence.pair_count_changes(
                    previous_ratings, materialize(deltas)
                )
            self.table.add(increments, version)

    def changed_since(self, version: int) -> DataFrame:
        """Return the ordered pairs whose count changed since `version`, with old and new counts."""
        deltas = self.table.increments_after(version).withColumnRenamed(
            "cooccurrence", "move"
        )
        df = self.table.read(version).unionByName(deltas, allowMissingColumns=True)
        agg_exprs = "coalesce(sum(cooccurrence), 0) AS old_count", "sum(move) AS move"
        changed_pairs = cooccurrence.sum_pairs(df, df, *agg_exprs).filter(
            "move IS NOT NULL"
        )
        counts = changed_pairs.selectExpr(
            *PAIR_KEY, "old_count", "old_count + move AS new_count"
        )
        return cooccurrence.to_ordered_pairs(counts)


class ServedRecommendations:
    """Serving table of recommendations, updated for all users in a single atomic commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, VISIT_KEY)

    def publish(self, recommendations: DataFrame) -> None:
        """Upsert and delete rows so the table matches `recommendations` (user, business, score)."""
        changes = recommendations.select(*VISIT_KEY, "score")
        if self.table.version >= 0:
            joined_df = _join_old_and_new_scores(self.table.read(), changes)
            diff_df = joined_df.filter("old_score IS DISTINCT FROM new_score")
            changes = diff_df.selectExpr(*VISIT_KEY, "new_score AS score")
        self.table.merge(changes, delete_when=col("score").isNull())

    def compared_with(self, version: int) -> DataFrame:
        """Diff against `version`, marking rows `added`, `dropped` or `kept`, with both scores."""
        action_sql = """
            CASE WHEN old_score IS NULL THEN 'added'
                 WHEN new_score IS NULL THEN 'dropped'
                 ELSE 'kept' END"""
        joined_df = _join_old_and_new_scores(
            self.table.read(version), self.table.read()
        )
        return joined_df.selectExpr(
            *VISIT_KEY, f"{action_sql} AS action", "old_score", "new_score"
        )


def _join_old_and_new_scores(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumnRenamed("score", "old_score").join(
        new_df.withColumnRenamed("score", "new_score"), VISIT_KEY, "full"
    )
