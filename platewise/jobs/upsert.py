"""Review and restaurant tables, maintained by upserting feed records.

Each row stores the arrival time and line id of its source record, and only a newer record can
overwrite it. Merges are therefore idempotent and order-independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from platewise.functions.fields import is_restaurant
from platewise.operators import catalog, feeds
from platewise.operators.tokens import deduplicate_reviews
from platewise.plans.concurrency import run_concurrently
from platewise.plans.scratch import materialize
from platewise.sources.schemas import LISTING_COLUMNS, REVIEW_COLUMNS
from platewise.sources.stored import KeyedTable

DUMP_VERSION = 0


class _FeedBackedTable:
    """A table initialized from a dump, with a quarantine table for invalid feed lines."""

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str]):
        self.key, *self.fields = columns
        self.table = KeyedTable(spark, f"{folder}/table", [self.key], keep_deleted=True)
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["line_id"])

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version).drop(*feeds.ARRIVAL_COLUMNS)

    def _load(self, df: DataFrame) -> None:
        null_arrival_cols = (
            "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
            "bigint(NULL) AS line_id",
        )
        self.table.merge(
            df.selectExpr(self.key, *self.fields, *null_arrival_cols), DUMP_VERSION
        )

    def _merge(self, parsed_df: DataFrame, delete_when: Column | None = None) -> None:
        parsed_df = materialize(parsed_df)
        arrival_order = struct(*feeds.ARRIVAL_COLUMNS)
        existing_df = self.table.read_with_deleted().select(
            self.key, arrival_order.alias("stored")
        )
        updates = (
            feeds.get_latest_records(feeds.accepted_records(parsed_df), self.key)
            .join(existing_df, self.key, "left")
            .filter(col("stored.line_id").isNull() | (arrival_order > col("stored")))
            .select(self.key, *self.fields, *feeds.ARRIVAL_COLUMNS)
        )
        run_concurrently(
            parsed_df.sparkSession,
            lambda: self.quarantine.merge(feeds.rejected_lines(parsed_df)),
            lambda: self.table.merge(updates, delete_when=delete_when),
        )

    def _beside_dump(self) -> DataFrame:
        """Return the latest record per key, with its `action` relative to the initial dump."""
        current_df = self.table.read_with_deleted()
        dump_df = self.read(DUMP_VERSION).select(
            self.key, struct(*self.fields).alias("dumped")
        )
        action = (
            when(col("dumped").isNull(), "inserted")
            .when(col("dumped").eqNullSafe(struct(*self.fields)), "unchanged")
            .otherwise("updated")
        )
        feed_df = current_df.filter("line_id IS NOT NULL").join(
            dump_df, self.key, "left"
        )
        unchanged_df = current_df.filter("line_id IS NULL").withColumn(
            "action", lit("unchanged")
        )
        diff_df = (
            feed_df.withColumn("action", action)
            .drop("dumped")
            .unionByName(unchanged_df)
        )
        return diff_df.drop(*feeds.ARRIVAL_COLUMNS)


class ReviewStore(_FeedBackedTable):
    """Table holding the latest version of each review. Reviews are never deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, REVIEW_COLUMNS)

    def load(self, reviews: DataFrame) -> None:
        """Deduplicate and load the initial dump. No-op if it is already loaded."""
        self._load(deduplicate_reviews(reviews, *self.fields))

    def merge(self, feed: DataFrame) -> None:
        self._merge(feeds.parse_reviews(feed))

    def actions(self) -> DataFrame:
        """Return all reviews, marked `inserted`, `updated` or `unchanged` since the dump."""
        return self._beside_dump()

    def changes(self, version: int) -> DataFrame:
        """Return the changelog for `version`: new rows with `sign` 1, replaced rows with -1."""
        upserted_df = self.table.written_by(version).drop(*feeds.ARRIVAL_COLUMNS)
        added_df = upserted_df.withColumn("sign", lit(1))
        if version == DUMP_VERSION:
            return added_df
        replaced_df = self.table.read(version - 1, only=upserted_df).drop(
            *feeds.ARRIVAL_COLUMNS
        )
        return added_df.unionByName(replaced_df.withColumn("sign", lit(-1)))


class RestaurantStore(_FeedBackedTable):
    """One row per restaurant. A business is deleted if its latest record is not a restaurant."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, LISTING_COLUMNS)

    def load(self, businesses: DataFrame) -> None:
        """Load the restaurants from the initial dump. No-op if they are already loaded."""
        self._load(catalog.filter_restaurants(businesses))

    def merge(self, feed: DataFrame) -> None:
        self._merge(feeds.parse_businesses(feed), delete_when=~is_restaurant())

    def actions(self) -> DataFrame:
        """Return current and former restaurants with their `action` since the dump.

        The action is `inserted`, `updated`, `deleted` or `unchanged`.
        """
        df = self._beside_dump().filter(is_restaurant() | (col("action") != "inserted"))
        return df.withColumn(
            "action", when(is_restaurant(), df.action).otherwise("deleted")
        )
