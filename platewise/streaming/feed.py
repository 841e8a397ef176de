"""Streaming jobs that consume the raw review feed."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from platewise.operators import catalog, feeds
from platewise.plans.clustering import ClusteredTable
from platewise.plans.scratch import materialize, materialize_with
from platewise.sources import files
from platewise.sources.schemas import LOCATION, RESTAURANT_REVIEW, REVIEW_COLUMNS
from platewise.sources.stored import CounterTable, KeyedTable
from platewise.streaming.running import StreamJob, first_arrivals

_LAST_RECEIVED_COLUMN = "last_received_at"


class RestaurantReviewStream(StreamJob):
    """Appends each distinct restaurant review version to JSON Lines, enriched with the city."""

    def start(self, feed: DataFrame, businesses: DataFrame) -> None:
        listings = catalog.filter_restaurants(businesses).select(
            "business_id", *LOCATION, "categories"
        )
        restaurants = ClusteredTable(listings, ["business_id"])

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            enriched_reviews = catalog.restaurant_reviews(
                batch_df, restaurants.rows_for(batch_df)
            )
            self._publish(
                "reviews", batch_id, partial(files.write_json, enriched_reviews)
            )

        parsed = feeds.parse_reviews(feed)
        # Deduplicate on a digest to keep the review text out of the state store.
        digest = unhex(sha2(to_json(struct(*REVIEW_COLUMNS)), 256)).alias("digest")
        reviews = feeds.accepted_records(parsed).select(*REVIEW_COLUMNS, digest)
        self._for_each_batch(first_arrivals(reviews, "digest"), process_batch)
        self._append(feeds.rejected_lines(parsed), "quarantine")

    def result(self) -> DataFrame:
        reviews = files.read_json(
            self.spark, f"{self.folder}/reviews", RESTAURANT_REVIEW
        )
        return reviews.drop("batch")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine")


class LiveRatingStream(StreamJob):
    """Maintains each business's rating using the latest version of each review."""

    @cached_property
    def _versions(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/versions", ["review_id"])

    @cached_property
    def _ratings(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/ratings", ["business_id"])

    @cached_property
    def _arrivals(self) -> CounterTable:
        keys = ["business_id", "received_at"]
        return CounterTable(self.spark, f"{self.folder}/arrivals", keys, "sign")

    def start(self, feed: DataFrame) -> None:
        records = feeds.accepted_records(feeds.parse_reviews(feed))
        rating_events = records.select(
            "review_id", "business_id", "stars", *feeds.ARRIVAL_COLUMNS
        )
        self._for_each_batch(rating_events, self._apply)

    def result(self) -> DataFrame:
        mean_expr = "star_sum / review_count AS mean_stars"
        return self._ratings.read().selectExpr(
            "business_id", "review_count", mean_expr, _LAST_RECEIVED_COLUMN
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the aggregates: retract each review's previous version and add its latest."""
        previous = (
            materialize(self._versions.read(batch_id - 1, batch_df))
            if batch_id
            else batch_df.limit(0)
        )
        self._versions.merge(
            feeds.get_latest_records(batch_df.unionByName(previous), "review_id"),
            batch_id,
        )
        additions = self._versions.written_by(batch_id).withColumn("sign", lit(1))
        deltas = additions.unionByName(previous.withColumn("sign", lit(-1)))
        arrivals = self._arrivals
        arrivals.add(
            deltas.groupBy(arrivals.keys).agg(F.sum("sign").alias("sign")), batch_id
        )

        partial_aggs = deltas.selectExpr(
            "business_id",
            "sign AS review_count",
            "sign * stars AS star_sum",
            f"if(sign > 0, received_at, NULL) AS {_LAST_RECEIVED_COLUMN}",
            "struct(received_at, sign) AS move",
        )
        if batch_id:
            stored_ratings = self._ratings.read(batch_id - 1, only=deltas)
            partial_aggs = partial_aggs.unionByName(
                stored_ratings, allowMissingColumns=True
            )
        ratings, metrics = materialize_with(
            partial_aggs.groupBy("business_id").agg(
                F.sum("review_count").alias("review_count"),
                F.sum("star_sum").alias("star_sum"),
                F.max(_LAST_RECEIVED_COLUMN).alias(_LAST_RECEIVED_COLUMN),
                expr(
                    f"max(move).sign < 0 AND max(move).received_at = max({_LAST_RECEIVED_COLUMN}) AS lost"
                ),
            ),
            lost=count_if("lost"),
        )
        if metrics["lost"]:
            ratings = self._with_latest_restored(ratings, batch_id)
        self._ratings.merge(
            ratings.drop("lost"), batch_id, delete_when=col("review_count") == 0
        )

    def _with_latest_restored(self, ratings: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the last received time where an edit moved that review to another business.

        Unlike a sum, a max does not support retraction, so it is rebuilt from the arrival counts.
        """
        remaining = self._arrivals.read(batch_id, only=ratings.filter("lost"))
        latest_arrivals = remaining.groupBy("business_id").agg(
            F.max("received_at").alias("restored")
        )
        joined = ratings.join(latest_arrivals, "business_id", "left")
        return joined.withColumn(
            _LAST_RECEIVED_COLUMN, coalesce("restored", _LAST_RECEIVED_COLUMN)
        ).drop("restored")
