"""Streaming jobs that consume typed review records."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, trunc

from platewise.functions.fields import has_valid_stars, parse_review_date
from platewise.jobs.refresh import PairCountStore, ProfileStore
from platewise.operators import cooccurrence, ratings
from platewise.operators.ratings import VISIT_KEY
from platewise.plans.scratch import materialize
from platewise.sources.schemas import LOCATION
from platewise.sources.stored import CounterTable, KeyedTable
from platewise.streaming.running import StreamJob, first_arrivals


class AspectProfileStream(StreamJob):
    """Incrementally updates aspect profiles. Each review is scored once, on first arrival."""

    @cached_property
    def _profiles(self) -> ProfileStore:
        return ProfileStore(self.spark, f"{self.folder}/profiles")

    def start(self, reviews: DataFrame, lexicon: DataFrame) -> None:
        valid_reviews = reviews.select(
            "review_id", "business_id", "stars", "text"
        ).dropna()
        deduped = valid_reviews.transform(first_arrivals, "review_id").withColumn(
            "sign", lit(1)
        )
        self._for_each_batch(
            deduped, lambda df, batch_id: self._profiles.apply(df, lexicon, batch_id)
        )

    def result(self) -> DataFrame:
        return self._profiles.read()


class HomeLocationStream(StreamJob):
    """Incrementally updates each user's home city from persisted counts per user and city."""

    @cached_property
    def _counts(self) -> CounterTable:
        return CounterTable(
            self.spark, f"{self.folder}/counts", ["user_id", *LOCATION], "n"
        )

    @cached_property
    def _homes(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/homes", ["user_id"])

    def start(self, reviews: DataFrame, businesses: DataFrame) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._counts.add(ratings.location_counts(batch_df, businesses), batch_id)
            counts = self._counts.read(batch_id, only=batch_df)
            self._homes.merge(
                ratings.home_location(counts).drop("location_count"), batch_id
            )

        self._for_each_batch(
            ratings.usable_ratings(reviews).select(*VISIT_KEY, "stars"), process_batch
        )

    def result(self) -> DataFrame:
        return self._homes.read()


class CooccurrenceStream(StreamJob):
    """Updates co-occurrence counts by joining each micro-batch with its users' visit histories.

    Histories are stored in a table rather than in per-user state, so a long history is
    distributed across tasks.
    """

    @cached_property
    def _histories(self) -> CounterTable:
        return CounterTable(self.spark, f"{self.folder}/histories", VISIT_KEY, "n")

    @cached_property
    def _counts(self) -> CounterTable:
        return PairCountStore(self.spark, f"{self.folder}/counts").table

    def start(self, reviews: DataFrame) -> None:
        self._for_each_batch(
            ratings.usable_ratings(reviews).select(VISIT_KEY), self._apply
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _apply(self, visits: DataFrame, batch_id: int) -> None:
        self._histories.add(
            visits.groupBy(VISIT_KEY).agg(F.count("*").alias("n")), batch_id
        )
        history_delta = self._histories.increments_after(batch_id - 1)
        if batch_id:
            previous_histories = materialize(
                self._histories.read(batch_id - 1, only=history_delta)
            )
            increments = cooccurrence.pair_count_changes(
                previous_histories, history_delta
            )
        else:
            increments = cooccurrence.pair_counts(history_delta)
        self._counts.add(increments, batch_id)


class RatingBurstStream(StreamJob):
    """Flags weeks in which a business gets mostly one-star or mostly five-star reviews.

    A late-arriving review counts toward its event-time week, and may set or clear that week's flag.
    """

    @cached_property
    def _flags(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/flags", ["business_id", "week_start"]
        )

    def start(
        self, reviews: DataFrame, min_reviews: int = 5, min_percent: int = 80
    ) -> None:
        week_start = trunc(parse_review_date(), "week")
        weekly_counts = (
            reviews.filter(has_valid_stars())
            .select("review_id", "business_id", "stars", week_start.alias("week_start"))
            .dropna()
            .transform(first_arrivals, "review_id")
            .groupBy("business_id", "week_start")
            .agg(
                F.count("*").alias("review_count"),
                expr("count_if(stars = 1) AS one_star_count"),
                expr("count_if(stars = 5) AS five_star_count"),
            )
        )
        count = col("review_count")
        extreme_count = greatest("one_star_count", "five_star_count")
        is_burst = (count >= min_reviews) & (100 * extreme_count >= min_percent * count)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Counts only increase, so a week still below `min_reviews` has no flag to delete.
            self._flags.merge(
                batch_df.filter(count >= min_reviews), batch_id, delete_when=~is_burst
            )

        self._for_each_batch(weekly_counts, process_batch, mode="update")

    def result(self) -> DataFrame:
        return self._flags.read()
