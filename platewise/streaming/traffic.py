"""Streaming jobs that consume visitor searches and page views."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    pmod,
    when,
    window,
    xxhash64,
)

from platewise.functions.text import KEYWORD_SEPARATOR, split_keywords, split_and_trim
from platewise.operators import feeds, search
from platewise.operators.ratings import VISIT_KEY
from platewise.plans.clustering import ClusteredTable
from platewise.plans.joins import explode_range, lookup
from platewise.plans.scratch import materialize
from platewise.sources.schemas import LOCATION
from platewise.sources.stored import KeyedTable
from platewise.streaming.running import StreamJob, first_arrivals


class VisitorSearchStream(StreamJob):
    """Answers each search once, on arrival, using an inverted index built at startup."""

    def start(
        self,
        searches: DataFrame,
        businesses: DataFrame,
        reviews: DataFrame,
        profiles: DataFrame,
    ) -> None:
        postings = search.build_all_postings(reviews, businesses, profiles)
        inverted_index = ClusteredTable(postings, [*LOCATION, "word"], in_place=True)
        ranked_ids = expr(
            "sort_array(collect_list(struct(rank, business_id))).business_id AS ids"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            queries = search.DistinctQueries(
                batch_df.filter("k > 0"), split_keywords("keywords")
            )
            candidates = materialize(inverted_index.rows_for(queries.terms()))
            matches = (
                search.best_rated_matches(queries, candidates)
                .groupBy("search_id")
                .agg(ranked_ids)
            )
            results = batch_df.join(matches, "search_id", "left").selectExpr(
                "search_id",
                "searched_at",
                "coalesce(array_size(ids), 0) AS result_count",
                "concat_ws(',', ids) AS business_ids",
            )
            self._publish("answers", batch_id, results.write.parquet)

        self._for_each_batch(first_arrivals(searches, "search_id"), process_batch)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/answers").drop("batch")


class KeywordDemandStream(StreamJob):
    """Counts the searches for each keyword per state, over sliding windows."""

    @cached_property
    def _counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/counts", ["window_start", "state", "keyword"]
        )

    def start(
        self, searches: DataFrame, duration: str = "24 hours", slide: str = "6 hours"
    ) -> None:
        keyword = explode(split_and_trim(lower("keywords"), KEYWORD_SEPARATOR))
        counts = (
            searches.select("search_id", "searched_at", "state", "keywords")
            .dropna()
            .transform(first_arrivals, "search_id")
            .withColumn("keyword", keyword)
            .groupBy(window("searched_at", duration, slide), "state", "keyword")
            .count()
            .selectExpr(
                "window.start AS window_start",
                "state",
                "keyword",
                "count AS search_count",
            )
        )
        self._for_each_batch(counts, self._counts.merge, mode="update")

    def result(self) -> DataFrame:
        return self._counts.read()


class PageSessionStream(StreamJob):
    """Groups each user's page views into sessions.

    Spark's session windows would have to drop late views to emit any output. This job upserts each
    session immediately, so a late view can still extend it or merge it with the next session.
    """

    @cached_property
    def _sessions(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/sessions", ["user_id", "first_at"]
        )

    def start(self, requests: DataFrame, gap: str = "30 minutes") -> None:
        views = requests.filter("user_id IS NOT NULL").selectExpr(
            "request_id",
            "user_id",
            "requested_at",
            "(size(cuisines) > 0) IS TRUE AS filtered",
        )
        deduped = first_arrivals(views, "request_id")
        self._for_each_batch(
            deduped, lambda df, batch_id: self._apply(df, batch_id, gap)
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _apply(self, views: DataFrame, batch_id: int, gap: str) -> None:
        # Views in the same tumbling window of length `gap` share a session. Pre-aggregating them
        # leaves at most one row per user and window, regardless of the number of views.
        spans = views.groupBy("user_id", window("requested_at", gap)).agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            count("*").alias("request_count"),
            count_if("filtered").alias("filtered_count"),
        )
        spans = spans.drop("window")
        if batch_id:
            spans = spans.unionByName(self._sessions.read(batch_id - 1, only=views))
        self._sessions.merge(
            _merge_session_spans(spans, gap), batch_id, col("last_at").isNull()
        )


def _merge_session_spans(spans: DataFrame, gap: str) -> DataFrame:
    """Merge each user's spans into sessions when they are at most `gap` apart.

    Returns one row per user and span start, with null aggregates if no session starts there.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_at", "last_at")
    max_prior_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_at") > max_prior_end + expr(f"INTERVAL {gap}")
    session_window = Window.partitionBy("user_id", "session")
    is_first = col("first_at") == F.min("first_at").over(session_window)
    aggs = {
        "last_at": F.max("last_at"),
        "request_count": F.sum("request_count"),
        "filtered_count": F.sum("filtered_count"),
    }
    return (
        spans.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(user_window))
        .withColumns(
            {name: when(is_first, aggs[name].over(session_window)) for name in aggs}
        )
        .select(spans.columns)
        .distinct()
    )


class RecommendationUptakeStream(StreamJob):
    """Joins page views to the same user's later reviews and flags recommended businesses."""

    def start(
        self,
        requests: DataFrame,
        review_feed: DataFrame,
        recommendations: DataFrame,
        window_hours: int = 168,
        salt_buckets: int = 4,
    ) -> None:
        """Start the join, salting views across `salt_buckets` and replicating reviews to each bucket.

        Size `salt_buckets` for the most active user. Like `window_hours`, it is part of the
        checkpointed state and cannot change between restarts.
        """

        def period_sql(time_col: str) -> str:
            return f"floor(timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', {time_col}) / {window_hours})"

        # A matching view falls in the review's period or the previous one. With the period in the
        # join key, a new row is compared with two periods of state instead of all of it.
        views = (
            requests.select("request_id", "user_id", "requested_at")
            .transform(first_arrivals, "request_id")
            .withColumn("period", expr(period_sql("requested_at")))
            .withColumn("lane", pmod(xxhash64("request_id"), lit(salt_buckets)))
        )
        reviews = (
            feeds.accepted_records(feeds.parse_reviews(review_feed))
            .select(*feeds.ARRIVAL_COLUMNS, "review_id", *VISIT_KEY, "stars")
            .withColumn("back", explode_range(lit(2)))
            .withColumn("period", expr(period_sql("received_at")) - col("back"))
            .withColumn("lane", explode_range(lit(salt_buckets)))
        )
        matches = views.join(reviews, ["user_id", "period", "lane"]).filter(
            f"received_at > requested_at AND received_at <= requested_at + INTERVAL {window_hours} HOURS"
        )
        lookup_table = ClusteredTable(
            recommendations.select(*VISIT_KEY, lit(True).alias("listed")), VISIT_KEY
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            flagged = lookup(
                batch_df, lookup_table.rows_for(batch_df), VISIT_KEY, "left"
            )
            flagged = flagged.selectExpr(
                *batch_df.columns, "listed IS NOT NULL AS recommended"
            )
            self._publish("matches", batch_id, flagged.write.parquet)

        columns = [
            "request_id",
            "line_id",
            "user_id",
            "review_id",
            "business_id",
            "stars",
        ]
        self._for_each_batch(matches.select(columns), process_batch)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/matches").drop("batch")
