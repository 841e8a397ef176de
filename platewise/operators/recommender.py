"""Item-based collaborative filtering within a city."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, struct, when

from platewise.functions.fields import has_location
from platewise.operators import ratings
from platewise.operators.catalog import locations
from platewise.operators.cooccurrence import CooccurrenceModel, row_totals
from platewise.operators.ratings import RATING_COLUMNS, VISIT_KEY
from platewise.plans.joins import explode_range, lookup
from platewise.plans.matching import (
    match_in_city,
    pack_column_blocks,
    sum_column_blocks,
    with_positions,
)
from platewise.plans.ranking import check_limit, top_n
from platewise.plans.scratch import materialize
from platewise.plans.short_ids import run_with_short_ids
from platewise.plans.sizing import shared
from platewise.sources.schemas import LOCATION

LIST_LENGTH = 8


def run_on_ratings_and_locations(
    job: Callable[..., DataFrame],
    reviews: DataFrame,
    businesses: DataFrame,
    *other_dfs: DataFrame,
    business_columns: Sequence[str] = (),
) -> DataFrame:
    """Call `run_with_short_ids` for a job that needs only ratings and business locations."""
    tables = (
        reviews.select(RATING_COLUMNS),
        businesses.select("business_id", *LOCATION),
        *other_dfs,
    )
    return run_with_short_ids(job, *tables, business_columns=business_columns)


def rating_matrix_with_locations(
    reviews: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Materialize the rating matrix with each business's city and `position` in it, if known."""
    matrix = shared(ratings.rating_matrix(reviews))
    return materialize(
        lookup(matrix, with_positions(locations(businesses)), "business_id", "left")
    )


def user_markets(matrix: DataFrame, away: bool = False) -> DataFrame:
    """Return `user_sizes` and each user's target city (`market`) from a matrix with locations."""
    counts = matrix.groupBy("user_id", *LOCATION).agg(
        F.sum("n").alias("n"), count("*").alias("places")
    )
    eligible = has_location()
    if away:
        second = ratings.second_location(counts.filter(eligible)).withColumn(
            "second", lit(True)
        )
        counts = counts.join(second, ["user_id", *LOCATION], "left")
        eligible = col("second")
    first_eligible = F.min(when(eligible, ratings.location_order()))
    return counts.groupBy("user_id").agg(
        F.sum("places").alias("history"),
        F.sum("n").alias("user_rows"),
        first_eligible.dropFields("fewer", "name").alias("market"),
    )


class Recommender:
    """Scores unvisited businesses in each user's market: their home or second most-rated city.

    A score is an affinity, not a rating from 1 to 5: businesses that the user has not rated
    contribute only to its denominator.
    """

    def __init__(
        self, reviews: DataFrame, businesses: DataFrame, away: bool = False, **limits
    ):
        """Build the model, passing `limits` through to `CooccurrenceModel`."""
        matrix = rating_matrix_with_locations(reviews, businesses)
        self.model = CooccurrenceModel(matrix, user_markets(matrix, away), **limits)

    def markets(self) -> DataFrame:
        """Return `user_id`, `city` and `state` for each user with a market."""
        eligible_visits = self.model.visits.filter("market IS NOT NULL")
        return eligible_visits.select("user_id", "market.*").distinct()

    def candidates(
        self, k: int | None = None, users: DataFrame | None = None
    ) -> DataFrame:
        """Return `user_id`, `business_id`, location and `score` for all candidates.

        If `k` is given, return each user's top `k` with a `rank`; the larger business id wins ties.
        If `users` is given, score only those `user_id`s, still using the model of all reviews.
        """
        user_features = self.tastes(users)
        matches = self.match(user_features, self._trait_terms(), k, summed=False)
        rank = [] if k is None else ["rank"]
        return matches.selectExpr(
            "subject AS user_id", "business_id", *LOCATION, *rank, "score"
        )

    def tastes(self, users: DataFrame | None = None) -> DataFrame:
        """Return `match_in_city` features for all users with a market, or only those in `users`."""
        visits = self.model.visits.filter("market IS NOT NULL")
        if users is not None:
            visits = lookup(
                visits, users.select("user_id").distinct(), "user_id", "left_semi"
            )
        return self.model.tastes(visits, ["market"]).selectExpr(
            "market.*",
            "user_id AS subject",
            "1D AS subject_norm",
            "feature",
            "weight",
            "if(market = struct(city, state), position, NULL) AS own_position",
            "long_history",
        )

    def traits(self, subject_features: DataFrame | None = None) -> DataFrame:
        """Sum the ratings per column block and `feature`, over all users with that feature.

        If `subject_features` is given, each city keeps only the features used by its subjects.
        """
        return sum_column_blocks(self._trait_terms(), ["feature"], subject_features)

    def _trait_terms(self) -> DataFrame:
        """Return each user's contribution to `traits`, before aggregation."""
        located_visits = self.model.visits.filter(has_location())
        user_blocks = pack_column_blocks(
            located_visits.withColumnRenamed("n", "value"), ["user_id"]
        )
        terms = lookup(shared(user_blocks), self.model.visitor_features(), "user_id")
        scaled = expr(
            "if(scale = 1, values, transform(values, value -> value * scale))"
        )
        return terms.withColumn("values", scaled)

    def targets(self) -> DataFrame:
        """Return each business that has a location, with its row total as `target_norm`."""
        totals = row_totals(
            self.model.visits.filter(has_location()), *LOCATION, "position"
        )
        return totals.withColumnRenamed("row_total", "target_norm")

    def match(
        self,
        subject_features: DataFrame,
        target_blocks: DataFrame,
        k: int | None,
        summed: bool = True,
    ) -> DataFrame:
        """Compute exact scores for each subject, keeping only its top `k` if `k` is given."""
        oversized = col("long_history") if self.model.has_long_histories else None
        return match_in_city(
            subject_features,
            target_blocks,
            self.targets(),
            k,
            oversized=oversized,
            summed=summed,
        )


def recommend_top_k(
    reviews: DataFrame,
    businesses: DataFrame,
    k: int = LIST_LENGTH,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the top `k` unvisited home-city businesses per user, optionally only for `users`."""
    check_limit(k)

    def recommend(
        reviews: DataFrame, businesses: DataFrame, *users: DataFrame
    ) -> DataFrame:
        return (
            Recommender(reviews, businesses)
            .candidates(k, *users)
            .select(*VISIT_KEY, "score")
        )

    user_dfs = [] if users is None else [users.select("user_id")]
    recommendations = run_on_ratings_and_locations(
        recommend, reviews, businesses, *user_dfs
    )
    return recommendations.selectExpr(
        "user_id",
        "business_id AS recommendation_business_id",
        "score AS predicted_stars",
    )


def recommend_away_from_home(
    reviews: DataFrame, businesses: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return recommendations in each user's second most-rated city."""
    return Recommender(reviews, businesses, away=True).candidates(k)


def recommendation_reasons(
    reviews: DataFrame, businesses: DataFrame, k: int = LIST_LENGTH, reasons: int = 3
) -> DataFrame:
    """Return the user's rated businesses that contribute most to each recommendation's score."""

    def explain(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
        recommender = Recommender(reviews, businesses)
        model = recommender.model
        terms = model.score_terms(
            materialize(recommender.candidates(k).select(VISIT_KEY))
        )
        top_terms = top_n(
            terms, VISIT_KEY, [desc("product"), desc("source_id")], reasons
        )
        return lookup(
            shared(top_terms), row_totals(model.visits), "business_id"
        ).selectExpr(
            *VISIT_KEY, "source_id", "rank", "product / row_total AS contribution"
        )

    return run_on_ratings_and_locations(
        explain, reviews, businesses, business_columns=["source_id"]
    )


def recommend_with_fallback(
    reviews: DataFrame,
    recent_reviews: DataFrame,
    businesses: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend unvisited businesses, falling back to the top-rated ones in the home city.

    The model is built from `reviews`. `recent_reviews` is used only to exclude recently visited
    businesses and to assign a home city to new users.
    """
    recommender = Recommender(reviews, businesses)
    recent = materialize(recent_reviews.select(*VISIT_KEY, "stars"))
    known_homes = recommender.markets()
    new_homes = ratings.home_location(ratings.location_counts(recent, businesses))
    home_cities = known_homes.unionByName(
        new_homes.select("user_id", *LOCATION).join(known_homes, "user_id", "left_anti")
    )
    visited = (
        recommender.model.visits.select(VISIT_KEY)
        .unionByName(recent.select(VISIT_KEY))
        .distinct()
    )
    visited = shared(visited)

    personalized = recommender.candidates(k).selectExpr(
        *VISIT_KEY, "score", "0 AS tier", "rank AS place"
    )
    fallback = _top_rated_in_home_city(home_cities, visited, businesses, k).withColumn(
        "tier", lit(1)
    )
    candidates = (
        personalized.unionByName(fallback, allowMissingColumns=True)
        .join(visited, VISIT_KEY, "left_anti")
        .groupBy(VISIT_KEY)
        .agg(F.min(struct("tier", "place", "score")).alias("offer"))
    )
    return top_n(candidates, ["user_id"], ["offer.tier", "offer.place"], k).selectExpr(
        *VISIT_KEY,
        "rank",
        "if(offer.tier = 0, 'history', 'top_rated') AS source",
        "offer.score",
    )


def _top_rated_in_home_city(
    home_cities: DataFrame, visited: DataFrame, businesses: DataFrame, k: int
) -> DataFrame:
    """Return enough top-rated home-city businesses per user to include `k` unvisited ones."""
    sort_key = expr("struct(stars IS NULL, -stars, business_id)")
    listings = businesses.filter(has_location()).select(
        "business_id", *LOCATION, "stars"
    )
    city_ranking = with_positions(listings, sort_key).withColumnRenamed(
        "position", "place"
    )
    user_city_keys = ["user_id", *LOCATION]
    visit_counts = (
        lookup(visited, locations(businesses), "business_id")
        .groupBy(user_city_keys)
        .count()
    )
    limit = coalesce("count", lit(0)) + k
    positions = home_cities.join(visit_counts, user_city_keys, "left").withColumn(
        "place", explode_range(limit)
    )
    return lookup(shared(positions), city_ranking, [*LOCATION, "place"]).select(
        *VISIT_KEY, "place"
    )
