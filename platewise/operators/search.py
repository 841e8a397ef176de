"""Search by city and review keywords, for visitors without a rating history.

Equivalent searches are deduplicated into one query, keyed by the `question` column. Each query is
evaluated once and its results are joined back, so a popular search costs no more than a rare one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    avg,
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    to_json,
    trim,
)

from platewise.functions.fields import round_score, has_location, is_in_city
from platewise.functions.text import (
    KEYWORD_SEPARATOR,
    split_keywords,
    tokenize_letters,
    tokenize_whitespace,
)
from platewise.operators import lexicon
from platewise.operators.catalog import locations, filter_restaurants
from platewise.operators.serving import PAGE_DETAILS, PAGE_SCORES, best_rated_order
from platewise.operators.tokens import aggregate_by_business, review_texts
from platewise.operators.words import restaurant_word_counts
from platewise.plans.joins import lookup, lookup_stored, tiled_join
from platewise.plans.ranking import (
    check_limit,
    with_row_number,
    top_n_with_group_limits,
)
from platewise.plans.scratch import materialize, materialize_with
from platewise.plans.sizing import shared, repartition_if_small
from platewise.sources.schemas import ASPECTS, LISTING_COLUMNS, LOCATION

# Standard Okapi BM25 parameters: term frequency saturation and document length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

_CITY_WORD_KEYS = [*LOCATION, "word"]


def visitor_top_k(
    businesses: DataFrame,
    reviews: DataFrame,
    profiles: DataFrame,
    city: str,
    state: str,
    keywords: str | Sequence[str],
    k: int,
) -> DataFrame:
    """Return a city's `k` best-rated businesses with a profile and a review matching a keyword.

    `keywords` is a list or a `-`-separated string. A keyword must equal a whole space-separated
    token of the lower-cased text: `Sushi` matches nothing, and `sushi` does not match `sushi!`.
    """
    check_limit(k)
    terms = keywords.split(KEYWORD_SEPARATOR) if isinstance(keywords, str) else keywords
    term_array = lit([term for term in terms if term]).cast("array<string>")
    city_businesses = materialize(
        businesses.filter(is_in_city(city, state)).select(
            *LISTING_COLUMNS, term_array.alias("wanted")
        )
    )
    # The keyword column comes from the join, so only this city's review texts are searched.
    texts = lookup_stored(
        reviews, city_businesses.select("business_id", "wanted"), "business_id"
    )
    hits = texts.filter(arrays_overlap(tokenize_whitespace("text"), "wanted"))
    return (
        city_businesses.join(hits.select("business_id").distinct(), "business_id")
        .join(profiles, "business_id")
        .orderBy(*best_rated_order())
        .limit(k)
        .selectExpr(*PAGE_DETAILS, *PAGE_SCORES)
    )


def keyword_index(reviews: DataFrame) -> DataFrame:
    """Count occurrences and distinct reviews per space-separated word and business."""
    texts = reviews.select("review_id", "business_id", "text")
    return aggregate_by_business(
        texts.dropna(subset=["business_id", "text"]), _build_index_entries
    )


def _build_index_entries(texts: DataFrame) -> DataFrame:
    texts = texts.dropDuplicates(["business_id", "review_id"])
    # Count each review once: when sorted, only a word's first occurrence differs from the previous.
    occurrences = (
        texts.select(
            "business_id", sort_array(tokenize_whitespace("text")).alias("words")
        )
        .select("*", posexplode_outer("words").alias("place", "word"))
        .filter("word IS NOT NULL")
    )
    return occurrences.groupBy("word", "business_id").agg(
        count("*").alias("occurrences"),
        expr("count_if(word IS DISTINCT FROM get(words, place - 1)) AS review_count"),
    )


def business_words(
    reviews: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Return distinct business-word pairs, optionally limited to a materialized `vocabulary`."""
    texts = repartition_if_small(reviews.select("business_id", "text"))
    occurrences = texts.select(
        "business_id", explode(tokenize_whitespace("text")).alias("word")
    )
    if vocabulary is not None:
        occurrences = lookup_stored(occurrences, vocabulary, "word", "left_semi")
    return occurrences.distinct()


class DistinctQueries:
    """A search log deduplicated by city and set of words."""

    def __init__(self, searches: DataFrame, words: Column):
        normalized = searches.withColumn("words", sort_array(array_distinct(words)))
        query_key = sha2(to_json(struct(*LOCATION, "words")), 256)
        normalized = normalized.select(
            "search_id", *LOCATION, "words", "k", query_key.alias("question")
        )
        self.searches, metrics = materialize_with(
            normalized.distinct(), largest_k=F.max("k")
        )
        self.largest_k = max(metrics["largest_k"] or 0, 0)

    def terms(self) -> DataFrame:
        """Return one row per query and `word`, with the query's city and maximum `k`."""
        searches = self.searches.filter(has_location())
        queries = searches.groupBy("question", *LOCATION, "words").agg(
            F.max("k").alias("k")
        )
        return queries.withColumn("word", explode("words")).drop("words")

    def vocabulary(self) -> DataFrame:
        """Materialize the distinct words across all searches."""
        return materialize(
            self.searches.select(explode("words").alias("word")).distinct()
        )

    def answer(self, matches: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """Join each search to the top `k` `matches` for its query, with their `rank`."""
        top_matches = top_n_with_group_limits(
            matches, ["question"], order, self.searches, self.largest_k
        )
        searches = self.searches.select("search_id", "question", "k")
        limits = searches.select("question", "k").distinct()
        results = top_matches.join(limits, "question").filter("rank <= k")
        return lookup(searches, results, ["question", "k"])


def _filter_searchable_businesses(
    businesses: DataFrame, profiles: DataFrame
) -> DataFrame:
    listings = businesses.filter(has_location()).select(
        "business_id", *LOCATION, "stars"
    )
    return listings.join(profiles, "business_id", "left_semi")


def build_postings(
    words: DataFrame, businesses: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Filter `business_words` to searchable businesses and add their city and `stars`."""
    return lookup(
        shared(words),
        _filter_searchable_businesses(businesses, profiles),
        "business_id",
    )


def build_all_postings(
    reviews: DataFrame, businesses: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build postings for every word, for queries not known in advance. See `build_postings`."""

    def extract_distinct_words(texts: DataFrame) -> DataFrame:
        return (
            texts.withColumn("word", explode(tokenize_whitespace("text")))
            .drop("text")
            .distinct()
        )

    listings = materialize(_filter_searchable_businesses(businesses, profiles))
    return aggregate_by_business(
        reviews.select("business_id", "text"), extract_distinct_words, listings
    )


def best_rated_matches(queries: DistinctQueries, postings: DataFrame) -> DataFrame:
    """Return `search_id`, `rank` and `business_id` for each search's best-rated matches.

    All searches use the same sort order, so a query's top results are among the top results of its
    individual terms. Only those postings are joined, however frequent a term is.
    """
    terms = shared(queries.terms())
    term_limits = terms.groupBy(_CITY_WORD_KEYS).agg(F.max("k").alias("depth"))
    candidates = lookup(postings, term_limits, _CITY_WORD_KEYS)
    top_postings = top_n_with_group_limits(
        candidates, _CITY_WORD_KEYS, best_rated_order(), terms, queries.largest_k
    )
    matches = (
        lookup(terms, top_postings.filter("rank <= depth"), _CITY_WORD_KEYS)
        .filter("rank <= k")
        .select("question", "business_id", "stars")
        .distinct()
    )
    return queries.answer(matches, best_rated_order()).select(
        "search_id", "rank", "business_id"
    )


def search_batch(
    searches: DataFrame, businesses: DataFrame, reviews: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Run a batch of searches with `visitor_top_k` semantics, in one pass over the reviews."""
    queries = DistinctQueries(searches.filter("k > 0"), split_keywords("keywords"))
    listings = businesses.select("business_id", "name", "stars")
    details = materialize(listings.join(profiles.drop("ave_stars"), "business_id"))
    words = business_words(reviews, queries.vocabulary())
    results = best_rated_matches(
        queries, shared(build_postings(words, businesses, details))
    )
    return lookup(shared(results), details, "business_id").select(
        "search_id", "rank", "business_id", "name", "stars", *ASPECTS
    )


def find_invalid_searches(searches: DataFrame) -> DataFrame:
    """Return the distinct searches that have a null field or a negative `k`, with a `reason`."""
    incomplete = "city IS NULL OR state IS NULL OR keywords IS NULL OR k IS NULL"
    reason = expr(
        f"CASE WHEN {incomplete} THEN 'null_field' WHEN k < 0 THEN 'negative_k' END"
    )
    return searches.withColumn("reason", reason).filter("reason IS NOT NULL").distinct()


def businesses_with_profile(reviews: DataFrame, known_tokens: DataFrame) -> DataFrame:
    """Find businesses that get an aspect profile, without scoring: one known token is enough."""
    texts = repartition_if_small(reviews.select("business_id", "text"))
    words = texts.select("business_id", explode(tokenize_letters("text")).alias("word"))
    return (
        lookup_stored(words, known_tokens, "word", "left_semi")
        .select("business_id")
        .distinct()
    )


def search_outcomes(
    searches: DataFrame, businesses: DataFrame, reviews: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count the businesses passing each filter per search, and report the first to leave none."""
    queries = DistinctQueries(searches, split_keywords("keywords"))
    business_locations = locations(businesses)
    profiled = profiles.selectExpr("business_id", "true AS profiled")
    words = shared(business_words(reviews, queries.vocabulary()))
    words = lookup(
        words, business_locations.join(profiled, "business_id", "left"), "business_id"
    )
    hits = (
        _join_terms(queries.terms(), words)
        .select("question", "business_id", "profiled")
        .distinct()
        .groupBy("question")
        .agg(count("*").alias("hit_count"), count("profiled").alias("match_count"))
    )
    city_counts = business_locations.groupBy(LOCATION).agg(
        count("*").alias("local_count")
    )
    count_columns = ["local_count", "hit_count", "match_count"]
    outcome = """
        CASE WHEN city IS NULL OR state IS NULL OR (k > 0 AND size(words) > 0) IS NOT TRUE
               THEN 'invalid'
             WHEN local_count = 0 THEN 'unknown_place'
             WHEN hit_count = 0 THEN 'no_hit'
             WHEN match_count = 0 THEN 'no_profile'
             ELSE 'answered' END"""
    with_city_counts = lookup(queries.searches, city_counts, LOCATION, "left")
    funnel = lookup(shared(with_city_counts), hits, "question", "left").fillna(
        0, count_columns
    )
    return funnel.selectExpr("search_id", f"{outcome} AS outcome", *count_columns)


def unmet_demand(
    searches: DataFrame, businesses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return keywords that are searched for in a known city but match none of its reviews.

    `matches_if_tidied` counts the businesses that the keyword would match if lower-cased and
    trimmed. It distinguishes misses caused by exact matching from real gaps in supply.
    """
    business_locations = locations(businesses)
    demand = (
        searches.distinct()
        .withColumn("keyword", explode(split_keywords("keywords")))
        .groupBy(*LOCATION, "keyword")
        .agg(count("*").alias("search_count"))
        .withColumn("word", lower(trim("keyword")))
    )
    demand = materialize(
        lookup(shared(demand), business_locations.select(LOCATION).distinct(), LOCATION)
    )
    words = shared(
        business_words(reviews, materialize(demand.select("word").distinct()))
    )
    supply = (
        lookup(words, business_locations, "business_id")
        .groupBy(_CITY_WORD_KEYS)
        .count()
    )
    return (
        demand.join(supply, _CITY_WORD_KEYS, "left")
        .filter("count IS NULL OR keyword != word")
        .selectExpr(
            *LOCATION,
            "keyword",
            "search_count",
            "coalesce(count, 0) AS matches_if_tidied",
        )
    )


def search_by_relevance(
    searches: DataFrame,
    businesses: DataFrame,
    reviews: DataFrame,
    stop_words: DataFrame,
) -> DataFrame:
    """Rank a city's restaurants by BM25 per search, treating each one's reviews as a document."""
    queries = DistinctQueries(searches.filter("k > 0"), tokenize_letters("keywords"))
    word_counts = materialize(restaurant_word_counts(reviews, businesses, stop_words))
    doc_lengths = word_counts.groupBy("business_id").agg(
        F.sum("occurrences").alias("length")
    )
    documents = shared(doc_lengths.join(locations(businesses), "business_id"))
    city_stats = documents.groupBy(LOCATION).agg(
        count("*").alias("documents"), avg("length").alias("mean_length")
    )
    term_counts = lookup_stored(word_counts, queries.vocabulary(), "word", "left_semi")
    postings = shared(
        lookup(term_counts, lookup(documents, city_stats, LOCATION), "business_id")
    )
    doc_frequencies = postings.groupBy(_CITY_WORD_KEYS).agg(count("*").alias("users"))

    idf = expr("ln(1 + (documents - users + 0.5D) / (users + 0.5D))")
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / col("mean_length"))
    tf_weight = (BM25_K1 + 1) * col("occurrences") / (col("occurrences") + length_norm)
    weights = lookup(postings, doc_frequencies, _CITY_WORD_KEYS).select(
        *_CITY_WORD_KEYS, "business_id", (idf * tf_weight).alias("weight")
    )
    matches = _join_terms(queries.terms(), weights).groupBy("question", "business_id")
    scored = matches.agg(F.sum("weight").alias("score"))
    results = queries.answer(scored, [round_score("score").desc(), "business_id"])
    return results.select("search_id", "business_id", "rank", "score")


def search_by_concept(
    searches: DataFrame,
    businesses: DataFrame,
    reviews: DataFrame,
    known_tokens: DataFrame,
    senses: DataFrame,
    hypernyms: DataFrame,
) -> DataFrame:
    """Rank a city's restaurants by how many reviews mention a query concept or its hyponyms.

    `known_tokens` is a materialized `lexicon.known_tokens`; `hypernyms` is `lexicon.hypernym_chain`.
    """
    queries = DistinctQueries(searches.filter("k > 0"), tokenize_letters("keywords"))
    terms = lookup_stored(queries.terms(), known_tokens, "word")
    terms = materialize(
        terms.selectExpr("question", *LOCATION, "lemma AS word").distinct()
    )

    lemmas = lexicon.primary_senses(senses)
    concepts = lemmas.join(hypernyms, "synset_id").selectExpr(
        "lemma", "ancestor_lemma AS concept"
    )
    concepts = concepts.unionByName(
        lemmas.selectExpr("lemma", "lemma AS concept")
    ).distinct()
    concepts = concepts.join(
        terms.selectExpr("word AS concept").distinct(), "concept", "left_semi"
    )
    word_concepts = materialize(
        known_tokens.join(concepts, "lemma").select("word", "concept")
    )

    restaurant_reviews = lookup(
        reviews, locations(filter_restaurants(businesses)), "business_id"
    )
    match_counts = (
        _join_terms(terms, _concept_bitmaps(restaurant_reviews, word_concepts))
        .groupBy("question", "business_id", "chunk")
        .agg(bit_or("reviews").alias("reviews"))
        .groupBy("question", "business_id")
        .agg(F.sum(bit_count("reviews")).alias("matching_reviews"))
    )
    results = queries.answer(match_counts, [desc("matching_reviews"), "business_id"])
    return results.select("search_id", "business_id", "rank", "matching_reviews")


def _concept_bitmaps(reviews: DataFrame, word_concepts: DataFrame) -> DataFrame:
    """Build a bitmap of matching `reviews` per business and concept (`word`), in 64-bit chunks.

    A review that matches several concepts in a query must count only once. A bitwise OR
    deduplicates the matches without joining the queries to individual reviews.
    """
    business_keys = ["business_id", *LOCATION]
    words = review_texts(reviews, *business_keys).withColumn(
        "word", explode(tokenize_letters("text"))
    )
    concepts = lookup_stored(words.drop("text"), word_concepts, "word").groupBy(
        "review_id", *business_keys
    )
    concepts = concepts.agg(collect_set("concept").alias("concepts"))
    return (
        with_row_number(materialize(concepts), ["business_id"], ["review_id"], "number")
        .withColumn("word", explode("concepts"))
        .groupBy(*business_keys, "word", expr("number div 64 AS chunk"))
        .agg(expr("bit_or(shiftleft(1L, int(number % 64))) AS reviews"))
    )


def _join_terms(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Join on city and word, using a tiled join because frequent words skew both sides."""
    return tiled_join(shared(terms), materialize(postings), _CITY_WORD_KEYS)
