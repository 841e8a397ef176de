"""Schemas of the input tables and the intermediate files exchanged between jobs."""

ASPECTS = ("food", "environment", "service", "price")
LOCATION = ["city", "state"]

REVIEW_COLUMNS = [
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "date",
    "text",
    "useful",
    "funny",
    "cool",
]
LISTING_COLUMNS = [
    "business_id",
    "name",
    "address",
    "city",
    "state",
    "postal_code",
    "stars",
    "categories",
]


def review_schema(stars: str = "INT") -> str:
    """Return the review schema as DDL. Use DOUBLE stars for JSON: INT would read `5.0` as null."""
    return (
        f"review_id STRING, user_id STRING, business_id STRING, stars {stars}, date STRING, "
        "text STRING, useful INT, funny INT, cool INT"
    )


LISTING = (
    "business_id STRING, name STRING, address STRING, city STRING, state STRING, "
    "postal_code STRING, stars DOUBLE, categories STRING"
)
FLAT_BUSINESS = (
    "business_id STRING, name STRING, neighborhood STRING, address STRING, city STRING, "
    "state STRING, postal_code STRING, latitude DOUBLE, longitude DOUBLE, stars DOUBLE, "
    "review_count INT, categories STRING"
)
RESTAURANT_REVIEW = (
    "business_id STRING, cool INT, date STRING, funny INT, review_id STRING, stars INT, "
    "text STRING, useful INT, user_id STRING, bus_city STRING"
)
RECOMMENDATION = (
    "user_id STRING, recommendation_business_id STRING, predicted_stars DOUBLE"
)
ASPECT_PROFILE = (
    "business_id STRING, ave_stars DOUBLE, "
    "food DOUBLE, environment DOUBLE, service DOUBLE, price DOUBLE"
)

_PAGE_DETAILS = (
    "address STRING, businessId STRING, businessName STRING, categories STRING, city STRING, "
    "feature1 STRING, feature2 STRING, feature3 STRING, feature4 STRING, postalCode STRING, "
    "stars DOUBLE, state STRING"
)
_PAGE_SCORES = "score1 DOUBLE, score2 DOUBLE, score3 DOUBLE, score4 DOUBLE"
VISITOR_PAGE = f"{_PAGE_DETAILS}, {_PAGE_SCORES}"
REPORT = f"id BIGINT, {_PAGE_DETAILS}, userId STRING, {_PAGE_SCORES}"

FEED = "line_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, raw_line STRING"

TABLES = {
    "businesses": (
        f"{FLAT_BUSINESS}, "
        "attributes STRUCT<price_range: INT, takeout: BOOLEAN, noise_level: STRING>, "
        "opening_hours ARRAY<STRING>"
    ),
    "reviews": review_schema(),
    "review_feed": FEED,
    "business_feed": FEED,
    "visitor_searches": (
        "search_id BIGINT, searched_at TIMESTAMP_NTZ, city STRING, state STRING, "
        "keywords STRING, k INT"
    ),
    "page_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, user_id STRING, cuisines ARRAY<STRING>"
    ),
    "lex_senses": "lemma STRING, pos STRING, sense_rank INT, synset_id BIGINT",
    "lex_synsets": "synset_id BIGINT, head_lemma STRING, pos_score DOUBLE, neg_score DOUBLE",
    "lex_hypernyms": "synset_id BIGINT, parent_id BIGINT, ord INT",
    "lex_tags": "lemma STRING, tag STRING",
    "lex_forms": "rule_id BIGINT, kind STRING, pos STRING, form STRING, replacement STRING",
    "stop_words": "word STRING",
}
