"""Similarity, association and graph queries over businesses and users."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import association, communities, graph, similarity
from platewise.queries.inputs import load_lexicon, read_reviews_and_businesses
from platewise.sources.tables import read_table


def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each restaurant's most frequently co-visited restaurants in the same city."""
    return similarity.similar_restaurants(*read_reviews_and_businesses(spark, data_dir))


def similar_by_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants in the same city whose reviews mention the same dishes."""
    tables = read_reviews_and_businesses(spark, data_dir)
    return similarity.similar_by_dishes(*tables, load_lexicon(spark, data_dir))


def item_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between businesses' rating vectors."""
    return similarity.item_cosine_similarity(read_table(spark, data_dir, "reviews"))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who rate largely the same businesses."""
    return similarity.similar_users(read_table(spark, data_dir, "reviews"))


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs with similar visitor sets using hash-based approximate matching."""
    return similarity.approx_similar_items(read_table(spark, data_dir, "reviews"))


def restaurant_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules where most users who visit two restaurants also visit a third."""
    return association.association_rules(*read_reviews_and_businesses(spark, data_dir))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's PageRank in the co-occurrence graph."""
    return graph.item_pagerank(read_table(spark, data_dir, "reviews"))


def item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of businesses connected by high visitor overlap."""
    return graph.item_clusters(read_table(spark, data_dir, "reviews"))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of businesses with shared visitors, regardless of city name."""
    return communities.item_communities(*read_reviews_and_businesses(spark, data_dir))
