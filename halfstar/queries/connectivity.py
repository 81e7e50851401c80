"""Connectivity queries on the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.entities import union_sides, filter_valid_ratings
from halfstar.operators.graph import component_stats, dense_core
from halfstar.sources.storage import job_folder, write_table
from halfstar.sources.tables import Tables


def dense_rating_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the users and movies in the graph's k-core (k = 5), and store their ratings."""
    ratings = filter_valid_ratings(Tables(spark, sf_dir).ratings)
    core = dense_core(ratings)
    write_table(core.restrict(ratings), job_folder(spark, "dense-core"), "ratings")
    return union_sides(core.users.frame, core.items.frame)


def rating_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the graph's connected components. Fitted values are not comparable across them."""
    return component_stats(filter_valid_ratings(Tables(spark, sf_dir).ratings))
