"""Queries for holdout splits, cold-start handling and sampling."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import cold_start, splits
from ratecast.operators.copies import subtract_rows
from ratecast.operators.joins import filter_by_keys
from ratecast.operators.sampling import sample_keys
from ratecast.plans import datasets
from ratecast.queries import sql
from ratecast.scratch import new_scratch_path
from ratecast.sources.inputs import Inputs


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating quartile strata and the number of rows a 10% holdout samples from each."""
    return splits.describe_strata(Inputs(spark, data_dir).valid("ratings"))


RATING_STRATA_SQL = f"""
WITH {sql.TRAIN},
quartiles AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks FROM train),
placed AS (
    SELECT breaks, len(list_filter(breaks[2:], lambda edge: edge < rating))::INTEGER AS stratum
    FROM (SELECT rating, (SELECT breaks FROM quartiles) AS breaks FROM train))
SELECT stratum, breaks[stratum + 1] AS lower_edge, coalesce(breaks[stratum + 2], lower_edge) AS upper_edge,
       count(*) AS n, (count(*) + 9) // 10 AS n_holdout
FROM placed GROUP BY stratum, breaks"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible 10% holdout using exact stratified sampling by rating."""
    return splits.stratified_split(Inputs(spark, data_dir).valid("ratings"))


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split off a validation set, moving its cold-start rows back to the development set so no rating is lost."""
    return datasets.split_for_validation(
        spark, data_dir, new_scratch_path(spark, "validation_split")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split off a test set and drop its cold-start rows."""
    return datasets.split_for_testing(
        spark, data_dir, new_scratch_path(spark, "train_test_split")
    )


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train, test and validation sets with year features, using two nested stratified splits."""
    return datasets.prepare_datasets(
        spark, data_dir, new_scratch_path(spark, "prepare_datasets")
    )


def filter_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings whose user and movie both appear in the stored ratings."""
    inputs = Inputs(spark, data_dir)
    return cold_start.filter_known_rows(
        inputs.valid("holdout_ratings"), inputs.valid("ratings")
    )


FILTER_KNOWN_KEYS_SQL = (
    f"WITH {sql.TRAIN_AND_TEST} SELECT user_id, movie_id, rating, rated_at FROM test"
)


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings whose user or movie is missing from the stored ratings."""
    inputs = Inputs(spark, data_dir)
    return cold_start.filter_cold_rows(
        inputs.valid("holdout_ratings"), inputs.valid("ratings")
    )


COLD_START_ROWS_SQL = f"""
WITH {sql.TRAIN_AND_TEST}
SELECT user_id, movie_id, rating, rated_at,
       user_id NOT IN (SELECT user_id FROM train) AS new_user,
       movie_id NOT IN (SELECT movie_id FROM train) AS new_movie
FROM holdout WHERE NOT {sql.is_known()}"""


def restore_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the development table: the stored ratings plus the cold-start holdout ratings."""
    return datasets.build_development(
        spark, data_dir, new_scratch_path(spark, "restore_cold_rows")
    )


RESTORE_COLD_ROWS_SQL = f"WITH {sql.DEVELOPMENT} SELECT user_id, movie_id, rating, rated_at, restored FROM development"


def split_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the holdout ratings from the stored ratings, with ``EXCEPT ALL`` semantics for duplicates."""
    inputs = Inputs(spark, data_dir)
    return subtract_rows(inputs.table("ratings"), inputs.table("holdout_ratings"))


SPLIT_COMPLEMENT_SQL = "SELECT * FROM ratings EXCEPT ALL SELECT * FROM holdout_ratings"


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 100 users with their stored rating counts."""
    return sample_keys(Inputs(spark, data_dir).table("ratings"), "user_id")


def filter_by_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ratings of users who appear in the feed."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.table("ratings").select("user_id", "movie_id", "rating")
    return filter_by_keys(ratings, "user_id", inputs.table("rating_feed"))


FILTER_BY_USERS_SQL = "SELECT user_id, movie_id, rating FROM ratings WHERE user_id IN (SELECT user_id FROM rating_feed)"
