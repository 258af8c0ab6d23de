"""Queries for exploratory analysis of the ratings before model fitting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.operators import histograms, sketches, summaries
from ratecast.operators.sampling import pivot_grid, build_sparsity_grid
from ratecast.queries import sql
from ratecast.sources.inputs import Inputs


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six stored ratings, with titles and genres."""
    inputs = Inputs(spark, data_dir)
    return summaries.preview_rows(inputs.table("ratings"), inputs.table("movies"))


PREVIEW_RATINGS_SQL = """
SELECT row_number() OVER (ORDER BY user_id, movie_id, rated_at NULLS LAST, rating NULLS LAST)::INTEGER AS place, *
FROM ratings LEFT JOIN movies USING (movie_id) QUALIFY place <= 6"""


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, column names, data types and null counts of the ratings joined with movies."""
    inputs = Inputs(spark, data_dir)
    return summaries.profile_columns(inputs.table("ratings"), inputs.table("movies"))


PROFILE_RATINGS_SQL = """
SELECT unnest(['user_id', 'movie_id', 'rating', 'rated_at', 'title', 'genres']) AS column_name,
       unnest([1, 2, 3, 4, 5, 6]) AS place,
       unnest(['bigint', 'bigint', 'double', 'bigint', 'string', 'string']) AS data_type,
       n_rows, 6 AS n_columns, n_rows - unnest(filled) AS n_null
FROM (
    SELECT count(*) AS n_rows,
           [count(user_id), count(movie_id), count(rating), count(rated_at), count(title), count(genres)] AS filled
    FROM ratings LEFT JOIN movies USING (movie_id))"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating, and the size and density of the rating matrix."""
    return summaries.summarize_matrix(Inputs(spark, data_dir).valid("ratings"))


RATING_SUMMARY_SQL = f"""
SELECT count(*) AS n_ratings, avg(rating) AS mu, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_pairs,
       n_pairs / nullif(n_users * n_movies, 0) AS density
FROM ratings WHERE {sql.VALID_RATING_CONDITION}"""


def sparsity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a grid of 100 users by 100 movies to show the sparsity of the rating matrix."""
    return build_sparsity_grid(Inputs(spark, data_dir).valid("ratings"))


def sparsity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the sparsity grid for plotting, with one row per sampled movie and one column per sampled user."""
    return pivot_grid(sparsity_matrix(spark, data_dir))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per title, movie, user, release year and movie age."""
    inputs = Inputs(spark, data_dir)
    return summaries.count_by_key(inputs.valid("ratings"), inputs.table("movies"))


COUNT_BY_KEY_SQL = f"""
WITH {sql.TRAIN}
SELECT key_name, key_value, count(*) AS n
FROM (
    SELECT unnest(['title', 'movie', 'user', 'year', 'age']) AS key_name,
           unnest([title, movie_id::TEXT, user_id::TEXT, year_released::TEXT, movie_age::TEXT]) AS key_value
    FROM train)
GROUP BY key_name, key_value"""


def mean_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of ratings per title, movie, user, release year and movie age."""
    inputs = Inputs(spark, data_dir)
    return summaries.compute_mean_support(
        inputs.valid("ratings"), inputs.table("movies")
    )


MEAN_SUPPORT_SQL = f"SELECT key_name, count(*) AS n_keys, avg(n) AS mean_n FROM ({COUNT_BY_KEY_SQL}) GROUP BY key_name"


def mean_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating for each release year."""
    inputs = Inputs(spark, data_dir)
    return summaries.mean_rating_by_year(
        inputs.valid("ratings"), inputs.table("movies")
    )


MEAN_RATING_BY_YEAR_SQL = f"""
WITH {sql.TRAIN} SELECT year_released, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY year_released"""


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie with its release year and years since release, as of 2020."""
    inputs = Inputs(spark, data_dir)
    return summaries.get_rated_movies(inputs.table("ratings"), inputs.table("movies"))


RATED_MOVIES_SQL = f"""
SELECT DISTINCT movie_id, title, year_released, 2020 - year_released AS years_since_release
FROM ({sql.with_features("ratings", "true")})"""


def sorted_distinct_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movie ages at rating time, ranked in ascending order."""
    inputs = Inputs(spark, data_dir)
    ages = summaries.count_by_movie_and_age(
        inputs.valid("ratings"), inputs.table("movies")
    ).select("movie_age")
    # Release and rating years have four digits, which bounds the number of distinct ages in this unpartitioned window.
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("movie_age")))
    return ages.distinct().select(rank.alias("place"), "movie_age")


SORTED_DISTINCT_AGES_SQL = f"""
WITH {sql.TRAIN}
SELECT row_number() OVER (ORDER BY movie_age NULLS LAST)::INTEGER AS place, movie_age FROM train GROUP BY movie_age"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the ratings in bins of 0.2 stars, with the mean rating."""
    return histograms.rating_histogram(Inputs(spark, data_dir).valid("ratings"))


RATING_HISTOGRAM_SQL = f"""
WITH {sql.TRAIN}
SELECT bin::INTEGER AS bin, 0.5 + 0.2::DOUBLE * bin AS lower_edge, lower_edge + 0.2 AS upper_edge, count(rating) AS n,
       (SELECT avg(rating) FROM train) AS mean_rating
FROM range(23) bins(bin) LEFT JOIN train ON bin = greatest(0, ceil((rating - 0.5) / 0.2 - 1e-8) - 1)
GROUP BY bins.bin"""


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log-scale histogram of rating counts per user, with the mean count."""
    return histograms.user_activity_histogram(Inputs(spark, data_dir).valid("ratings"))


def _log_count_histogram_sql(key: str) -> str:
    return f"""
    WITH {sql.TRAIN}, points AS (SELECT count(*) AS size, log10(count(*)) AS x FROM train GROUP BY {key})
    SELECT *, (SELECT avg(size) FROM points) AS mean_count FROM ({sql.histogram(30)})"""


USER_ACTIVITY_HISTOGRAM_SQL = _log_count_histogram_sql("user_id")


def title_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log-scale histogram of rating counts per title, with the mean count."""
    inputs = Inputs(spark, data_dir)
    return histograms.title_popularity_histogram(
        inputs.valid("ratings"), inputs.table("movies")
    )


TITLE_POPULARITY_HISTOGRAM_SQL = _log_count_histogram_sql("title")


def approx_audience_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and movies in the ratings for each release year."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_audience_by_year(
        inputs.valid("ratings"), inputs.table("movies")
    )


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that account for at least 0.2% of all ratings, without counting every movie."""
    return sketches.find_popular_movies(Inputs(spark, data_dir).valid("ratings"))
