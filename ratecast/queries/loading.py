"""Queries that ingest exports and archives, validate ratings, and upsert changes into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import catalogue
from ratecast.plans import datasets, ingest, updates
from ratecast.queries import sql
from ratecast.scratch import new_scratch_path
from ratecast.sources import archives, text
from ratecast.sources.inputs import Inputs


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the rating export into typed rows."""
    return text.read_ratings(spark, data_dir, name_pattern=text.RATINGS_FILE)


READ_RATINGS_SQL = f"""
WITH {sql.PARSED_RATING_LINES}
SELECT user_id, movie_id, rating, rated_at FROM parsed_rating_lines WHERE reason IS NULL"""


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid lines of the rating export, each with its first validation error."""
    return ingest.quarantine_rating_lines(
        spark, data_dir, new_scratch_path(spark, "rejected_rating_lines")
    )


REJECTED_RATING_LINES_SQL = f"""
WITH {sql.PARSED_RATING_LINES}
SELECT line_id, file_name, line_text, reason FROM parsed_rating_lines WHERE reason IS NOT NULL"""


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the catalogue export into movie ID, title and genres."""
    return text.read_movies(spark, data_dir, name_pattern=text.MOVIES_FILE)


READ_MOVIES_SQL = f"WITH {sql.PARSED_MOVIE_LINES} SELECT * FROM parsed_movie_lines"


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lines of ``ratings.dat`` from every valid archive, and report skipped archives."""
    return ingest.extract_lines(
        spark, data_dir, new_scratch_path(spark, "read_archive_lines")
    )


def skipped_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives with no readable rating lines, each with the reason, so they can be requested again."""
    errors = archives.find_archive_errors(
        archives.read_archives(spark, data_dir), [text.RATINGS_FILE]
    )
    return errors.select("archive_id", "file_name", "reason")


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and join the rating and movie exports into the analysis table, adding release and rating years."""
    return ingest.ingest_rating_files(
        spark, data_dir, new_scratch_path(spark, "ingest_rating_files")
    )


INGEST_RATING_FILES_SQL = f"""
WITH {sql.PARSED_RATING_LINES}, {sql.PARSED_MOVIE_LINES}
SELECT line_id, user_id, movie_id, rating, rated_at, title, genres,
       {sql.RELEASE_YEAR} AS year_released, {sql.RATING_YEAR} AS year_rated
FROM parsed_rating_lines LEFT JOIN exported_movies USING (movie_id) WHERE reason IS NULL"""


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input archives into one table of ratings with titles and genres."""
    return ingest.ingest_archives(
        spark, data_dir, new_scratch_path(spark, "ingest_archives")
    )


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored rating with its movie's title and genres."""
    inputs = Inputs(spark, data_dir)
    return catalogue.enrich(inputs.table("ratings"), inputs.table("movies"))


ENRICH_RATINGS_SQL = "SELECT * FROM ratings LEFT JOIN movies USING (movie_id)"


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add release year, rating year and movie age to every stored rating."""
    inputs = Inputs(spark, data_dir)
    return catalogue.with_year_features(inputs.table("ratings"), inputs.table("movies"))


RATING_FEATURES_SQL = (
    f"SELECT * EXCLUDE (title, genres) FROM ({sql.with_features('ratings', 'true')})"
)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the stored ratings that would break or bias a model fit."""
    return datasets.validate_ratings(
        spark, data_dir, new_scratch_path(spark, "validate_ratings")
    )


VALIDATE_RATINGS_SQL = f"""
WITH counts AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (NOT {sql.VALID_RATING_CONDITION}) AS off_scale,
           count(*) FILTER ({sql.VALID_RATING_CONDITION} AND rating * 2 <> floor(rating * 2)) AS off_step,
           count(*) FILTER (year_rated IS NULL) AS unknown_time,
           count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unlisted_movie,
           count(*) FILTER (year_released IS NULL) AS no_release_year,
           count(*) FILTER (movie_age < 0) AS before_release,
           count(*) - count(DISTINCT (user_id, movie_id, rating, rated_at)) AS repeated_row,
           count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair
    FROM ({sql.with_features("ratings", "true")}))
SELECT check_name, n_failed, n_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_rows) INTO NAME check_name VALUE n_failed)"""


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored ratings, keeping the latest rating for each user-movie pair."""
    return updates.upsert_ratings(
        spark, data_dir, new_scratch_path(spark, "upsert_ratings")
    )


UPSERT_RATINGS_SQL = f"""
SELECT merged.*,
       CASE WHEN stored.rating IS NULL THEN 'inserted'
            WHEN stored.rating = merged.rating AND stored.rated_at IS NOT DISTINCT FROM merged.rated_at THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM ({sql.latest(sql.STORED_AND_FEED_RATINGS)}) merged LEFT JOIN ({sql.latest("ratings")}) stored USING (user_id, movie_id)"""


def upsert_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer catalogue export into the stored catalogue."""
    return updates.upsert_catalogue(
        spark, data_dir, new_scratch_path(spark, "upsert_movie_catalog")
    )


UPSERT_MOVIE_CATALOG_SQL = f"""
WITH {sql.PARSED_MOVIE_LINES}
SELECT newer.*,
       CASE WHEN movies.movie_id IS NULL THEN 'inserted'
            WHEN movies.title = newer.title AND movies.genres = newer.genres THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM exported_movies newer LEFT JOIN movies ON movies.movie_id = newer.movie_id
UNION ALL SELECT *, 'unchanged' FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM exported_movies)"""
