"""Rating scale helpers, and year and age features derived from titles and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star rating scale.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5

# A release year is four digits in parentheses, immediately preceded by whitespace.
RELEASE_YEAR_PATTERN = r"\p{IsWhite_Space}\(([0-9]{4})\)"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
SECONDS_PER_DAY = 86_400

# Fixed reference year for "years since release", so results do not depend on the run date.
AS_OF_YEAR = 2020


def on_scale(rating: Column) -> Column:
    """Return whether a rating is within the valid range. Returns false for NaN and null for null."""
    return rating.between(MIN_RATING, MAX_RATING)


def clip_rating(rating: Column) -> Column:
    """Clip a rating to the valid range, preserving nulls."""
    return (
        F.when(rating < MIN_RATING, MIN_RATING)
        .when(rating > MAX_RATING, MAX_RATING)
        .otherwise(rating)
    )


def release_year(title: Column) -> Column:
    """The first bracketed year of a title, or null: ``A (1984) (2001)`` gives 1984."""
    return F.regexp_extract(title, RELEASE_YEAR_PATTERN, 1).try_cast("int")


def epoch_to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of session time zone. Returns null outside years 1 to 9999."""
    valid_seconds = F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds
    )
    return F.date_from_unix_date(F.floor(valid_seconds / SECONDS_PER_DAY).cast("int"))


def timestamp_to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC date, regardless of session time zone."""
    return epoch_to_utc_date(F.unix_seconds(timestamp))


def rating_year(seconds: Column) -> Column:
    """Return the UTC year of a rating, or null if its timestamp is missing or out of range."""
    return F.year(epoch_to_utc_date(seconds))


def movie_age(year_rated: Column, year_released: Column) -> Column:
    """Return a movie's age in years at rating time. Negative for ratings dated before the release."""
    return year_rated - year_released


def years_since_release(year_released: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """Return a movie's age in years as of ``as_of_year``."""
    return F.lit(as_of_year) - year_released
