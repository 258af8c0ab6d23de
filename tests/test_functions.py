import pytest
from pyspark.sql import functions as F

from ratecast.functions.features import (
    movie_age,
    on_scale,
    rating_year,
    release_year,
    years_since_release,
)
from ratecast.functions.metrics import rmse, round_metric, snap_to_zero, strict_rmse
from ratecast.scratch import create_small_df
from tests.samples import NAN, collect_tuples


def evaluate_column_function(spark, column_fn, data_type, values):
    return [
        row[0]
        for row in collect_tuples(
            create_small_df(spark, zip(values), f"x {data_type}").select(
                column_fn(F.col("x"))
            )
        )
    ]


def test_release_year_extracts_first_parenthesized_year_after_whitespace(spark):
    cases = {
        "A (1984) (2001)": 1984,
        "2010: Far Away (Loin) (1968)": 1968,
        "B(1999) (2005) again": 2005,
        "No\N{NO-BREAK SPACE}break\N{NO-BREAK SPACE}(1971)": 1971,
        "Wide\N{IDEOGRAPHIC SPACE}(1964)": 1964,
        "NoSpace(1999)": None,
        "(1999)": None,
        "Range (1999-2001)": None,
        "Digits (１９８０)": None,
        "Zero width\N{ZERO WIDTH SPACE}(1950)": None,
        None: None,
    }
    assert evaluate_column_function(spark, release_year, "string", cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_rating_year_uses_utc_and_is_null_when_out_of_range(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    cases = {
        946684799: 1999,
        946684800: 2000,
        -1: 1969,
        -62135596800: 1,
        -62135596801: None,
        253402300799: 9999,
        253402300800: None,
        2**63 - 1: None,
        None: None,
    }
    assert evaluate_column_function(spark, rating_year, "bigint", cases) == list(
        cases.values()
    )


def test_ages_may_be_negative(spark):
    assert evaluate_column_function(
        spark, lambda year: movie_age(F.lit(1995), year), "int", [1997, None]
    ) == [-2, None]
    assert evaluate_column_function(
        spark, years_since_release, "int", [1990, 2031]
    ) == [30, -11]


def test_rating_scale_includes_bounds_and_excludes_nan(spark):
    cases = {0.5: True, 5.0: True, 3.25: True, 0.49: False, NAN: False, None: None}
    assert evaluate_column_function(spark, on_scale, "double", cases) == list(
        cases.values()
    )


def test_round_metric_rounds_half_to_even(spark):
    assert evaluate_column_function(
        spark, round_metric, "double", [1.0625, 1.0635]
    ) == [1.062, 1.064]


def test_floating_point_noise_snaps_to_zero(spark):
    assert evaluate_column_function(
        spark, snap_to_zero, "double", [-3e-16, 2e-9, None]
    ) == [0.0, 2e-9, None]


def test_strict_rmse_is_null_if_any_prediction_is_null(spark):
    df = create_small_df(
        spark, [(1.0, 4.0), (5.0, 1.0), (None, 2.0)], "prediction double, rating double"
    )
    metrics = [
        metric_fn(F.col("prediction"), F.col("rating"))
        for metric_fn in (rmse, strict_rmse)
    ]
    assert collect_tuples(df.agg(*metrics)) == [(12.5**0.5, None)]
    assert collect_tuples(df.dropna().agg(*metrics)) == [(12.5**0.5, 12.5**0.5)]
