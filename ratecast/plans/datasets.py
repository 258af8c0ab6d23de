"""Jobs that validate stored ratings and split them into training and evaluation sets.

A split is written in one pass, partitioned by subset (for example ``subset=train``). Each partition directory is a
standalone Parquet table, and all are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.errors import IntegrityError
from ratecast.functions.randomness import DEFAULT_SEED
from ratecast.operators import splits
from ratecast.operators.catalogue import with_year_features
from ratecast.operators.cold_start import move_cold_rows_to_train
from ratecast.operators.groups import KeyPartitioner
from ratecast.operators.quality import count_failed_checks, find_invalid_ratings
from ratecast.operators.splits import HOLDOUT_FRACTION
from ratecast.schemas import PAIR_COLUMNS, RATING_COLUMNS
from ratecast.session import run_concurrently
from ratecast.sources.inputs import Inputs
from ratecast.sources.outputs import Table


def validate_ratings(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validate schemas, quarantine invalid ratings in ``rejected_ratings``, and write failed-check counts to ``faults``."""
    inputs = Inputs(spark, input_dir).check("ratings", "movies")
    quarantine_ratings(inputs, "ratings", output_dir)
    return Table(spark, f"{output_dir}/faults").replace(
        count_failed_checks(inputs.table("ratings"), inputs.table("movies"))
    )


def split_for_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    share: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the development and validation tables to ``subsets``. Sampled cold-start rows stay in development."""
    split_df = splits.validation_split(
        Inputs(spark, input_dir).check("ratings").valid("ratings"), share, seed
    )
    return Table(spark, f"{output_dir}/subsets").replace(
        split_df, {"share": share, "seed": seed}, partition_by="subset"
    )


def split_for_testing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    share: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the train and test tables to ``subsets``, along with the cold-start rows dropped from the test sample."""
    split_df = splits.train_test_split(
        Inputs(spark, input_dir).check("ratings").valid("ratings"), share, seed
    )
    return Table(spark, f"{output_dir}/subsets").replace(
        split_df, {"share": share, "seed": seed}, partition_by="subset"
    )


def prepare_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    share: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the train, test and validation tables, with release and rating years, to ``subsets``.

    Invalid ratings are quarantined in ``rejected_ratings``. The subsets are published only if row counts reconcile
    with the input and every user and movie to be scored appears in the training data.
    """
    inputs = Inputs(spark, input_dir).check("ratings", "movies")
    quarantined = quarantine_ratings(inputs, "ratings", output_dir)

    def verify_split(written: DataFrame) -> None:
        dfs_to_count = [
            inputs.table("ratings"),
            quarantined,
            written,
            *[_find_cold_keys(written, key) for key in PAIR_COLUMNS],
        ]
        n_input, n_rejected, n_written, *cold_key_counts = run_concurrently(
            spark, [df.count for df in dfs_to_count]
        )
        if n_written + n_rejected != n_input:
            raise IntegrityError(
                f"{n_written} divided and {n_rejected} rejected rows do not add up to {n_input}"
            )
        if any(cold_key_counts):
            raise IntegrityError(
                f"{sum(cold_key_counts)} users and movies would be scored without occurring in training"
            )

    ratings = inputs.valid("ratings")
    movie_partitioner = KeyPartitioner(ratings, "movie_id", ratings.count())
    split_df = with_year_features(
        splits.nested_split(ratings, share, seed),
        inputs.table("movies"),
        groups=movie_partitioner,
    )
    split_df = split_df.select(
        *RATING_COLUMNS, "year_released", "year_rated", "restored", "subset"
    )
    return Table(spark, f"{output_dir}/subsets").replace(
        split_df, {"share": share, "seed": seed}, "subset", verify=verify_split
    )


def build_development(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the ``development`` table: the stored ratings plus the cold-start rows from the holdout."""
    inputs = Inputs(spark, input_dir).check("ratings", "holdout_ratings")
    datasets = move_cold_rows_to_train(
        inputs.valid("ratings"), inputs.valid("holdout_ratings")
    )
    return Table(spark, f"{output_dir}/development").replace(
        datasets.marked_development, {"n_restored": datasets.n_restored}
    )


def quarantine_ratings(inputs: Inputs, table_name: str, output_dir: str) -> DataFrame:
    """Write rows with a missing or out-of-range rating to ``rejected_<table_name>``."""
    return Table(inputs.spark, f"{output_dir}/rejected_{table_name}").replace(
        find_invalid_ratings(inputs.table(table_name))
    )


def _find_cold_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that appear in test but not in train, or only in validation."""
    subset = F.col("subset")
    is_cold = (
        F.bool_or(subset == "test") & ~F.bool_or(subset == "train")
    ) | F.bool_and(subset == "validation")
    return df.groupBy(key).agg(is_cold.alias("cold")).filter("cold")
