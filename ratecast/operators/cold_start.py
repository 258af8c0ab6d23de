"""Handle cold-start rows: holdout rows whose user or movie is absent from training, which a model cannot predict."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.metrics import total
from ratecast.operators.joins import HotKeys, LookupTable, attach
from ratecast.scratch import checkpoint, materialize, persist_with_metrics

# Maps each flag column to the key column it checks.
COLD_START_FLAGS = {"new_user": "user_id", "new_movie": "movie_id"}


def flag_new_keys(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``new_user`` and ``new_movie``. Keys are checked independently: the pair need not occur in training."""
    train_keys = train.select(
        *COLD_START_FLAGS.values(), F.lit(False).alias("_held_out")
    )
    combined = holdout.withColumn("_held_out", F.lit(True)).unionByName(
        train_keys, allowMissingColumns=True
    )
    return flag_new_keys_in_holdout(combined, "_held_out").drop("_held_out")


def flag_new_keys_in_holdout(df: DataFrame, holdout_col: str) -> DataFrame:
    """Like :func:`flag_new_keys`, with a boolean column marking the holdout rows and all other rows used as training.

    Users and movies are aggregated in a single scan. The join uses the set of new keys, which is far
    smaller than the set of known keys.
    """
    is_held_out = F.col(holdout_col)
    occurrences = df.select(
        is_held_out,
        F.posexplode(F.array(*COLD_START_FLAGS.values())).alias("kind", "key"),
    )
    key_stats = occurrences.groupBy("kind", "key").agg(
        F.count_if(is_held_out).alias("n"), F.bool_and(is_held_out).alias("is_new")
    )
    new_key_counts = {
        key: F.count_if(F.col("is_new") & (F.col("kind") == kind))
        for kind, key in enumerate(COLD_START_FLAGS.values())
    }
    key_stats, metrics = persist_with_metrics(
        checkpoint,
        key_stats.filter(F.col("n") > 0),
        **new_key_counts,
        n_uses=total("n"),
    )

    holdout = df.filter(is_held_out)
    hot_keys = HotKeys(holdout)
    for kind, (flag, key) in enumerate(COLD_START_FLAGS.items()):
        counts = key_stats.filter(F.col("kind") == kind).toDF("kind", key, "n", flag)
        hot_keys.use_counts(
            LookupTable(counts, key, {}), metrics["n_uses"] // len(COLD_START_FLAGS)
        )
        holdout = attach(
            holdout,
            LookupTable.of_numbers(
                counts.filter(flag).select(key, flag), key, metrics[key]
            ),
            hot=hot_keys,
        )
    return holdout.fillna(False, list(COLD_START_FLAGS))


def is_cold() -> Column:
    """Return a predicate that matches cold-start rows in the output of :func:`flag_new_keys`."""
    return F.col("new_user") | F.col("new_movie")


def filter_known_rows(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return the holdout rows that a model fitted on ``train`` can predict."""
    return flag_new_keys(holdout, train).filter(~is_cold()).drop(*COLD_START_FLAGS)


def filter_cold_rows(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return the cold-start holdout rows, with flags indicating which key is new."""
    return flag_new_keys(holdout, train).filter(is_cold())


@dataclass(frozen=True)
class DevelopmentSets:
    """A split of all rows into a development set for training and a validation set for final evaluation."""

    marked_development: DataFrame
    validation: DataFrame
    n_restored: int
    n_validation: int

    @property
    def development(self) -> DataFrame:
        """The development rows without the ``restored`` flag column."""
        return self.marked_development.drop("restored")


def move_cold_rows_to_train(train: DataFrame, holdout: DataFrame) -> DevelopmentSets:
    """Move cold-start holdout rows to training, so that no rating is lost and all remaining rows can be predicted."""
    is_restored = F.col("restored")
    flagged, counts = persist_with_metrics(
        materialize,
        flag_new_keys(holdout, train)
        .withColumn("restored", is_cold())
        .drop(*COLD_START_FLAGS),
        n_restored=F.count_if(is_restored),
        n_validation=F.count_if(~is_restored),
    )
    development = train.withColumn("restored", F.lit(False)).unionByName(
        flagged.filter(is_restored)
    )
    return DevelopmentSets(
        development, flagged.filter(~is_restored).drop("restored"), **counts
    )
