"""The additive rating model.

A prediction is the mean rating ``mu`` plus one effect per factor. Factors are fitted once each, in order,
on the residuals of the earlier ones::

    effect[key] = sum(rating - mu - earlier effects) / (rows + penalty)

A penalty of 0 gives unregularized group means. A larger penalty shrinks the effects of rare keys towards zero.
Null is treated as a regular key. Predictions are not clipped to the rating scale.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecast.functions.features import movie_age, rating_year
from ratecast.functions.metrics import double_literal, total
from ratecast.operators import blocks
from ratecast.operators.catalogue import select_movie_attributes, build_attribute_lookup
from ratecast.operators.joins import (
    HotKeys,
    LookupTable,
    attach,
    build_lookup_from_stored,
    materialize_lookup,
)
from ratecast.operators.matrix import to_matrix
from ratecast.scratch import checkpoint

# Tuned regularization penalties for the three-effect model and the movie-only model.
DEFAULT_PENALTY = 4.75
MOVIE_ONLY_PENALTY = 1.5


@dataclass(frozen=True)
class Factor:
    """A column with one effect per distinct value. ``bounded`` marks low-cardinality keys: years or year differences."""

    name: str
    key: str
    effect: str
    bounded: bool = False


MOVIE = Factor("movie", "movie_id", "b_i")
USER = Factor("user", "user_id", "b_u")
YEAR = Factor("year", "year_released", "b_ry", bounded=True)
AGE = Factor("age", "movie_age", "b_ma", bounded=True)

STANDARD_FACTORS = (MOVIE, USER, YEAR)
ALL_FACTORS = (MOVIE, USER, YEAR, AGE)


def factor_named(name: str) -> Factor:
    """Return the factor for ``movie``, ``user``, ``year``, ``age``, or any other ratings or catalogue column."""
    for factor in ALL_FACTORS:
        if name in (factor.name, factor.key):
            return factor
    return Factor(name, name, f"b_{name}")


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. ``mu`` is ``None`` if the training set was empty.

    Each table holds a factor's key, its effect and ``n``, the training row count. If the movie factor is
    first, its table also includes the catalogue columns that later factors are keyed on, which saves a join.
    """

    mu: float | None
    n_rows: int
    penalty: float
    tables: Mapping[Factor, LookupTable]

    @property
    def needs_time(self) -> bool:
        """Whether a prediction depends on ``rated_at``."""
        return AGE in self.tables

    def effects(self, factor: Factor) -> DataFrame:
        """Return one row per key of a factor, with the key, its effect and ``n``."""
        return self.tables[factor].rows.select(factor.key, factor.effect, "n")

    def hot_keys(self, train: DataFrame) -> HotKeys:
        """Return the hot keys of the training data, reusing the model's counts to avoid another scan."""
        hot = HotKeys(train)
        for table in self.tables.values():
            hot.use_counts(table, self.n_rows)
        return hot

    def predict(
        self,
        rows: DataFrame,
        movies: DataFrame | None = None,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Add columns for each effect, its support ``n_<factor>``, and ``prediction``.

        If a row's key was not seen in training, its effect and prediction are null. When ``movies`` is
        provided, the release year is looked up even for unseen movies.
        """
        hot = hot or HotKeys(rows)
        attribute_cols = _get_missing_movie_columns(list(self.tables), rows)
        if attribute_cols and movies is not None:
            rows = attach(
                rows, build_attribute_lookup(movies, *attribute_cols), hot=hot
            )
        for factor, table in self.tables.items():
            support_col = f"n_{factor.name}"
            rows = _with_factor_key(rows, factor).drop(factor.effect, support_col)
            lookup_cols = [
                name
                for name in table.rows.columns
                if name != "n" and name not in rows.columns
            ]
            rows = attach(
                rows, table.select(*lookup_cols, F.col("n").alias(support_col)), hot=hot
            )
        return rows.withColumn(
            "prediction",
            sum(
                (F.col(factor.effect) for factor in self.tables),
                double_literal(self.mu),
            ),
        )

    def fallback_prediction(self) -> Column:
        """Return a cold-start prediction expression over :meth:`predict` output that treats unknown effects as 0."""
        return sum(
            (F.coalesce(factor.effect, F.lit(0.0)) for factor in self.tables),
            double_literal(self.mu),
        )

    def residuals(
        self, ratings: DataFrame, movies: DataFrame | None = None
    ) -> DataFrame:
        """Return the output of :meth:`predict` with a ``residual`` column (rating minus prediction)."""
        return self.predict(ratings, movies).withColumn(
            "residual", F.col("rating") - F.col("prediction")
        )

    def scored(self, ratings: DataFrame) -> DataFrame:
        """Return :meth:`residuals` filtered to rows with a non-null prediction."""
        return self.residuals(ratings).filter(F.isnotnull("prediction"))

    def residual_cells(self, train: DataFrame, hot: HotKeys) -> DataFrame:
        """Return the mean residual for each (user, movie) pair in the training data as ``value``."""
        residual = F.col("rating") - F.col("prediction")
        return (
            self.predict(train, hot=hot)
            .groupBy(USER.key, MOVIE.key)
            .agg(F.avg(residual).alias("value"))
        )

    def narrowed_to(self, rows: DataFrame, n_rows: int) -> AdditiveModel:
        """Return a copy of the model that can score a small batch without shuffling its large lookup tables."""
        return replace(
            self,
            tables={
                factor: table.narrowed_to(rows, n_rows)
                for factor, table in self.tables.items()
            },
        )


def shrunk_mean(mean: Column, n: Column, penalty: float) -> Column:
    """Shrink a group's mean residual towards zero, as if it had ``penalty`` extra rows with zero residual."""
    return mean * (n / (n + float(penalty)))


def fit(
    ratings: DataFrame,
    movies: DataFrame | None = None,
    factors: Sequence[Factor] = STANDARD_FACTORS,
    penalty: float = DEFAULT_PENALTY,
) -> AdditiveModel:
    """Fit the model. ``movies`` is required if a factor's key is not a column of ``ratings``."""
    return fit_per_penalty(ratings, movies, factors, [penalty])[0]


def fit_per_penalty(
    ratings: DataFrame,
    movies: DataFrame | None,
    factors: Sequence[Factor],
    penalties: Sequence[float],
) -> list[AdditiveModel]:
    """Fit one model for each of a small number of penalties, sharing the passes over the ratings.

    There is at most one pass per factor, and the first also computes the mean. All factors after movie and user
    share one pass, which sums the residuals by their combined keys. If the movie table is too large to broadcast
    and the ratings span more than one user block, the user factor shares that pass too, and the ratings are never joined.
    """
    _validate_factors(factors)
    validate_penalties(penalties)
    first_factor, *remaining_factors = factors
    hot = HotKeys(ratings)
    attribute_cols = _get_missing_movie_columns(factors, ratings)
    if attribute_cols and movies is None:
        raise ValueError(f"the catalogue is needed for {', '.join(attribute_cols)}")
    if attribute_cols and first_factor != MOVIE:
        ratings, attribute_cols = (
            attach(ratings, build_attribute_lookup(movies, *attribute_cols), hot=hot),
            [],
        )
    ratings = _with_factor_key(ratings, first_factor)

    totals = ratings.groupBy(first_factor.key).agg(
        F.count("*").alias("n"), F.sum("rating").alias("_sum")
    )
    if attribute_cols:
        totals = totals.join(
            select_movie_attributes(movies, *attribute_cols), "movie_id", "left"
        )
    totals = materialize_lookup(
        totals,
        first_factor.key,
        first_factor.bounded,
        n=total("n"),
        mu=F.sum("_sum") / F.sum("n"),
    )
    mu = totals.measures["mu"]
    n_rows = totals.measures["n"]

    slots = [
        _PenaltySlot(float(penalty), f"_effect_{i}", f"_residual_{i}")
        for i, penalty in enumerate(penalties)
    ]
    first_table = totals.select(
        "n",
        *[
            slot.shrink(F.col("_sum") / F.col("n") - double_literal(mu))
            for slot in slots
        ],
        *attribute_cols,
    )
    centred_rating, tables = F.col("rating") - double_literal(mu), {
        first_factor: first_table
    }
    leading_id_factors = [
        factor for factor in factors[:2] if (factor.key, "bigint") in ratings.dtypes
    ]
    if (
        leading_id_factors == [MOVIE, USER]
        and not first_table.fits_broadcast
        and n_rows > blocks.CELLS_PER_BLOCK
    ):
        tables |= _fit_in_blocks(
            ratings, centred_rating, first_table, remaining_factors[1:], slots, n_rows
        )
    else:
        centred_df = ratings.withColumns(
            {"n": F.lit(1), **{slot.residual: centred_rating for slot in slots}}
        )
        tables |= _fit_remaining_factors(
            centred_df, first_table, remaining_factors, slots, hot, n_rows
        )

    def select_effect_table(slot: _PenaltySlot, factor: Factor) -> LookupTable:
        return tables[factor].select(
            F.col(slot.effect).alias(factor.effect),
            "n",
            *(attribute_cols if factor == first_factor else []),
        )

    return [
        AdditiveModel(
            mu,
            n_rows,
            s.penalty,
            {factor: select_effect_table(s, factor) for factor in factors},
        )
        for s in slots
    ]


@dataclass(frozen=True)
class _PenaltySlot:
    """One of the penalties fitted together, with the names of its temporary effect and residual columns."""

    penalty: float
    effect: str
    residual: str

    def shrink(self, mean: Column) -> Column:
        return shrunk_mean(mean, F.col("n"), self.penalty).alias(self.effect)


def _fit_in_blocks(
    ratings: DataFrame,
    centred_rating: Column,
    movies: LookupTable,
    pending_factors: Sequence[Factor],
    slots: Sequence[_PenaltySlot],
    n_rows: int,
) -> dict[Factor, LookupTable]:
    """Fit the user factor and ``pending_factors`` by sending movie effects and attributes to the user blocks."""
    key_names = {factor.key for factor in pending_factors}
    if AGE in pending_factors and AGE.key not in ratings.columns:
        ratings = ratings.withColumn("_year", rating_year(F.col("rated_at")))
        key_names = key_names - {AGE.key} | {"_year", YEAR.key}
    # Use numbered aliases for key columns inside the blocks to avoid name collisions.
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(sorted(key_names))}
    rating_key_cols = [
        F.col(name).alias(alias)
        for name, alias in key_aliases.items()
        if name in ratings.columns
    ]
    movie_key_cols = [
        F.col(name).alias(alias)
        for name, alias in key_aliases.items()
        if name not in ratings.columns
    ]
    cells_df = ratings.select(
        USER.key, MOVIE.key, centred_rating.alias("value"), *rating_key_cols
    )
    movie_effects_df = movies.rows.select(
        MOVIE.key,
        F.array(*[slot.effect for slot in slots]).alias("vector"),
        *movie_key_cols,
    )
    sum_cols = ["n", *[slot.residual for slot in slots]]
    penalties = np.array([slot.penalty for slot in slots])
    schema = StructType.fromDDL(
        f"is_user boolean, user_id bigint, {', '.join(f'{name} double' for name in sum_cols)}"
    )
    for field in [*cells_df.schema[3:], *movie_effects_df.schema[2:]]:
        schema.add(field.name, field.dataType)

    def aggregate_block(
        block: blocks.RatingBlock, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        user_sums, is_primary_block = compute_user_sums(block, rows)
        user_columns = {
            "is_user": is_primary_block,
            "user_id": block.user_ids,
            **dict(zip(sum_cols, user_sums.T)),
        }
        output_tables = [pa.table(user_columns).filter(is_primary_block)]
        if key_aliases:
            ones, *movie_residuals = _compute_movie_residuals(
                block, to_matrix(rows["vector"].combine_chunks())
            )
            user_effects = (user_sums[:, 1:] / (user_sums[:, :1] + penalties)).T
            terms = [
                ones,
                *[
                    residual - block.of_users(effect)
                    for residual, effect in zip(movie_residuals, user_effects)
                ],
            ]
            movie_indices = block.of_movies(np.arange(len(rows)))
            group_keys = {
                key: rows[key].take(movie_indices) for key in rows.column_names[1:]
            }
            group_keys |= dict(zip(block.labels.column_names, block.labels.columns))
            grouped = pa.table(group_keys | dict(zip(sum_cols, terms))).group_by(
                list(group_keys), use_threads=False
            )
            output_tables.append(
                grouped.aggregate([(name, "sum") for name in sum_cols]).rename_columns(
                    [*group_keys, *sum_cols]
                )
            )
        combined = pa.concat_tables(output_tables, promote_options="default").select(
            schema.names
        )
        yield from combined.to_batches(blocks.ROWS_PER_BATCH)

    with blocks.UserBlocks(
        cells_df, n_rows, cells_df.columns[3:], one_visit=True
    ) as user_blocks:
        compute_user_sums = user_blocks.adding_up(
            movie_effects_df, _compute_movie_residuals
        )
        block_sums_df = blocks.restore_null_ids(
            user_blocks.visit(movie_effects_df, aggregate_block, schema), USER.key
        )
        block_sums_df = checkpoint(
            block_sums_df.withColumn("n", F.col("n").cast("bigint"))
        )

    def compute_effects(sums_df: DataFrame, factor: Factor) -> DataFrame:
        return sums_df.select(
            factor.key,
            "n",
            *[slot.shrink(F.col(slot.residual) / F.col("n")) for slot in slots],
        )

    tables = {
        USER: build_lookup_from_stored(
            compute_effects(block_sums_df.filter("is_user"), USER), USER.key
        )
    }
    if not pending_factors:
        return tables
    residuals_df = block_sums_df.filter(F.isnull("is_user")).select(
        *[F.col(alias).alias(name) for name, alias in key_aliases.items()], *sum_cols
    )
    if "_year" in key_aliases:
        residuals_df = residuals_df.withColumn(
            AGE.key, movie_age(F.col("_year"), F.col(YEAR.key))
        )
    next_factor, *remaining_factors = pending_factors
    sums_df = residuals_df.groupBy(next_factor.key).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    tables[next_factor] = materialize_lookup(
        compute_effects(sums_df, next_factor), next_factor.key, next_factor.bounded
    )
    return tables | _fit_remaining_factors(
        residuals_df,
        tables[next_factor],
        remaining_factors,
        slots,
        HotKeys(residuals_df),
        n_rows,
    )


def _compute_movie_residuals(
    block: blocks.RatingBlock, effects: np.ndarray
) -> list[np.ndarray]:
    """Return per-rating arrays: ones for counting, then the residual after the movie effect for each penalty."""
    return [
        np.ones(len(block.value)),
        *[block.value - block.of_movies(effect) for effect in effects.T],
    ]


def _fit_remaining_factors(
    residuals_df: DataFrame,
    previous_table: LookupTable,
    factors: Sequence[Factor],
    slots: Sequence[_PenaltySlot],
    hot: HotKeys,
    n_rows: int,
) -> dict[Factor, LookupTable]:
    """Fit ``factors`` in order. Each ``residuals_df`` row aggregates ``n`` ratings, with one residual sum per penalty."""
    n = F.col("n")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n", *[slot.residual for slot in slots])
    ]
    residual_exprs = {
        slot.residual: F.col(slot.residual) - n * F.col(slot.effect) for slot in slots
    }
    effect_exprs = [slot.shrink(F.col(slot.residual) / n) for slot in slots]

    def subtract_effects(rows: DataFrame, table: LookupTable) -> DataFrame:
        joined_df = attach(rows, table.drop("n"), "inner", hot)
        return joined_df.withColumns(residual_exprs).drop(
            *[slot.effect for slot in slots]
        )

    tables = {}
    initial_df = residuals_df
    first_table = previous_table
    for position, factor in enumerate(factors):
        hot.use_counts(previous_table, n_rows)
        pending_factors = factors[position:]
        if (
            position == 1
            and (first_table.key, previous_table.key) == (MOVIE.key, USER.key)
            and not first_table.fits_broadcast
        ):
            # Rejoin the ratings only to the user table. Movie effects and attributes are joined after aggregating by movie.
            residuals_df = subtract_effects(
                _sum_per_movie(
                    subtract_effects(initial_df, previous_table),
                    pending_factors,
                    sum_exprs,
                ),
                first_table,
            )
        else:
            residuals_df = subtract_effects(residuals_df, previous_table)
        residuals_df = reduce(_with_factor_key, pending_factors, residuals_df)
        if len(pending_factors) > 1 and not {MOVIE, USER} & set(pending_factors):
            residuals_df = checkpoint(
                residuals_df.groupBy(
                    *[pending_factor.key for pending_factor in pending_factors]
                ).agg(*sum_exprs)
            )
        effects_df = (
            residuals_df.groupBy(factor.key)
            .agg(*sum_exprs)
            .select(factor.key, n, *effect_exprs)
        )
        tables[factor] = previous_table = materialize_lookup(
            effects_df, factor.key, factor.bounded
        )
    return tables


def _sum_per_movie(
    ratings: DataFrame, pending_factors: Sequence[Factor], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate by movie and the keys the pending factors need. For movie age, one ``rated_at`` represents each year."""
    group_keys = [
        factor.key for factor in pending_factors if factor.key in ratings.columns
    ]
    if AGE in pending_factors and AGE.key not in group_keys:
        group_keys.append(rating_year(F.col("rated_at")).alias("_year"))
        agg_exprs = [*agg_exprs, F.min("rated_at").alias("rated_at")]
    return ratings.groupBy(MOVIE.key, *group_keys).agg(*agg_exprs)


def validate_penalties(penalties: Sequence[float]) -> None:
    """Raise ``ValueError`` unless ``penalties`` is non-empty and all values are non-negative."""
    if not penalties or not all(penalty >= 0 for penalty in penalties):
        raise ValueError(f"penalties must be 0 or more, got {list(penalties)}")


def _validate_factors(factors: Sequence[Factor]) -> None:
    if not factors or len(set(factors)) < len(factors):
        raise ValueError("a model needs at least one factor, and none twice")


def _get_missing_movie_columns(factors: Sequence[Factor], rows: DataFrame) -> list[str]:
    """Return the catalogue columns required by ``factors`` that are missing from ``rows``."""
    source_cols = [
        YEAR.key if factor == AGE else factor.key
        for factor in factors
        if factor.key not in rows.columns
    ]
    return [name for name in dict.fromkeys(source_cols) if name not in rows.columns]


def _with_factor_key(rows: DataFrame, factor: Factor) -> DataFrame:
    if factor != AGE or AGE.key in rows.columns:
        return rows
    return rows.withColumn(
        AGE.key, movie_age(rating_year(F.col("rated_at")), F.col(YEAR.key))
    )
