"""Per-block computation for :mod:`ratecast.operators.backtest`.

Years are processed incrementally: each year only touches the ratings whose movie or user changes in that year.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecast.operators.blocks import RatingBlock
from ratecast.operators.parcels import find_run_starts


def replay_years(
    multipliers: Mapping[int, Sequence[float]],
    parts: Sequence[str],
    penalty: float,
    block: RatingBlock,
    movies: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Yield backtest statistics for one user block, per release year and rating year.

    Each row has the ``n``, ``mean`` and ``spread`` (population variance) of the test residuals, plus one column per
    component in ``parts`` with that year's change in the user effects' contribution to the residual sum.

    Each movie has the arrays ``years``, ``n`` and ``stars``, and an ``own_part`` index if its effect is tracked as a
    separate component. Users split across blocks must be handled by the caller.
    """
    is_unsplit = ~block.of_users(block.is_split)
    user_idx = block.user[is_unsplit]
    movie_idx = block.of_movies(np.arange(len(movies)))[is_unsplit]
    rating = block.value[is_unsplit]
    year_rated = block.labels["year_rated"].to_numpy()[is_unsplit]
    release_years = pc.dictionary_encode(
        movies["year_released"].combine_chunks(), null_encoding="encode"
    )
    release_idx = release_years.indices.to_numpy()[movie_idx]
    n_release_years = len(release_years.dictionary)
    history_year, history_n, history_stars = (
        pc.list_flatten(movies[name]).to_numpy() for name in ("years", "n", "stars")
    )
    history_ends = np.cumsum(pc.list_value_length(movies["years"]).to_numpy())
    component_idx = movies["own_part"].fill_null(0).to_numpy()

    by_movie = _PriorCellIndex(movie_idx, year_rated, len(movies))
    by_user = _PriorCellIndex(user_idx, year_rated, len(block.user_ids))
    movie_totals = np.zeros((2, len(movies)))
    movie_components = np.zeros((len(parts), len(movies)))
    user_sums, user_components = np.zeros((2, len(parts), len(block.user_ids)))
    cells_by_year = _group_indices_by_value(year_rated)
    history_by_year = _group_indices_by_value(history_year)
    empty = np.zeros(0, np.intp)
    last_position = np.zeros(len(block.user_ids), np.intp)
    results = []
    for year in sorted({*cells_by_year, *history_by_year}):
        new_cells = cells_by_year.get(year, empty)
        history_idx = history_by_year.get(year, empty)
        weights = np.array(multipliers[year])
        test_cells = new_cells[
            (movie_totals[1, movie_idx[new_cells]] > 0)
            & (by_user.n[user_idx[new_cells]] > 0)
        ]
        residual = (
            rating[test_cells]
            + weights[1]
            - weights
            @ (
                movie_components[:, movie_idx[test_cells]]
                + user_components[:, user_idx[test_cells]]
            )
        )
        n = np.bincount(release_idx[test_cells], minlength=n_release_years)
        mean = np.bincount(
            release_idx[test_cells], residual, n_release_years
        ) / np.maximum(n, 1)
        variance = np.bincount(
            release_idx[test_cells],
            (residual - mean[release_idx[test_cells]]) ** 2,
            n_release_years,
        ) / np.maximum(n, 1)

        changed_movies = np.searchsorted(history_ends, history_idx, side="right")
        movie_totals[:, changed_movies] += (
            history_stars[history_idx],
            history_n[history_idx],
        )
        previous_components = movie_components[:, changed_movies]
        regular_movies = changed_movies[component_idx[changed_movies] == 0]
        tracked_movies = changed_movies[component_idx[changed_movies] > 0]
        movie_components[:2, regular_movies] = movie_totals[:, regular_movies] / (
            movie_totals[1, regular_movies] + penalty
        )
        movie_components[component_idx[tracked_movies], tracked_movies] = 1
        prior_raters = user_idx[by_movie.cells(changed_movies)]
        rating_terms = [rating[new_cells], 1, *[0] * (len(parts) - 2)]
        for sums, current, previous, term in zip(
            user_sums, movie_components, previous_components, rating_terms
        ):
            np.add.at(
                sums,
                prior_raters,
                np.repeat(
                    previous - current[changed_movies], by_movie.n[changed_movies]
                ),
            )
            np.add.at(sums, user_idx[new_cells], term - current[movie_idx[new_cells]])

        affected_users = np.concatenate([prior_raters, user_idx[new_cells]])
        last_position[affected_users] = np.arange(len(affected_users))
        affected_users = affected_users[
            last_position[affected_users] == np.arange(len(affected_users))
        ]
        previous_components = user_components[:, affected_users]
        n_prior = by_user.n[affected_users]
        prior_release_idx = release_idx[by_user.cells(affected_users)]
        np.add.at(by_movie.n, movie_idx[new_cells], 1)
        np.add.at(by_user.n, user_idx[new_cells], 1)
        user_components[:, affected_users] = user_sums[:, affected_users] / (
            by_user.n[affected_users] + penalty
        )
        deltas = np.zeros((len(parts), n_release_years))
        for sums, current, previous in zip(
            deltas, user_components, previous_components
        ):
            sums += np.bincount(
                prior_release_idx,
                np.repeat(previous - current[affected_users], n_prior),
                n_release_years,
            )
            sums -= np.bincount(
                release_idx[new_cells], current[user_idx[new_cells]], n_release_years
            )

        columns = {
            "year_released": release_years.dictionary,
            "year_rated": np.full(n_release_years, year, np.int32),
        }
        columns |= {
            "n": n,
            "mean": mean,
            "spread": variance,
            **dict(zip(parts, deltas)),
        }
        has_new_ratings = (
            np.bincount(release_idx[new_cells], minlength=n_release_years) > 0
        )
        results.append(pa.table(columns).filter(has_new_ratings | deltas.any(axis=0)))
    yield from pa.concat_tables(results).combine_chunks().to_batches()


class _PriorCellIndex:
    """Index of each key's first ``n`` cells in chronological order, i.e. those from years already processed."""

    def __init__(self, key: np.ndarray, year: np.ndarray, n_keys: int):
        counts = np.bincount(key, minlength=n_keys)
        self._order = np.lexsort((year, key))
        self._starts = np.cumsum(counts) - counts
        self.n = np.zeros(n_keys, np.intp)

    def cells(self, keys: np.ndarray) -> np.ndarray:
        n = self.n[keys]
        return self._order[
            np.repeat(self._starts[keys] - np.cumsum(n) + n, n) + np.arange(n.sum())
        ]


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    starts = find_run_starts(values[order])
    return dict(zip(values[order[starts]].tolist(), np.split(order, starts[1:])))
