"""Row-by-row reference implementations in plain Python, operating on ``(user, movie, rating, time)`` tuples."""

import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np

INTEGER_PATTERN = r" *([0-9]{1,18}) *"
DECIMAL_PATTERN = r" *([0-9]+(?:\.[0-9]+)?) *"


def valid(rows):
    return [row for row in rows if row[2] is not None and 0.5 <= row[2] <= 5]


def filter_known_rows(rows, train):
    users = {row[0] for row in train}
    movies = {row[1] for row in train}
    return [row for row in rows if row[0] in users and row[1] in movies]


def split_development_validation(ratings, holdout):
    validation = filter_known_rows(valid(holdout), valid(ratings))
    return (
        valid(ratings)
        + list((Counter(valid(holdout)) - Counter(validation)).elements()),
        validation,
    )


def parse_release_years(movies):
    matches = {
        movie: re.search(r"\s\(([0-9]{4})\)", title or "") for movie, title, _ in movies
    }
    return {movie: int(match[1]) for movie, match in matches.items() if match}


def year_from_epoch(seconds):
    try:
        return (datetime(1970, 1, 1) + timedelta(seconds=seconds)).year
    except (OverflowError, TypeError):
        return None


class Model:
    """Reference additive model that fits one factor per penalty, in the order movie, user, year, age."""

    def __init__(self, train, penalties, movies=()):
        self.years = parse_release_years(movies)
        self.mu = sum(row[2] for row in train) / len(train)
        self.effects = []
        keys, residuals = [self.keys(row) for row in train], [
            row[2] - self.mu for row in train
        ]
        for factor, penalty in enumerate(penalties):
            groups = defaultdict(list)
            for key, residual in zip(keys, residuals):
                groups[key[factor]].append(residual)
            self.effects.append(
                {
                    key: sum(group) / (len(group) + penalty)
                    for key, group in groups.items()
                }
            )
            residuals = [
                residual - self.effects[-1][key[factor]]
                for key, residual in zip(keys, residuals)
            ]

    def keys(self, row):
        release_year = self.years.get(row[1])
        rating_year = year_from_epoch(row[3])
        return (
            row[1],
            row[0],
            release_year,
            None if None in (release_year, rating_year) else rating_year - release_year,
        )

    def predict(self, row):
        row_effects = [
            effects.get(key) for effects, key in zip(self.effects, self.keys(row))
        ]
        return None if None in row_effects else self.mu + sum(row_effects)

    def errors(self, rows):
        return [
            row[2] - prediction
            for row in rows
            if (prediction := self.predict(row)) is not None
        ]

    def rmse(self, rows):
        return root_mean_square(self.errors(rows))


def root_mean_square(errors):
    return (
        math.sqrt(sum(error**2 for error in errors) / len(errors)) if errors else None
    )


def find_best_penalty(train, test, movies, grid=tuple(step / 4 for step in range(41))):
    """Return ``(rmse, penalty)`` for the best three-effect model found by grid search."""
    return min(
        (Model(train, [penalty] * 3, movies).rmse(test), penalty) for penalty in grid
    )


def make_stratum_finder(rows):
    bin_edges = sorted(
        set(np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1]))
    )
    return lambda rating: sum(bool(edge < rating) for edge in bin_edges[1:])


def holdout_sizes(rows, tenths=1):
    find_stratum = make_stratum_finder(rows)
    return {
        stratum: -(-n * tenths // 10)
        for stratum, n in Counter(find_stratum(row[2]) for row in rows).items()
    }


def residual_matrix(train):
    """Return the dense residual matrix with its row labels (users) and column labels (movies)."""
    cells = defaultdict(list)
    for row, error in zip(train, Model(train, [4.75, 4.75]).errors(train)):
        cells[row[:2]].append(error)
    users, movies = (sorted({pair[axis] for pair in cells}) for axis in (0, 1))
    matrix = np.zeros((len(users), len(movies)))
    for (user, movie), errors in cells.items():
        matrix[users.index(user), movies.index(movie)] = np.mean(errors)
    return matrix, users, movies


def read_archive_lines(archives, file_name):
    lines = []
    for archive_id, _, content in sorted(archives):
        if zipfile.is_zipfile(io.BytesIO(content or b"")):
            archive = zipfile.ZipFile(io.BytesIO(content))
            for member in archive.namelist():
                if member.split("/")[-1] == file_name:
                    file_lines = re.split(
                        r"\r?\n", archive.read(member).decode(errors="replace")
                    )
                    file_lines = file_lines if file_lines[-1] else file_lines[:-1]
                    lines += [
                        (archive_id, member, line_no, line)
                        for line_no, line in enumerate(file_lines, start=1)
                    ]
    return lines


def ingest_archives(archives):
    """Parse the archives and return the valid ratings and the movie catalogue."""
    catalogue, ratings = {}, []
    for *_, line in read_archive_lines(archives, "movies.dat"):
        movie, title, genres = (line.split("::", 2) + ["", ""])[:3]
        if re.fullmatch(INTEGER_PATTERN, movie):
            catalogue[int(movie)] = (title, genres)
    for archive_id, _, _, line in read_archive_lines(archives, "ratings.dat"):
        match = re.fullmatch(
            "::".join(
                [INTEGER_PATTERN, INTEGER_PATTERN, DECIMAL_PATTERN, INTEGER_PATTERN]
            ),
            line,
        )
        if match and 0.5 <= float(match[3]) <= 5:
            entry = catalogue.get(int(match[2]), (None, None))
            ratings.append(
                (
                    archive_id,
                    int(match[1]),
                    int(match[2]),
                    float(match[3]),
                    int(match[4]),
                    *entry,
                )
            )
    return ratings, [(movie, *entry) for movie, entry in catalogue.items()]
