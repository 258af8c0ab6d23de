"""Builders for small test datasets. All titles, lines and corrupt files are synthetic."""

import io
import random
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ratecast.schemas import INPUT_SCHEMAS

NAN = float("nan")
HUGE_ID = 2**62 + 1


def create_arrow_table(table_name, rows):
    schema = INPUT_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the input table's schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def append_input_file(folder, table_name, rows):
    """Append ``rows`` to an input table as a new Parquet part file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_inputs(folder, **tables):
    for table_name, rows in tables.items():
        append_input_file(folder, table_name, rows)
    return str(folder)


def read_input(folder, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()
    ]


def collect_tuples(df, *columns):
    """Collect a DataFrame as a list of tuples, optionally selecting ``columns``."""
    return [
        tuple(row.values())
        for row in (df.select(*columns) if columns else df).toArrow().to_pylist()
    ]


def create_zip_archive(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def generate_ratings(n_rows, n_users, n_movies, seed=0):
    """Generate half-star ratings with movie and user effects, heavily skewed toward low IDs."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        user_id, movie_id = (
            int(max_id * rng.random() ** 2) + 1 for max_id in (n_users, n_movies)
        )
        rating = (
            3.2
            + (movie_id % 5 - 2) * 0.35
            + (user_id % 3 - 1) * 0.4
            + rng.gauss(0, 0.8)
        )
        rows.append(
            (
                user_id,
                movie_id,
                min(5.0, max(0.5, round(rating * 2) / 2)),
                rng.randrange(940_000_000, 1_120_000_000),
            )
        )
    return rows


def generate_movies(n_movies):
    genres = ["Drama", "Quest", "Drama|Quest"]
    return [
        (movie_id, f"Film {movie_id} ({1985 + movie_id % 11})", genres[movie_id % 3])
        for movie_id in range(1, n_movies + 1)
    ]


def generate_events(n_rows, n_users, n_movies, seed=0):
    start = datetime(2020, 7, 30, 22, tzinfo=timezone.utc)
    ratings = generate_ratings(n_rows, n_users, n_movies, seed)
    return [
        (event_id, *row, start + timedelta(hours=5 * event_id))
        for event_id, row in enumerate(ratings)
    ]


EDGE_CASE_TITLES = [
    *["Twice (1984) (2001)", "NoSpace(1999)", "Range (1999-2001)", None, ""],
    *["Shared (1990)", "Shared (1990)", "shared (1990)"],
    *[
        "No break\N{NO-BREAK SPACE}(1971)",
        "Wide\N{IDEOGRAPHIC SPACE}(1964)",
        "Tab\t(2031)",
    ],
    *["Full （1980）", "Digits (１９８０)", "Zero\N{ZERO WIDTH SPACE}(1950)"],
    *[
        "Ancient (0000)",
        "Line\n(9999)",
        "\N{CLAPPER BOARD} Clapper (1990)",
        "Ａ Wide (1990)",
    ],
]
INVALID_RATINGS = [
    *[(1, 1, None, 1), (1, 2, NAN, 2), (1, 2, NAN, 2)],
    *[(2, 2, 0.0, 3), (2, 3, 10.0, None), (2, 3, float("inf"), 4)],
]
TIED_RATINGS = [
    (3, 4, 3.25, None),
    (3, 4, 3.25, None),
    (3, 4, 4.0, None),
    (4, 5, 0.5, -1),
    (4, 5, 5.0, -1),
]
EXTREME_TIMESTAMP_RATINGS = [
    *[(4, 6, 2.0, 0), (5, 7, 4.0, 253402300799), (5, 8, 4.0, 253402300800)],
    *[
        (5, 9, 1.0, -62135596800),
        (5, 10, 1.0, -62135596801),
        (6, 11, 3.0, 2**63 - 1),
        (6, 12, 3.0, -(2**63)),
    ],
]
EDGE_CASE_KEY_RATINGS = [
    *[
        (HUGE_ID, HUGE_ID, 4.5, 946684799),
        (HUGE_ID + 1, HUGE_ID, 1.5, 946684800),
        (-7, -7, 2.5, 5),
        (0, 0, 3.5, 6),
    ],
    *[(800, 801, None, 7), (810, 811, 5.0, 8), (810, 812, 5.0, 8)],
]
EDGE_CASE_RATINGS = (
    INVALID_RATINGS + TIED_RATINGS + EXTREME_TIMESTAMP_RATINGS + EDGE_CASE_KEY_RATINGS
)
EDGE_CASE_RATING_LINES = [
    *[
        None,
        "",
        "   ",
        "\t",
        "user::movie::rating::time",
        "1::2::3",
        "1::2::3::4::5",
        "1,2,3,4",
    ],
    *[
        " 1 :: 2 :: 3.50 :: 004 ",
        "1:::2::3::4",
        "1::x::3::4",
        "+1::2::3::4",
        '"1"::2::3::4',
        "\t1::2::3::4",
    ],
    *[
        "1::2::NaN::4",
        "1::2::.5::4",
        "1::2::3.::4",
        "1::2::1e0::4",
        "1::2::-3::4",
        "1::2::３::4",
    ],
    *[
        "1::2::0.5::0",
        "1::2::0.49::4",
        "1::2::5.01::x",
        "1::2::3::",
        "1::2::3::-4",
        "1::2::3::4\n",
        "1::2::3::4\r",
    ],
    *[
        "9" * 18 + "::2::5::" + "9" * 18,
        "9" * 19 + "::2::3::4",
        "1::2::" + "9" * 400 + "::4",
    ],
]
EDGE_CASE_MOVIE_LINES = [
    *[None, "", "id::title::genres", "-1::negative::x", "1.0::decimal::x"],
    *[
        '1::"Great" Show: A, B (1998)::Drama',
        "2::a::b::c",
        "3::short",
        "4",
        "50:::colon (2000)::",
    ],
    *[" 5 :: padded :: x ", "5::::", "51::First (1991)::A", "051::Second (1992)::B"],
]


def make_edge_case_tables():
    """Build every input table with nulls, duplicates, ties, extreme values and malformed text."""
    genres = ["Drama", "drama", "", None, "Drama ", "Drama|Quest"]
    movies = [
        (movie_id, title, genres[movie_id % 6])
        for movie_id, title in enumerate(EDGE_CASE_TITLES, start=1)
    ]
    movies += generate_movies(45)[len(EDGE_CASE_TITLES) :]
    movies += [(HUGE_ID, "Huge (2002)", "Quest"), (900, "Never rated (1933)", "Drama")]

    ratings = generate_ratings(500, 70, 50, seed=1) + EDGE_CASE_RATINGS
    ratings += ratings[:25]
    holdout = (
        generate_ratings(120, 80, 58, seed=2) + ratings[20:30] + EDGE_CASE_RATINGS[:8]
    )
    holdout += [(1, 900, 3.0, 9), (800, 1, 3.0, 9), *holdout[:5]]

    events = generate_events(200, 80, 58, seed=3)
    events += [
        (1000 + i, *row, events[i][5])
        for i, row in enumerate(EDGE_CASE_RATINGS + ratings[:10])
    ]
    events += events[::9]

    valid_lines = [
        "::".join(map(str, row)) for row in generate_ratings(400, 50, 52, seed=4)
    ]
    rating_lines = EDGE_CASE_RATING_LINES + valid_lines[:60] + valid_lines[:3]
    movie_lines = [
        f"{movie_id}::{title}::{genre}"
        for movie_id, title, genre in movies[5:40]
        if "\n" not in title
    ]
    movie_lines += EDGE_CASE_MOVIE_LINES
    return {
        "ratings": ratings,
        "holdout_ratings": holdout,
        "rating_feed": events,
        "movies": movies,
        "rating_lines": [
            (i, f"export-{i % 2}", line) for i, line in enumerate(rating_lines)
        ],
        "movie_lines": list(enumerate(movie_lines)),
        "rating_archives": _make_edge_case_archives(valid_lines, movie_lines),
    }


def _make_edge_case_archives(valid_lines, movie_lines):
    def join_lines(lines, separator="\n"):
        return separator.join(line for line in lines if line is not None)

    first_archive = create_zip_archive(
        {
            "x/ratings.dat": join_lines(EDGE_CASE_RATING_LINES + valid_lines[:150]),
            "x/movies.dat": join_lines(movie_lines),
        }
    )
    misnamed_members = dict.fromkeys(["old_ratings.dat", "Ratings.dat"], "1::1::1::1")
    contents = [
        first_archive,
        create_zip_archive(
            {
                "ratings.dat": join_lines(valid_lines[150:], "\r\n") + "\r\n",
                "movies.dat": "7::Newer (2003)::Quest\n",
            }
        ),
        create_zip_archive(
            misnamed_members | {"b/movies.dat": "8::B::", "a/movies.dat": "8::A::"}
        ),
        first_archive[:-30],
        None,
        b"<html>503</html>",
        create_zip_archive(
            {"ratings.dat": join_lines(valid_lines[:20])}, zipfile.ZIP_STORED
        ),
    ]
    return [
        (10 * i, f"drop-{i}.zip", content)
        for i, content in enumerate(contents, start=1)
    ]
