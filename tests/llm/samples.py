"""Small test corpora covering edge cases. All text is synthetic."""

import random

import pyarrow as pa

from ratecast.scratch import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate and output columns, plus some that need quoting.
CLASHING_COLUMNS = (
    "document",
    "fingerprint",
    "first",
    "n",
    "group",
    "pool",
    "blob_id",
    "findings",
    "found",
    "overlap",
    "spans",
    "score",
    "toxic",
    "length",
    "ids",
    "item",
    "share",
    "Distance",
    "input_0",
    "_salt",
    "_key",
    "a.b",
    "c`d",
)


def generate_text(seed, n_words, vocab_size=400):
    """Generate random text from a small vocabulary, with occasional newlines."""
    rng = random.Random(seed)
    words = [_make_word(rng.randrange(vocab_size)) for _ in range(n_words)]
    return "".join(
        word + ("\n" if rng.random() < 0.03 else " ") for word in words
    ).strip()


def make_edge_case_texts():
    """Return ``(id, text)`` pairs covering nulls, blanks, Unicode, a very long text, and duplicate rows and ids."""
    shared_text = generate_text("shared", 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "One"),
        (5, "Two  WORDS"),
        (6, "ÉTÉ été no　break 😀 İ é \x00 ﻿ it's 12,5% <|endoftext|> " * 9),
        (7, generate_text(7, 40_000)),
        (8, generate_text(8, 120)),
        (8, generate_text(8, 120)),
        (9, generate_text(9, 80) + " " + shared_text),
        (9, shared_text + "\n\n" + generate_text(10, 70)),
        (None, generate_text(11, 90)),
        (None, generate_text(12, 90)),
        (None, None),
        (-3, "la " * 200),
        (2**62, "same line\nsame line\n\n \nsame line\r\n" * 20),
    ]


def create_documents_df(spark, texts, n_partitions=3):
    """Create a documents DataFrame from ``(id, text)`` pairs."""
    rows = [
        (
            doc_id,
            text,
            ("en", None)[index % 5 == 4],
            ("web", None)[index % 7 == 6],
            text and len(text) or None,
        )
        for index, (doc_id, text) in enumerate(texts)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(n_partitions)


def with_clashing_columns(df):
    """Add ``CLASHING_COLUMNS`` to check that operators handle column name collisions."""
    table = df.toArrow()
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return df.sparkSession.createDataFrame(table)


def to_sorted_tuples(rows):
    """Convert rows to a sorted list of tuples, using a null-safe sort key."""
    return sorted(map(tuple, rows), key=repr)


def _make_word(word_id):
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "ve", "dor"]
    return "".join(syllables[int(digit)] for digit in f"{word_id:o}")
