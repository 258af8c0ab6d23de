"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ratecast.errors import SchemaMismatchError


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RATING_FIELDS = {
    "user_id": LongType(),
    "movie_id": LongType(),
    "rating": DoubleType(),
    "rated_at": LongType(),
}

RATING_COLUMNS = tuple(_RATING_FIELDS)
PAIR_COLUMNS = ("user_id", "movie_id")

INPUT_SCHEMAS = {
    "ratings": _build_schema(**_RATING_FIELDS),
    "holdout_ratings": _build_schema(**_RATING_FIELDS),
    "rating_feed": _build_schema(
        event_id=LongType(), **_RATING_FIELDS, received_at=TimestampType()
    ),
    "movies": _build_schema(
        movie_id=LongType(), title=StringType(), genres=StringType()
    ),
    "rating_lines": _build_schema(
        line_id=LongType(), file_name=StringType(), line_text=StringType()
    ),
    "movie_lines": _build_schema(line_id=LongType(), line_text=StringType()),
    "rating_archives": _build_schema(
        archive_id=LongType(), file_name=StringType(), zip_bytes=BinaryType()
    ),
}


def validate_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaMismatchError`` if a column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
