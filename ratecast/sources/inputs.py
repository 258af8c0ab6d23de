"""Read input tables from a folder, where each table is a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.files import SharedPath, list_files
from ratecast.functions.features import on_scale
from ratecast.schemas import INPUT_SCHEMAS, validate_schema


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in a folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return SharedPath(self.spark, self.path(name)).exists()

    def check(self, *names: str) -> Inputs:
        """Validate each table's files against its declared schema, failing fast on a mismatch."""
        for name in names:
            validate_schema(
                self.path(name),
                self.spark.read.parquet(self.path(name)).schema,
                INPUT_SCHEMAS[name],
            )
        return self

    def table(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def valid(self, name: str) -> DataFrame:
        """Read the rows with a valid star rating, which are the ones used for model training."""
        return self.table(name).filter(on_scale(F.col("rating")))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and newly arriving files. Only existing files have their schema validated."""
        if not list_files(self.spark, self.path(name)).isEmpty():
            self.check(name)
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob, because the streaming file source accepts a single file only when a pattern matches it.
        return reader.parquet(self.path("{" + name + "}"))
