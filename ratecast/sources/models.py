"""Save and load additive models.

A model is stored as one :class:`Table` with a partition per factor and one for the mean, and its settings in the
commit metadata. A single commit publishes it atomically, so readers see the old model or the new one, never a mix.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.errors import IntegrityError
from ratecast.functions.metrics import total
from ratecast.operators.effects import AdditiveModel, Factor, factor_named
from ratecast.operators.joins import LookupTable, build_lookup_from_stored
from ratecast.scratch import create_small_df
from ratecast.session import run_concurrently
from ratecast.sources.outputs import Commit, CommitMetadata, Table

FORMAT_VERSION = 1
MEAN_FACTOR = "mean"


def save_model(
    model: AdditiveModel, table: Table, metadata: CommitMetadata | None = None
) -> None:
    """Write the mean, effect tables and settings, and commit them as the table's current model."""
    dfs = [
        create_small_df(
            table.spark,
            [(MEAN_FACTOR, model.mu, model.n_rows)],
            "factor string, effect double, n bigint",
        )
    ]
    factors = []
    for factor, lookup in model.tables.items():
        dfs.append(
            lookup.rows.withColumnRenamed(factor.effect, "effect").withColumn(
                "factor", F.lit(factor.name)
            )
        )
        factors.append(
            {
                "name": factor.name,
                "columns": lookup.rows.columns,
                "n_keys": lookup.n_keys,
            }
        )
    settings = {
        "format": FORMAT_VERSION,
        "mu": model.mu,
        "n_rows": model.n_rows,
        "penalty": model.penalty,
        "factors": factors,
    }
    model_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    table.replace(
        model_df, {**(metadata or {}), "model": settings}, partition_by="factor"
    )


def load_model(table: Table, commit: Commit | None = None) -> AdditiveModel:
    """Load the model as of ``commit`` (default: latest), validating its effect tables against its settings."""
    commit = commit or table.require()
    settings = _read_settings(table, commit)
    model_df = table.read(commit)

    def load_factor(factor_info: dict) -> tuple[Factor, LookupTable]:
        factor = factor_named(factor_info["name"])
        effects = model_df.filter(F.col("factor") == factor.name).withColumnRenamed(
            "effect", factor.effect
        )
        counts = {
            "n": total("n"),
            "usable": F.count_if(F.abs(factor.effect) < float("inf")),
        }
        lookup = build_lookup_from_stored(
            effects.select(factor_info["columns"]), factor.key, factor.bounded, **counts
        )
        actual = (lookup.n_keys, lookup.measures["usable"], lookup.measures["n"])
        expected = (factor_info["n_keys"], factor_info["n_keys"], settings["n_rows"])
        if actual != expected:
            raise IntegrityError(
                f"{table.path}: {factor.name} keys, effects and rows are {actual}, not {expected}"
            )
        return factor, lookup

    tables = dict(
        run_concurrently(
            table.spark,
            [partial(load_factor, factor_info) for factor_info in settings["factors"]],
        )
    )
    return AdditiveModel(
        settings["mu"], settings["n_rows"], settings["penalty"], tables
    )


def read_model_params(table: Table) -> tuple[list[Factor], float]:
    """Return the factors and penalty used to fit the current model."""
    settings = _read_settings(table, table.require())
    return [
        factor_named(factor_info["name"]) for factor_info in settings["factors"]
    ], settings["penalty"]


def read_model_rows(table: Table) -> DataFrame:
    """Return the current model as ``factor``, ``key_value``, ``effect`` and ``n``, including a row for the mean.

    ``key_value`` is a bigint, or a string if any factor has a non-integer key.
    """
    model_df = table.read()
    keys = [factor.key for factor in read_model_params(table)[0]]
    key_type = (
        "bigint"
        if all(dtype in ("int", "bigint") for _, dtype in model_df.select(keys).dtypes)
        else "string"
    )
    key_exprs = [
        F.when(F.col("factor") == factor_named(key).name, F.col(key).cast(key_type))
        for key in keys
    ]
    return model_df.select(
        "factor", F.coalesce(*key_exprs).alias("key_value"), "effect", "n"
    )


def _read_settings(table: Table, commit: Commit) -> dict:
    settings = commit.note.get("model", {})
    if (
        settings.get("format") != FORMAT_VERSION
        or not {"mu", "n_rows", "penalty", "factors"} <= settings.keys()
    ):
        raise IntegrityError(f"{table.path} holds no model that this version can read")
    return settings
