"""Cache stage outputs so a multi-stage job can resume from its first incomplete stage."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ratecast.files import fingerprint
from ratecast.operators.effects import AdditiveModel
from ratecast.session import run_concurrently
from ratecast.sources.inputs import Inputs
from ratecast.sources.models import load_model, save_model
from ratecast.sources.outputs import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageCache:
    """Cache of stage tables in an output directory, keyed by the inputs and settings that produced them.

    A table is reused if its cache key (``stamp``) matches. Missing, incomplete or stale tables are rebuilt.
    """

    spark: SparkSession
    output_dir: str
    stamp: dict[str, Any]

    @classmethod
    def reading(
        cls, inputs: Inputs, table_names: tuple[str, ...], output_dir: str
    ) -> StageCache:
        """Validate the input tables' schemas and create a cache keyed by a fingerprint of their files."""
        input_fingerprint = fingerprint(
            inputs.spark, *map(inputs.check(*table_names).path, table_names)
        )
        return cls(inputs.spark, output_dir, {"input_files": input_fingerprint})

    def having(self, **settings: Any) -> StageCache:
        """Return a copy with ``settings`` added to the cache key. Changing them does not invalidate other stages."""
        return replace(self, stamp=self.stamp | json.loads(json.dumps(settings)))

    def is_finished(self, name: str) -> bool:
        return self._table(name).note().get("stamp") == self.stamp

    def table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Return a scan of the stage's table, calling ``build_fn`` to write it only on a cache miss."""
        if self._can_reuse(name):
            return self._table(name).read()
        return self._table(name).replace(
            build_fn(), {"stamp": self.stamp}, partition_by
        )

    def tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Read or build several stage tables concurrently."""
        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark,
                    [partial(self.table, *stage) for stage in builders.items()],
                ),
            )
        )

    def model(self, name: str, fit_fn: Callable[[], AdditiveModel]) -> AdditiveModel:
        """Load the stage's model, or fit and save it on a cache miss."""
        if self._can_reuse(name):
            return load_model(self._table(name))
        model = fit_fn()
        save_model(model, self._table(name), {"stamp": self.stamp})
        return model

    def _can_reuse(self, name: str) -> bool:
        is_cached = self.is_finished(name)
        log.info(
            "%s %s/%s", "reusing" if is_cached else "building", self.output_dir, name
        )
        return is_cached

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.output_dir}/{name}")
