"""Helpers for exercising large-table code paths with small test data."""

import re
from contextlib import contextmanager, suppress
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

from py4j.protocol import Py4JJavaError

from ratecast.session import with_settings

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_bytes_read(spark):
    """Return the total bytes read from files so far by all tasks in the local session."""
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(entry.getBytesRead() for entry in statistics)


@contextmanager
def watching_plans(spark, watch):
    """Call ``watch`` with the physical plan of every DataFrame executed in the block."""

    def wrap_action(action):
        def wrapper(df):
            watch(get_executed_plan(df))
            return action(df)

        return wrapper

    df_class = type(spark.range(0))
    actions = {
        name: wrap_action(getattr(df_class, name))
        for name in ("checkpoint", "collect", "count", "toArrow")
    }
    with patch.multiple(
        df_class, write=property(wrap_action(df_class.write.fget)), **actions
    ):
        yield


@contextmanager
def treated_as_large(spark):
    """Disable automatic broadcast joins and fail on any plan with operators that do not scale."""

    def assert_scalable(plan):
        assert not re.search(FORBIDDEN_OPERATORS, plan)

    with with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), watching_plans(spark, assert_scalable):
        yield


@contextmanager
def counting_shuffles(spark):
    """Measure the block's shuffled ``rows`` and ``bytes``, and the highest average task ``memory`` of any stage."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    store = context.statusStore()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    stages = []
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # In a long session the status store evicts skipped stages first, and those did no work.
        with suppress(Py4JJavaError):
            stages.append(store.lastStageAttempt(stage_id))
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.memory = max(
        stage.peakExecutionMemory() / max(stage.numTasks(), 1) for stage in stages
    )


def get_shuffle_file_sizes(spark):
    """Return the size of each shuffle file that the local session has on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes
