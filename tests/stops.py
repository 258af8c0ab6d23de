"""Fault injection helpers that simulate an application crash or executor loss at a chosen point."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from ratecast.sources.outputs import Table


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def failing_commit(table_name, after=0):
    """Allow the first ``after`` commits to a table, then fail the rest with their rows written but not published."""
    original_publish = Table._publish
    successful_commits = []

    def publish_or_crash(table, commit):
        if Path(table.path).name == table_name:
            if len(successful_commits) == after:
                raise SimulatedCrash(f"stopped before a commit to {table_name}")
            successful_commits.append(commit)
        original_publish(table, commit)

    with patch.object(Table, "_publish", publish_or_crash):
        yield


@contextmanager
def stopped_at(table_name, after=0):
    """Assert that the enclosed job fails with the crash injected by :func:`failing_commit`."""
    with failing_commit(table_name, after), pytest.raises(
        Exception, match=f"stopped before a commit to {table_name}"
    ):
        yield


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting its last row."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def list_commit_files(root_dir):
    """Return the commit file names of every table under ``root_dir``, keyed by table name."""
    log_dirs = Path(root_dir).rglob("_commits")
    return {
        log_dir.parent.name: sorted(path.name for path in log_dir.glob("*.json"))
        for log_dir in log_dirs
    }


def find_rewritten_tables(previous_commits, root_dir):
    return {
        name
        for name, commits in list_commit_files(root_dir).items()
        if commits != previous_commits.get(name)
    }
