"""Shared execution context for batch jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime

from mastermill.session import JOB_SETTINGS, default_settings
from mastermill.sources.store import Commit, TableStore


@contextmanager
def job(store: TableStore, name: str) -> Iterator[Commit]:
    """Open a commit on ``store``, applying ``JOB_SETTINGS`` unless overridden by the user."""
    with default_settings(store.spark, JOB_SETTINGS), store.commit(name) as commit:
        yield commit


def today() -> date:
    """Return the current UTC date, used as the default load date."""
    return datetime.now(UTC).date()
