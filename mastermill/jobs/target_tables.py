"""Read and write the three target tables in a table store.

Each target is bucketed by a hash of the material number. Batch and streaming loads rewrite only
the affected buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mastermill.functions.filenames import file_sort_key
from mastermill.model.targets import TARGETS, TargetTable
from mastermill.operators.parallel import run_concurrently
from mastermill.operators.upsert import upsert
from mastermill.plans.offers import KEY_HAS_NO_NULLS, target_rows
from mastermill.sources.store import Commit, Snapshot, TableStore

LAST_CHANGES = "last_changes"

# Tracks the source file of each key whose current values came from a streaming load.
STREAMED_KEYS = "streamed_keys"

MIN_BUCKETS = 4
BUCKET_BYTES = 1 << 30

_OFFER_KEY = ("target", "key")


def adopt_targets(store: TableStore, locations: Mapping[TargetTable, str]) -> None:
    """Initialise a store from existing Parquet tables, which are never copied or modified."""
    with store.commit("adopt_targets") as commit:
        for target, location in locations.items():
            commit.adopt(target.table, target.schema, location)


def read_target(snapshot: Snapshot, target: TargetTable) -> DataFrame:
    """Read a target table, or return an empty DataFrame if it does not exist yet."""
    return snapshot.read(target.table, if_absent=target.schema)


def replace_target(commit: Commit, target: TargetTable, df: DataFrame) -> None:
    """Overwrite the target with ``df``, deriving the bucket count from the table's current size."""
    _write_buckets(commit, target.table, df, _buckets_for_size(commit, target.table))


def merge_changes(
    commit: Commit, changes: DataFrame, targets: Sequence[TargetTable] = TARGETS
) -> None:
    """Upsert the changes from a batch load. They always take precedence over existing values."""
    changes = commit.replace(LAST_CHANGES, changes)
    tasks = _build_upsert_tasks(commit, changes, targets)
    if STREAMED_KEYS in commit:
        tasks.append(partial(_update_streamed_keys, commit, changes, streamed=False))
    run_concurrently(commit.spark, tasks)


def merge_streamed_changes(
    commit: Commit, changes: DataFrame, targets: Sequence[TargetTable] = TARGETS
) -> None:
    """Upsert the changes from one micro-batch, skipping keys already streamed from a later file."""
    if STREAMED_KEYS in commit:
        latest_files = commit.read(STREAMED_KEYS).selectExpr(
            *_OFFER_KEY, "filename AS winner"
        )
        is_not_stale = f"winner IS NULL OR {file_sort_key('filename')} >= {file_sort_key('winner')}"
        changes = (
            changes.join(latest_files, list(_OFFER_KEY), "left")
            .filter(is_not_stale)
            .drop("winner")
        )
    changes = commit.replace(LAST_CHANGES, changes)
    update_keys = partial(_update_streamed_keys, commit, changes, streamed=True)
    run_concurrently(
        commit.spark, [*_build_upsert_tasks(commit, changes, targets), update_keys]
    )


def rewrite_buckets(
    commit: Commit,
    table: str,
    schema: StructType,
    affected_keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the buckets containing the material numbers in ``affected_keys``.

    A new or adopted table is transformed in full and is bucketed from then on.
    """
    folders = list(commit.tables[table].folders) if table in commit else []
    _, is_bucketed, num_buckets = next(iter(folders), "").partition("-of-")
    if not is_bucketed:
        df = transform(commit.read(table, if_absent=schema))
        _write_buckets(commit, table, df, _buckets_for_size(commit, table))
    elif affected_buckets := affected_keys.selectExpr(
        f"collect_set({_bucket_expr(int(num_buckets))})"
    ).first()[0]:
        df = transform(commit.tables[table].read(commit.spark, only=affected_buckets))
        _write_buckets(commit, table, df, int(num_buckets), affected_buckets)


def _build_upsert_tasks(
    commit: Commit, changes: DataFrame, targets: Sequence[TargetTable]
) -> list[Callable]:
    def upsert_target(target: TargetTable) -> None:
        target_changes = target_rows(changes, target)
        apply_changes = partial(
            upsert, changes=target_changes, key=target.key, overwrite=target.overwritten
        )
        rewrite_buckets(
            commit, target.table, target.schema, target_changes, apply_changes
        )

    return [partial(upsert_target, target) for target in targets]


def _update_streamed_keys(commit: Commit, changes: DataFrame, streamed: bool) -> None:
    """Upsert the changed keys into ``STREAMED_KEYS`` if ``streamed``; otherwise delete them."""
    changed_keys = changes.filter(KEY_HAS_NO_NULLS).selectExpr(
        *_OFFER_KEY, "key[0] AS materialnumber", "filename"
    )

    def apply_changes(existing_keys: DataFrame) -> DataFrame:
        unchanged_keys = existing_keys.join(changed_keys, list(_OFFER_KEY), "left_anti")
        return unchanged_keys.unionByName(changed_keys) if streamed else unchanged_keys

    rewrite_buckets(
        commit, STREAMED_KEYS, changed_keys.schema, changed_keys, apply_changes
    )


def _bucket_expr(num_buckets: int) -> str:
    return f"concat(pmod(xxhash64(materialnumber), {num_buckets}), '-of-{num_buckets}')"


def _buckets_for_size(commit: Commit, table: str) -> int:
    return max(MIN_BUCKETS, commit.size(table) // BUCKET_BYTES)


def _write_buckets(
    commit: Commit,
    table: str,
    df: DataFrame,
    num_buckets: int,
    affected_buckets: list[str] | None = None,
) -> None:
    commit.replace_partitions(table, df, _bucket_expr(num_buckets), affected_buckets)
