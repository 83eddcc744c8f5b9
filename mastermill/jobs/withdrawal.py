"""Roll back files that were recalled after being loaded."""

from functools import partial

from pyspark.sql import DataFrame

from mastermill.functions.filenames import file_sort_key
from mastermill.functions.predicates import all_not_null
from mastermill.functions.sql import columns, literal
from mastermill.jobs.folder_load import JOURNAL, LEDGER
from mastermill.jobs.running import job
from mastermill.jobs.target_tables import STREAMED_KEYS, read_target, rewrite_buckets
from mastermill.model.targets import TARGETS, TargetTable
from mastermill.operators.groups import get_latest_per_key
from mastermill.operators.parallel import run_concurrently
from mastermill.operators.projection import union_by_name
from mastermill.operators.upsert import upsert
from mastermill.plans.offers import KEY_HAS_NO_NULLS, target_rows
from mastermill.sources.scratch import materialize, temporary_folder
from mastermill.sources.store import Commit, Snapshot, TableStore

ROLLED_BACK_FILES = "withdrawn_files"

_LOAD_KEY = ["filename", "version"]


def rollback_files(store: TableStore, recalled_files: DataFrame) -> Snapshot:
    """Roll back the loads of every ``filename`` in ``recalled_files`` in one commit.

    Only rows last written by a recalled file are affected. Each is restored to its state before
    the earliest rolled-back load, then the latest change from the remaining files is replayed from
    the journal, so no source file is reread. Recalled files stay in the ledger and are not
    reloaded. Files that were never loaded or are already rolled back are ignored. Returns the
    committed snapshot.
    """
    with job(store, "withdraw_files") as commit, temporary_folder(
        store.spark
    ) as temp_dir:
        if JOURNAL in commit:
            _rollback(store, commit, recalled_files, temp_dir)
    return store.snapshot()


def diff_targets(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count full-row differences between two snapshots per target, material number and filename."""
    signed_rows = union_by_name(
        read_target(snapshot, target).selectExpr(
            f"{literal(target.name)} AS target",
            "materialnumber",
            "filename",
            f"array({', '.join(f'string({column})' for column in target.columns)}) AS content",
            f"{sign} AS sign",
        )
        for target in TARGETS
        for snapshot, sign in ((before, -1), (after, 1))
    )
    group_key = ("target", "materialnumber", "filename")
    deltas = (
        signed_rows.groupBy(*group_key, "content")
        .agg(*columns(gain="sum(sign)"))
        .filter("gain != 0")
    )
    return deltas.groupBy(*group_key).agg(
        *columns(
            rows_removed="sum(greatest(-gain, 0))",
            rows_restored="sum(greatest(gain, 0))",
        )
    )


def _rollback(
    store: TableStore, commit: Commit, recalled_files: DataFrame, temp_dir: str
) -> None:
    loads = (
        commit.read(LEDGER).filter("status = 'loaded'").select(*_LOAD_KEY, "load_date")
    )
    active_loads = loads.join(
        commit.read(ROLLED_BACK_FILES, if_absent=loads.schema), _LOAD_KEY, "left_anti"
    )
    recalled_loads = active_loads.join(recalled_files, "filename", "left_semi")
    if recalled_loads.isEmpty():
        return
    recalled_loads = commit.append(ROLLED_BACK_FILES, recalled_loads)
    (min_version,) = commit.read(ROLLED_BACK_FILES).selectExpr("min(version)").first()
    journal = commit.read(JOURNAL).filter(
        f"target IS NOT NULL AND version >= {min_version}"
    )

    undone = materialize(journal.join(recalled_loads, _LOAD_KEY), temp_dir)
    remaining_changes = journal.join(
        active_loads.join(recalled_loads, _LOAD_KEY, "left_anti"), _LOAD_KEY
    )
    successors = get_latest_per_key(
        remaining_changes.join(
            undone.filter(KEY_HAS_NO_NULLS), ["target", "key"], "left_semi"
        ),
        ["target", "key"],
        f"struct(version, {file_sort_key('filename')})",
        {"filename": "filename", "values": "values", "last_load": "load_date"},
        first_load="min(load_date)",
    )
    undone = undone.selectExpr("*", "load_date AS first_load", "load_date AS last_load")
    rollback_task = partial(
        _rollback_target,
        commit,
        store.snapshot(min_version - 1),
        undone,
        materialize(successors, temp_dir),
    )
    run_concurrently(
        commit.spark, (partial(rollback_task, target) for target in TARGETS)
    )
    if STREAMED_KEYS in commit:
        rewrite_buckets(
            commit,
            STREAMED_KEYS,
            commit.read(STREAMED_KEYS).schema,
            undone.selectExpr("key[0] AS materialnumber"),
            lambda keys: keys.join(recalled_loads, "filename", "left_anti"),
        )


def _rollback_target(
    commit: Commit,
    baseline: Snapshot,
    undone: DataFrame,
    successors: DataFrame,
    target: TargetTable,
) -> None:
    recalled_rows = target_rows(undone, target)
    key = list(target.key)

    def revert_rows(df: DataFrame) -> DataFrame:
        affected_rows = df.join(recalled_rows, [*key, "filename"], "left_semi")
        baseline_rows, replay_rows = (
            source.join(affected_rows, key, "left_semi")
            for source in (
                read_target(baseline, target),
                target_rows(successors, target),
            )
        )
        has_null_key = f"NOT {all_not_null(key)}"
        return union_by_name(
            [
                df.filter(has_null_key).exceptAll(recalled_rows.filter(has_null_key)),
                df.filter(all_not_null(key)).join(
                    recalled_rows, [*key, "filename"], "left_anti"
                ),
                upsert(baseline_rows, replay_rows, key, target.overwritten),
            ]
        )

    rewrite_buckets(commit, target.table, target.schema, recalled_rows, revert_rows)
