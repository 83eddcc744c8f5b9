"""Load an existing staging table into the target tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from mastermill.functions.sql import (
    to_select_exprs,
    columns,
    first_matching_label,
    literal,
)
from mastermill.jobs.running import job
from mastermill.jobs.target_tables import LAST_CHANGES, merge_changes, read_target
from mastermill.model.targets import SALES_ORG, TARGETS, TargetTable
from mastermill.operators.joins import join_summary
from mastermill.operators.parallel import run_concurrently
from mastermill.operators.projection import union_by_name
from mastermill.plans.offers import (
    KEY_HAS_NO_NULLS,
    build_changes,
    validate_files,
    deduplicate_per_file,
    resolve_conflicts,
    build_upsert_candidates,
    target_rows,
    unpack_target_columns,
)
from mastermill.sources.scratch import materialize, temporary_folder
from mastermill.sources.store import Snapshot, TableStore

VALIDATION_RESULTS = "stage_verdicts"
REJECTED_ROWS = "rejected_stage_rows"


def load_stage(
    store: TableStore,
    stage_df: DataFrame,
    load_date: date,
    targets: Sequence[TargetTable] = TARGETS,
) -> Snapshot:
    """Upsert the staged files into ``targets`` in one commit and return the committed snapshot.

    A file that fails validation for any target is skipped for all targets. Its rows are appended
    to ``REJECTED_ROWS`` with the reason. ``VALIDATION_RESULTS`` lists every file in this load.
    """
    with job(store, "load_stage") as commit, temporary_folder(store.spark) as temp_dir:
        candidates = materialize(
            deduplicate_per_file(build_upsert_candidates(stage_df, targets)), temp_dir
        )
        rejected_files = commit.replace(
            VALIDATION_RESULTS, validate_files(candidates)
        ).filter("reason IS NOT NULL")
        changes = build_changes(
            candidates.join(rejected_files, "filename", "left_anti"), load_date
        )
        run_concurrently(
            store.spark,
            [
                partial(merge_changes, commit, changes, targets),
                partial(
                    commit.append,
                    REJECTED_ROWS,
                    stage_df.join(rejected_files, "filename"),
                ),
            ],
        )
    return commit


def load_sales_rows(
    store: TableStore, stage_df: DataFrame, load_date: date
) -> Snapshot:
    """Upsert into the sales table only. Its inputs are all key columns, so rows cannot conflict."""
    with job(store, "load_sales_rows") as commit:
        changes = build_changes(
            build_upsert_candidates(stage_df, [SALES_ORG]), load_date
        )
        merge_changes(commit, changes, [SALES_ORG])
    return commit


def load_stage_last_wins(
    store: TableStore, stage_df: DataFrame, load_date: date, target: TargetTable
) -> Snapshot:
    """Upsert into ``target`` without rejecting files. The load is idempotent.

    Conflicts within a file are resolved by keeping the row with the smallest values. Discarded
    rows and rows with a null key column are appended to the ``<target>_set_aside`` table.
    """
    candidates = build_upsert_candidates(stage_df, [target])
    reason_expr = first_matching_label(
        {"null_key": f"NOT {KEY_HAS_NO_NULLS}", "lost_conflict": "winner != values"}
    )
    with job(store, "load_stage_last_wins") as commit, temporary_folder(
        store.spark
    ) as temp_dir:
        resolved = materialize(
            resolve_conflicts(candidates.filter(KEY_HAS_NO_NULLS)), temp_dir
        )
        conflicts = resolved.filter("contested").selectExpr(
            "filename", "key", "values AS winner"
        )
        rejected_rows = (
            join_summary(candidates, conflicts, ["filename", "key"])
            .selectExpr(
                *to_select_exprs(unpack_target_columns(target)),
                f"{reason_expr} AS reason",
            )
            .filter("reason IS NOT NULL")
        )
        run_concurrently(
            store.spark,
            [
                partial(
                    merge_changes, commit, build_changes(resolved, load_date), [target]
                ),
                partial(commit.append, f"{target.name}_set_aside", rejected_rows),
            ],
        )
    return commit


def summarize_load_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return row and file counts per target for the ``load_stage`` run between two snapshots."""
    validation_results = after.read(VALIDATION_RESULTS)
    changes = after.read(LAST_CHANGES)
    target_names = ", ".join(literal(target.name) for target in TARGETS)
    metric_dfs = [
        validation_results.selectExpr(
            f"explode(array({target_names})) AS target",
            "IF(reason IS NULL, 'applied', 'rejected') AS tally",
        )
    ]
    for target in TARGETS:
        before_df = read_target(before, target)
        rows_by_metric = {
            "before": before_df,
            "after": read_target(after, target),
            "updated": before_df.join(
                target_rows(changes, target), list(target.key), "left_semi"
            ),
        }
        metric_dfs += [
            df.selectExpr(
                *to_select_exprs(
                    {"target": literal(target.name), "tally": literal(metric)}
                )
            )
            for metric, df in rows_by_metric.items()
        ]
    return (
        union_by_name(metric_dfs)
        .groupBy("target")
        .agg(
            *columns(
                rows_before="count_if(tally = 'before')",
                rows_inserted="count_if(tally = 'after') - count_if(tally = 'before')",
                rows_updated="count_if(tally = 'updated')",
                rows_after="count_if(tally = 'after')",
                files_applied="count_if(tally = 'applied')",
                files_rejected="count_if(tally = 'rejected')",
            )
        )
    )
