"""Reports on pending files and run statistics, built from the log of load attempts."""

from pyspark.sql import DataFrame

from mastermill.functions.filenames import file_sort_key, is_json_file
from mastermill.functions.sql import columns
from mastermill.functions.times import micros_between
from mastermill.operators.groups import with_group_total
from mastermill.operators.ordering import RangePartitionedGroups
from mastermill.sources.scratch import keeping_only_its_result, materialize


@keeping_only_its_result
def pending_files(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the JSON files with no completed load attempt, numbered in required load order."""
    attempt_stats = (
        load_log.distinct()
        .groupBy("filename")
        .agg(
            *columns(
                attempts="count(*)", started="max(started_at)", ended="max(ended_at)"
            )
        )
    )
    pending = (
        files.filter(is_json_file("filename"))
        .join(attempt_stats, "filename", "left")
        .filter("ended IS NULL")
        .selectExpr(
            "filename",
            "IF(attempts IS NULL, 'new', 'stopped') AS state",
            "coalesce(attempts, 0) AS attempts",
            "started AS last_started_at",
        )
    )
    queue = RangePartitionedGroups.of(
        materialize(pending), [], [file_sort_key("filename")]
    )
    return queue.with_position("queue_position").rows


def summarize_runs(load_log: DataFrame) -> DataFrame:
    """Summarize the load attempts of each run.

    Reports the start and end time, the counts of finished, stopped and repeated loads, the total
    load duration and the slowest file.
    """
    attempts = with_group_total(
        load_log.distinct(),
        ["filename"],
        "min",
        "IF(ended_at IS NULL, NULL, started_at)",
        "first_load",
        salt_by=["run_id", "started_at", "ended_at"],
    ).selectExpr("*", f"{micros_between('started_at', 'ended_at')} AS micros")
    slowest_attempt = (
        "min(struct(-micros AS rank, filename)) FILTER (WHERE micros IS NOT NULL)"
    )
    return attempts.groupBy("run_id").agg(
        *columns(
            run_start="min(started_at)",
            run_end="max(ended_at)",
            finished="count(ended_at)",
            stopped="count_if(ended_at IS NULL)",
            reloads="count_if(ended_at IS NOT NULL AND started_at > first_load)",
            busy_micros="coalesce(sum(micros), 0)",
            slowest_file=f"({slowest_attempt}).filename",
        )
    )
