import pytest

from mastermill.sources.formats import CSV
from mastermill.sources.store import ConcurrentCommitError
from tests.helpers import create_df, collect_sorted_tuples


def make_numbers_df(spark, *values):
    return create_df(spark, [(value,) for value in values], "n INT")


def test_multi_table_commit_is_atomic(spark, store):
    with store.commit("first") as commit:
        commit.replace("a", make_numbers_df(spark, 1))
        commit.replace("b", make_numbers_df(spark, 2))
        assert "a" not in store.snapshot()
    assert (
        collect_sorted_tuples(store.read("a")),
        collect_sorted_tuples(store.read("b")),
    ) == ([(1,)], [(2,)])


def test_failed_commit_does_not_create_version(spark, store):
    with pytest.raises(ZeroDivisionError), store.commit("failing") as commit:
        commit.replace("a", make_numbers_df(spark, 1))
        raise ZeroDivisionError
    assert store.snapshot().version == 0


def test_earlier_versions_stay_readable(spark, store):
    for write_mode, value in (("append", 1), ("append", 2), ("replace", 3)):
        with store.commit(write_mode) as commit:
            assert collect_sorted_tuples(
                getattr(commit, write_mode)("a", make_numbers_df(spark, value))
            ) == [(value,)]
    rows_by_version = [
        collect_sorted_tuples(store.snapshot(version).read("a"))
        for version in (1, 2, 3)
    ]
    assert rows_by_version == [[(1,)], [(1,), (2,)], [(3,)]]


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 20):
        with store.commit("tick") as commit:
            commit.progress["clock"] = version
        assert store.snapshot().version == version
    with store.commit("nothing"):
        pass
    assert store.snapshot().version == 19


def test_concurrent_writer_that_commits_second_fails(spark, store):
    with pytest.raises(ConcurrentCommitError), store.commit("slow") as slow_commit:
        slow_commit.replace("a", make_numbers_df(spark, 1))
        with store.commit("fast") as fast_commit:
            fast_commit.replace("a", make_numbers_df(spark, 2))
    assert collect_sorted_tuples(store.read("a")) == [(2,)]


def test_run_log_records_job_and_write_timings(spark, store):
    with store.commit("job") as commit:
        commit.replace("a", make_numbers_df(spark, 1))
    steps = collect_sorted_tuples(
        store.run_log(), "version", "step", "started_at < ended_at"
    )
    assert steps == [(1, "job", True), (1, "write a", True)]


def test_replace_partitions_overwrites_selected_or_all_partitions(spark, store):
    def write_partitions(rows, partitions=None):
        with store.commit("write") as commit:
            commit.replace_partitions(
                "t", create_df(spark, rows, "part STRING, n INT"), "part", partitions
            )

    write_partitions([("08", 1), ("a/b %", 1), ("", 1), ("kept", 1)])
    write_partitions([("a/b %", 2), ("", 2)], partitions=["08", "a/b %", ""])
    assert collect_sorted_tuples(store.read("t")) == [
        ("", 2),
        ("a/b %", 2),
        ("kept", 1),
    ]
    write_partitions([])
    assert store.read("t").isEmpty()


def test_csv_output_matches_bulk_load_format(spark, store):
    rows = [(None, "", " x ", 'a"b', "c\\d", "e\r\nf", "g,h")]
    with store.commit("export") as commit:
        commit.replace(
            "t",
            create_df(spark, rows, ", ".join(f"{c} STRING" for c in "abcdefg")),
            CSV,
        )
    (text,) = spark.read.text(commit.folders("t"), wholetext=True).first()
    assert text == 'a,b,c,d,e,f,g\n,, x ,"a""b",c\\d,"e\r\nf","g,h"\n'
    assert collect_sorted_tuples(store.read("t")) == [(None, None, *rows[0][2:])]
