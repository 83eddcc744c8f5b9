"""Tests for event ordering, late data, restarts and replays in the streaming jobs."""

import os
from datetime import date, datetime, timedelta

import pytest
from mastermill.jobs.folder_load import load_folder
from mastermill.queries.workspace import create_store_with_targets
from mastermill.sources.filesystem import FileSystem
from mastermill.sources.tables import SCHEMAS, read_table
from mastermill.streaming import monitors, sinks
from tests.helpers import create_df, collect_sorted_tuples

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NOON = datetime(2024, 5, 1, 12)


class ParquetStreamSource:
    """A Parquet folder that a test appends to and a job reads as a stream."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.schema = SCHEMAS[table]
        self.path = str(folder / table)

    def send(self, *rows):
        create_df(self.spark, rows, self.schema).coalesce(1).write.parquet(
            self.path, mode="append"
        )
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def make_document(doc_id, **fields):
    sent_at = NOON + timedelta(hours=doc_id)
    return {
        "doc_id": doc_id,
        "sent_at": sent_at,
        "materialnumber": "1",
        "source": "08",
    } | fields


def crash_after_commit(monkeypatch, start_query):
    """Simulate a crash after the store commit but before Spark checkpoints the batch as complete."""
    original_create_text = FileSystem.create_text

    def create_text_then_fail(*args):
        original_create_text(*args)
        raise RuntimeError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(FileSystem, "create_text", create_text_then_fail)
        start_query().awaitTermination()


def test_descriptions_are_emitted_exactly_once_after_crash_recovery(
    spark, store, tmp_path, monkeypatch
):
    source = ParquetStreamSource(spark, tmp_path, "material_docs")
    old_descriptions = [{"description": "a"}, None]
    new_descriptions = [{"description": ""}]
    stream_df = source.send(
        *(
            make_document(doc_id, materialdescriptions=old_descriptions)
            for doc_id in (1, 2)
        )
    )
    crash_after_commit(
        monkeypatch, lambda: monitors.start_descriptions_stream(store, stream_df)
    )
    stream_df = source.send(
        make_document(3, materialdescriptions=old_descriptions + new_descriptions)
    )
    monitors.start_descriptions_stream(store, stream_df).awaitTermination()
    emitted_rows = collect_sorted_tuples(
        store.read(monitors.NEW_DESCRIPTIONS), "description"
    )
    assert emitted_rows == [(None,), ("",), ("a",)]


def test_only_newer_document_restores_deleted_material(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_UPDATE_BATCHES", 2)
    source = ParquetStreamSource(spark, tmp_path, "material_docs")

    def ingest_and_read_live_materials(document):
        monitors.start_materials_stream(store, source.send(document)).awaitTermination()
        return collect_sorted_tuples(
            monitors.read_live_materials(store.snapshot()), "doc_id", "deliveries"
        )

    assert (
        ingest_and_read_live_materials(
            make_document(5, generaldata={"deleted": "true"})
        )
        == []
    )
    assert ingest_and_read_live_materials(make_document(1)) == []
    assert ingest_and_read_live_materials(make_document(6)) == [(6, 3)]


@pytest.mark.parametrize(("max_lateness", "found"), [(None, [(1,)]), ("7 days", [])])
def test_late_arrival_joins_load_unless_max_lateness_is_exceeded(
    spark, store, tmp_path, max_lateness, found
):
    arrivals_source, load_log_source = (
        ParquetStreamSource(spark, tmp_path, table)
        for table in ("landing_files", "load_log")
    )

    def run_stream(arrival, *completed_loads):
        arrivals_df = arrivals_source.send(
            dict(zip(("filename", "arrived_at"), arrival))
        )
        load_log_df = load_log_source.send(
            *(
                dict(zip(("run_id", "filename", "ended_at"), row))
                for row in completed_loads
            )
        )
        monitors.start_load_latency_stream(
            store, arrivals_df, load_log_df, max_lateness=max_lateness
        ).awaitTermination()

    later_time = NOON + timedelta(days=150)
    run_stream(
        ("b.json", later_time),
        (1, "a.json", NOON + timedelta(hours=72)),
        (2, "b.json", later_time),
    )
    run_stream(("a.json", NOON), (2, "b.json", later_time))
    assert collect_sorted_tuples(store.read(monitors.LOAD_LATENCIES), "run_id") == [
        *found,
        (2,),
    ]
