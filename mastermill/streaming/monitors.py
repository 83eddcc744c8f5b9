"""Streaming monitors for the document feed and the loader.

All except the latency join are aggregations, so each task partially aggregates its rows before the
shuffle and a hot material key costs the state store only one update per task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mastermill.functions.predicates import is_filled, is_flagged
from mastermill.functions.sql import columns
from mastermill.functions.times import epoch_micros, floor_divide, micros_between
from mastermill.model.documents import MATERIAL_KEY
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.plans.current import get_latest_per_material
from mastermill.plans.rules import in_scope
from mastermill.sources.store import Snapshot, TableStore
from mastermill.streaming.sinks import LiveTable, start_append_sink

LIVE_MATERIALS = LiveTable("live_materials", MATERIAL_KEY, counter="deliveries")
DAILY_INTAKE = LiveTable("daily_intake", ("sent_day", "source"), counter="documents")
NEW_DESCRIPTIONS = "new_descriptions"
LOAD_LATENCIES = "load_latencies"

_MICROSECOND = timedelta(microseconds=1)


def start_materials_stream(
    store: TableStore, documents_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track the latest document for each material; see ``read_live_materials``."""
    value_exprs = {
        "doc_id": "doc_id",
        "sent_at": "sent_at",
        "name": "name",
        "materialgroup": "generaldata.materialgroup",
        "crossplantmaterialstatus": "generaldata.crossplantmaterialstatus",
        "is_deleted": is_flagged("generaldata.deleted"),
    }
    return LIVE_MATERIALS.start(
        get_latest_per_material(documents_df, value_exprs, deliveries="count(*)"),
        store,
        interval,
    )


def read_live_materials(snapshot: Snapshot) -> DataFrame:
    """Read non-deleted materials. Tombstones stay stored so older documents cannot undo a delete."""
    return LIVE_MATERIALS.read(snapshot).filter("NOT is_deleted").drop("is_deleted")


def start_intake_stream(
    store: TableStore,
    documents_df: DataFrame,
    market: Market = DEFAULT_MARKET,
    late_after: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Count delivered, in-scope, missing-key and late documents by sent date and source."""
    is_late = (
        f"{micros_between('sent_at', 'arrived_at')} > {late_after // _MICROSECOND}"
    )
    counts_df = documents_df.groupBy(
        *columns(sent_day="CAST(sent_at AS DATE)"), "source"
    ).agg(
        *columns(
            documents="count(*)",
            in_scope=f"count_if({in_scope(market)})",
            keyless=f"count_if(NOT {is_filled('materialnumber')})",
            late=f"count_if({is_late})",
        )
    )
    return DAILY_INTAKE.start(counts_df, store, interval)


def start_descriptions_stream(
    store: TableStore, documents_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each material description to ``NEW_DESCRIPTIONS`` when it is first seen.

    ``dropDuplicates`` would shuffle every duplicate. Instead, the state stores the timestamps of
    the first and last batches containing a description, which is new if the two are equal.
    """
    key_cols = (*MATERIAL_KEY, "language", "description")
    new_descriptions_df = (
        documents_df.selectExpr(*MATERIAL_KEY, "inline(materialdescriptions)")
        .selectExpr(*key_cols, "current_timestamp() AS batch")
        .groupBy(*key_cols)
        .agg(*columns(is_new="min(batch) = max(batch)"))
        .filter("is_new")
        .drop("is_new")
    )
    return start_append_sink(
        new_descriptions_df, store, NEW_DESCRIPTIONS, interval, output_mode="update"
    )


def start_load_latency_stream(
    store: TableStore,
    arrivals_df: DataFrame,
    load_log_df: DataFrame,
    max_latency: timedelta = timedelta(hours=72),
    max_lateness: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append loads that finished within ``max_latency`` of file arrival to ``LOAD_LATENCIES``.

    Either side of the join may arrive first, with any delay. Setting ``max_lateness``, such as
    ``"14 days"``, adds watermarks so Spark can evict older state. The join key includes a time
    bucket to reduce skew from files that are loaded repeatedly. Log rows are first deduplicated
    per input partition, so no single task receives every duplicate of a row.
    """
    bucket_micros = max_latency // _MICROSECOND
    arrival_bucket = floor_divide(epoch_micros("arrived_at"), bucket_micros)
    landed_df = arrivals_df.selectExpr(
        "filename AS landed_file",
        "arrived_at",
        f"timestamp_micros({epoch_micros('arrived_at')}) AS landed_time",
        f"explode(array({arrival_bucket}, {arrival_bucket} + 1)) AS landed_slot",
    )
    finished_df = load_log_df.filter("ended_at IS NOT NULL").selectExpr(
        "filename",
        "run_id",
        "ended_at",
        f"timestamp_micros({epoch_micros('ended_at')}) AS finished_time",
        f"{floor_divide(epoch_micros('ended_at'), bucket_micros)} AS finished_slot",
    )
    if max_lateness is not None:
        landed_df = landed_df.withWatermark("landed_time", max_lateness)
        finished_df = finished_df.withWatermark("finished_time", max_lateness)
    # An interval literal would treat whole days as calendar days in the session time zone.
    max_latency_expr = f"make_interval(0, 0, 0, 0, 0, 0, {max_latency.total_seconds()})"
    join_condition = F.expr(
        "filename = landed_file AND finished_slot = landed_slot AND finished_time >= landed_time "
        f"AND finished_time <= landed_time + {max_latency_expr}"
    )
    latencies_df = (
        finished_df.withColumn("share", F.spark_partition_id())
        .dropDuplicates()
        .drop("share")
        .dropDuplicates()
        .join(landed_df, join_condition)
        .selectExpr(
            "filename",
            "run_id",
            "ended_at",
            "arrived_at",
            f"{micros_between('arrived_at', 'ended_at')} AS latency_micros",
        )
    )
    return start_append_sink(latencies_df, store, LOAD_LATENCIES, interval)
