"""Extract the main text of web pages using wrappers induced from all pages of the same host."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mastermill.llm.arrays import split_batches
from mastermill.llm.dom import parse
from mastermill.llm.frames import checkpoint_table, ensure_parallelism
from mastermill.llm.wrappers import (
    CONSTANT_SLOT_THRESHOLD,
    Slot,
    get_block_votes,
    main_text,
    build_page_wrapper,
)
from mastermill.operators.salting import find_hot_keys, join_salted
from mastermill.sources.scratch import temporary_folder

BATCH_BYTES = 4 << 20
MAX_HOSTS_IN_MEMORY = 1_000
TASKS_PER_MERGE = 1_000
MAX_VOTES_IN_MEMORY = 200_000

# Each row holds either a ``wrapper`` merged from ``count`` pages, or ``count`` votes for a
# ``block`` at position ``place``.
_PARTIAL_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "task": pa.int64(),
        "count": pa.int64(),
        "wrapper": pa.string(),
        "place": pa.int64(),
        "block": pa.int64(),
    }
)
_HOST = r"regexp_extract(lower(coalesce(url, '')), r'^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)', 1)"


def induce_wrappers(pages_df: DataFrame) -> DataFrame:
    """Build one ``wrapper`` per ``host`` by merging the DOM trees of its ``count`` pages.

    Each scan task pre-aggregates its pages into partial wrappers, which are then merged in two
    stages. Pages are not shuffled, so the work for a large host follows the input partitioning.
    Every slot shared by two pages is kept, regardless of how many layouts the host has.

    ``notices`` lists the host's boilerplate blocks within paragraph runs, counted over all pages.
    """
    schema = from_arrow_schema(_PARTIAL_SCHEMA)
    with temporary_folder(pages_df.sparkSession) as scratch_dir:
        partials_df = checkpoint_table(
            _with_hosts(pages_df).mapInArrow(_merge_pages, schema), scratch_dir
        )
        merged_df = partials_df.where("wrapper IS NOT NULL")
        for partition_keys, merge_fn in (
            (["host", F.expr(f"task DIV {TASKS_PER_MERGE}")], _merge_wrappers),
            (["host"], _finish_wrappers),
        ):
            sorted_df = merged_df.repartition(*partition_keys).sortWithinPartitions(
                "host", "wrapper"
            )
            merged_df = sorted_df.mapInArrow(merge_fn, schema)
        boilerplate_df = _find_boilerplate_blocks(partials_df.where("wrapper IS NULL"))
        return checkpoint_table(
            merged_df.drop("place", "block").join(boilerplate_df, "host", "left")
        )


def extract_main_text(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` of each page, one block per line.

    Each page is aligned with its host's wrapper, which is induced from ``pages_df`` if not given.
    Slots that are constant across the host's pages are dropped as template content. Menus, ads and
    comments also vary, so a variable slot is kept only if it is in the main region and not marked
    up as boilerplate. Constant paragraphs next to variable ones are dropped too, except for the
    plain markup of an ``article``.

    Null or empty HTML yields empty text. Pages without a URL are grouped under one host, and
    single-page hosts rely on markup alone. Malformed, deeply nested and long pages are not
    truncated. Ties between equally weighted regions go to the first. Duplicate rows and null IDs
    are preserved, extra columns are ignored, and empty input yields an empty result.
    """
    wrappers_df = induce_wrappers(pages_df) if wrappers_df is None else wrappers_df
    colocated_df = _colocate_with_wrappers(_with_hosts(pages_df), wrappers_df)
    return colocated_df.mapInArrow(_extract, "page_id long, url string, text string")


def _find_boilerplate_blocks(votes_df: DataFrame) -> DataFrame:
    """Collect each host's blocks whose vote margin at a position meets the constant threshold."""
    totals_df = (
        votes_df.groupBy("host", F.xxhash64("host", "place").alias("place"), "block")
        .agg(F.sum("count").alias("votes"))
        .where("votes > 1")
    )
    positions_df = totals_df.where("block IS NULL").selectExpr(
        "place", "votes AS count"
    )
    blocks_df = totals_df.where("block IS NOT NULL")
    return (
        join_salted(
            blocks_df,
            positions_df,
            "place",
            "block",
            find_hot_keys(positions_df, "place"),
        )
        .where(f"votes - (count - votes) >= {CONSTANT_SLOT_THRESHOLD} * count")
        .groupBy("host")
        .agg(F.collect_list("block").alias("notices"))
    )


def _colocate_with_wrappers(pages_df: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Partition and sort pages by host, with the wrapper row first. Skewed hosts are salted.

    A join would duplicate the wrapper, which may be far larger than a page, on every page row.
    """
    hot_keys_df = F.broadcast(find_hot_keys(wrappers_df, "host"))
    salted_pages_df = pages_df.join(hot_keys_df, "host", "left").withColumn(
        "salt", F.expr("pmod(hash(page_id, url), coalesce(salts, 1))")
    )
    replicated_df = (
        wrappers_df.drop("task", "count")
        .join(hot_keys_df, "host", "left")
        .withColumn("salt", F.expr("explode(sequence(0, coalesce(salts, 1) - 1))"))
    )
    return (
        salted_pages_df.unionByName(replicated_df, allowMissingColumns=True)
        .repartition("host", "salt")
        .drop("salt", "salts")
        .sortWithinPartitions("host", F.col("wrapper").isNull())
    )


def _with_hosts(pages_df: DataFrame) -> DataFrame:
    return ensure_parallelism(pages_df).selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        f"{_HOST} AS host",
        "make_valid_utf8(coalesce(html, '')) AS html",
    )


def _iter_host_rows(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[str, str]]:
    for batch in split_batches(batches, column, BATCH_BYTES):
        yield from zip(
            batch["host"].to_pylist(), batch[column].to_pylist(), strict=True
        )


def _merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers, votes = {}, Counter()
    for host, html in _iter_host_rows(batches, "html"):
        tree = parse(html)
        yield from _accumulate_wrapper(
            wrappers, host, build_page_wrapper(tree), is_last=False
        )
        votes.update(
            (host, *vote)
            for vote in get_block_votes(build_page_wrapper(tree, with_texts=True))
        )
        if len(votes) >= MAX_VOTES_IN_MEMORY:
            yield _votes_to_batch(votes)
            votes.clear()
    yield _wrappers_to_batch(wrappers, are_complete=False)
    yield _votes_to_batch(votes)


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge(batches, is_last=False)


def _finish_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge(batches, is_last=True)


def _merge(
    batches: Iterator[pa.RecordBatch], is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host. Yields one row per host if the input is sorted by host."""
    wrappers = {}
    for host, serialized in _iter_host_rows(batches, "wrapper"):
        yield from _accumulate_wrapper(wrappers, host, Slot.loads(serialized), is_last)
    yield _wrappers_to_batch(wrappers, is_last)


def _accumulate_wrapper(
    wrappers: dict[str, Slot], host: str, tree: Slot, is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Merge ``tree`` into ``wrappers``, flushing first if a new host would exceed the limit."""
    if host in wrappers:
        wrappers[host].absorb(tree)
        return
    if len(wrappers) == MAX_HOSTS_IN_MEMORY:
        yield _wrappers_to_batch(wrappers, is_last)
        wrappers.clear()
    wrappers[host] = tree


def _votes_to_batch(votes: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {"host": host, "count": count, "place": position, "block": block}
            for (host, position, block), count in votes.items()
        ],
        _PARTIAL_SCHEMA,
    )


def _wrappers_to_batch(wrappers: dict[str, Slot], are_complete: bool) -> pa.RecordBatch:
    if are_complete:
        for wrapper in wrappers.values():
            wrapper.prune()
    partition_id = TaskContext.get().partitionId()
    return pa.RecordBatch.from_pylist(
        [
            {
                "host": host,
                "task": partition_id,
                "count": wrapper.pages,
                "wrapper": wrapper.dumps(),
            }
            for host, wrapper in wrappers.items()
        ],
        _PARTIAL_SCHEMA,
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    host = None
    wrapper = None
    boilerplate_blocks = set()
    for batch in split_batches(batches, "html", BATCH_BYTES):
        texts = []
        for row in batch.drop_columns(["page_id", "url"]).to_pylist():
            if row["wrapper"] is not None:
                host = row["host"]
                wrapper = Slot.loads(row["wrapper"])
                boilerplate_blocks = set(row["notices"] or ())
            else:
                page = build_page_wrapper(parse(row["html"]), with_texts=True)
                wrapper_args = (
                    (wrapper, boilerplate_blocks) if row["host"] == host else (page,)
                )
                texts.append(main_text(page, *wrapper_args))
        pages = batch.select(["page_id", "url"]).filter(batch["wrapper"].is_null())
        yield pages.append_column("text", pa.array(texts, pa.string()))
