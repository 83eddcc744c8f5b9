"""Pseudonymization of personal data with surrogates that are consistent and unique corpus-wide."""

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mastermill.llm.entities import GIVEN_NAMES, Detector
from mastermill.llm.frames import (
    restore_passthrough_columns,
    checkpoint_table,
    nest_passthrough_columns,
    ensure_parallelism,
)
from mastermill.llm.surrogates import SurrogateGenerator, match_formatting
from mastermill.operators.salting import join_salted
from mastermill.sources.scratch import temporary_folder

_SPAN = {"start": pa.int32(), "stop": pa.int32(), "kind": pa.string()}
_MENTIONS = pa.list_(pa.struct({**_SPAN, "value": pa.string()}))
_REWRITTEN = pa.struct({"text": pa.string(), "replaced": pa.list_(pa.struct(_SPAN))})


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: Mapping[str, list[str]] = GIVEN_NAMES
) -> DataFrame:
    """Replace each entity ``Detector`` finds in ``text`` with a surrogate derived from ``key``.

    An entity maps to the same surrogate in all documents, formatted to match each mention. Distinct
    entities get distinct surrogates, and no surrogate is a real value from the corpus, except that
    names in ``given_names`` may replace one another. Only documents with a mention are checkpointed
    and shuffled; the rest pass through directly from the scan.

    Returns ``docs`` with the rewritten ``text`` and a ``replaced`` column holding the ``start``,
    ``stop`` and ``kind`` of each surrogate in the new text. An existing ``replaced`` column is
    overwritten and all other columns are preserved. Null and empty texts are unchanged, and long
    texts are never truncated. Duplicate rows and null ids are preserved, and empty input produces
    empty output.
    """
    detector = Detector(given_names)
    nested_docs = nest_passthrough_columns(ensure_parallelism(docs))

    def detect_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if mentions_by_row := detector.find_all(batch["text"]):
                yield batch.take(list(mentions_by_row)).append_column(
                    "mentions", pa.array(mentions_by_row.values(), _MENTIONS)
                )

    @F.arrow_udf("boolean")
    def has_no_mentions(texts: pa.Array) -> pa.Array:
        mentions_by_row = detector.find_all(texts)
        return pa.array(
            [i not in mentions_by_row for i in range(len(texts))], pa.bool_()
        )

    @F.arrow_udf(from_arrow_type(_REWRITTEN))
    def rewrite(texts: pa.Array, edits: pa.Array) -> pa.Array:
        return pa.array(
            [_rewrite(t.as_py(), e.as_py()) for t, e in zip(texts, edits, strict=True)],
            _REWRITTEN,
        )

    with temporary_folder(docs.sparkSession) as scratch_dir:
        schema = nested_docs.withColumn(
            "mentions", F.lit(None).cast(from_arrow_type(_MENTIONS))
        ).schema
        flagged_docs = nested_docs.mapInArrow(detect_mentions, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
        flagged_docs = checkpoint_table(flagged_docs, scratch_dir)
        mentions = flagged_docs.selectExpr("row", "inline(mentions)").selectExpr(
            "row", "start", "stop", "struct(kind, value) AS entity"
        )
        assignments = assign_surrogates(
            mentions.select("entity"), SurrogateGenerator(key, given_names), scratch_dir
        )
        edits = (
            join_salted(mentions, assignments, "entity", "row")
            .groupBy("row")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(start, stop, surrogate.*))) AS edits"
                )
            )
        )
        rewritten_docs = flagged_docs.join(edits, "row").select(
            "rest", rewrite("text", "edits").alias("new")
        )
        rewritten_docs = checkpoint_table(rewritten_docs.select("new.*", "rest"))

    unchanged_docs = nested_docs.where(has_no_mentions("text")).withColumn(
        "replaced", F.array()
    )
    return restore_passthrough_columns(
        rewritten_docs.unionByName(unchanged_docs),
        text=F.col("text"),
        replaced=F.col("replaced"),
    )


def assign_surrogates(
    entities: DataFrame, generator: SurrogateGenerator, scratch_dir: str
) -> DataFrame:
    """Assign each ``entity`` a unique ``surrogate``; both are structs of ``kind`` and ``value``.

    A candidate is rejected if it collides with a real value, is already assigned, or is also
    proposed for an entity that sorts earlier. Those entities are retried with new candidates.
    Intermediate tables containing real values are written under ``scratch_dir``.
    """
    given_names = [name for names in generator.given_names.values() for name in names]

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (kinds, values, attempts))
        return pa.array(list(map(generator.propose, *columns)), pa.string())

    pending, assignments = entities.distinct(), []
    reserved = pending.where(~F.col("entity.value").isin(given_names)).selectExpr(
        "entity AS surrogate"
    )
    for attempt in count():
        value = generate_candidates(
            "entity.kind", "entity.value", F.lit(attempt)
        ).alias("value")
        candidates = checkpoint_table(
            pending.withColumn("surrogate", F.struct("entity.kind", value)), scratch_dir
        )
        unique_candidates = (
            candidates.where("surrogate != entity")
            .groupBy("surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assignments.append(
            checkpoint_table(
                unique_candidates.join(reserved, "surrogate", "left_anti"), scratch_dir
            )
        )
        pending = candidates.join(assignments[-1], "entity", "left_anti").select(
            "entity"
        )
        reserved = reserved.union(assignments[-1].select("surrogate"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def _rewrite(text: str, edits: list[dict]) -> dict:
    parts, spans, cursor, shift = [], [], 0, 0
    for edit in edits:
        start = edit["start"]
        stop = edit["stop"]
        kind = edit["kind"]
        replacement = match_formatting(kind, edit["value"], text[start:stop])
        parts += [text[cursor:start], replacement]
        spans.append(
            {
                "start": start + shift,
                "stop": start + shift + len(replacement),
                "kind": kind,
            }
        )
        cursor = stop
        shift = shift + len(replacement) - (stop - start)
    return {"text": "".join(parts) + text[cursor:], "replaced": spans}
