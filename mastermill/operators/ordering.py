"""Window computations over groups that are too large for one task.

A regular window sorts each group in a single task. This module splits the sort order into range
partitions of similar size, using sampled rows as boundaries. Windows run within each partition,
and the small amount of state that crosses a boundary is propagated separately. The boundaries are
literals in the query plan, so they stay consistent across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastermill.functions.predicates import all_of
from mastermill.functions.sql import columns, compute_once, literal, struct_of
from mastermill.functions.values import hash_to_unit_interval
from mastermill.session import get_shuffle_partitions

SLICES_PER_TASK = 8
MAX_BOUNDARIES = 8_000

_RUNNING_WINDOW_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_MICROSECOND_TIMESTAMP_OPTIONS = (
    "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', "
    "'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"
)


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Rows grouped by ``key`` and range-partitioned at the boundaries in ``cuts``.

    Boundary ``n`` is the exclusive upper bound of partition ``n``.
    """

    sliced: DataFrame
    key: tuple[str, ...]
    cuts: str

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> Self:
        """Range-partition ``df``. ``order_by`` is ascending and must be unique within each key.

        Key columns must not be null. With an empty ``key`` the whole table is one group. The key
        and ordering columns are scanned eagerly to sample the boundaries.
        """
        sort_fields = {
            **{c: c for c in key},
            **{f"_by{i}": expr for i, expr in enumerate(order_by)},
        }
        keyed_df = df.selectExpr("*", f"{struct_of(sort_fields)} AS _place")
        limit = min(
            SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BOUNDARIES
        )
        boundaries = _sample_boundaries(keyed_df, limit)
        steps = ", ".join(str(1 << bit) for bit in reversed(range(limit.bit_length())))
        binary_search = (
            f"aggregate(array({steps}), 0, "
            f"(n, step) -> IF(get({boundaries}, n + step - 1) <= _place, n + step, n))"
        )
        partitioned_df = keyed_df.selectExpr(
            "*", compute_once({"_slice": f"coalesce({binary_search}, 0)"})
        )
        return cls(partitioned_df, tuple(key), boundaries)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal partitioning columns."""
        return self.sliced.drop("_place", "_slice")

    def with_next(self, name: str, expr: str) -> Self:
        """Add a column with ``expr`` from the group's next row, or null for its last row."""
        # Copy each boundary row into the previous partition so lead() can read it from there.
        offsets = f"IF(get({self.cuts}, _slice - 1) <=> _place, array(1, 0), array(0))"
        lead_df = (
            self.sliced.selectExpr("*", f"explode({offsets}) AS _back")
            .selectExpr("* EXCEPT (_slice)", "_slice - _back AS _slice")
            .selectExpr("*", f"lead({expr}) OVER ({self._window}) AS {name}")
        )
        return replace(self, sliced=lead_df.filter("_back = 0").drop("_back"))

    def with_running(
        self, name: str, agg_func: Literal["sum", "min"], expr: str
    ) -> Self:
        """Add a running aggregate of ``expr`` per group, up to and including the current row."""
        local_agg = f"{agg_func}({expr}) OVER ({self._window} {_RUNNING_WINDOW_FRAME})"
        combined_agg = {
            "sum": "coalesce(_local + _carried, _local, _carried)",
            "min": "least(_local, _carried)",
        }[agg_func]
        running_df = (
            self.sliced.selectExpr("*", f"{local_agg} AS _local")
            .join(
                F.broadcast(self._carried(agg_func, expr)),
                [*self.key, "_slice"],
                "left",
            )
            .selectExpr("* EXCEPT (_local, _carried)", f"{combined_agg} AS {name}")
        )
        return replace(self, sliced=running_df)

    def with_position(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.with_running(name, "sum", "1L")

    @property
    def _window(self) -> str:
        return f"PARTITION BY {', '.join((*self.key, '_slice'))} ORDER BY _place"

    def _carried(self, agg_func: str, expr: str) -> DataFrame:
        """For each partition's first key, aggregate ``expr`` over the preceding partitions.

        Only one key can span a boundary, so the result has at most about ``MAX_BOUNDARIES`` rows.
        """
        spans_boundary = all_of(
            f"get({self.cuts}, _slice).{c} <=> {c}" for c in self.key
        )
        partition_by = f"PARTITION BY {', '.join(self.key)}" if self.key else ""
        return (
            self.sliced.groupBy(*self.key, "_slice")
            .agg(
                *columns(
                    _part=f"{agg_func}({expr})", _goes_on=f"bool_or({spans_boundary})"
                )
            )
            .filter("_goes_on")
            .selectExpr(
                *self.key,
                "_slice + 1 AS _following",
                f"{agg_func}(_part) OVER ({partition_by} ORDER BY _slice {_RUNNING_WINDOW_FRAME}) AS _carried",
            )
            .withColumnRenamed("_following", "_slice")
        )


def _sample_boundaries(df: DataFrame, limit: int) -> str:
    """Sample up to ``limit`` sort keys uniformly by hash, as a constant, sorted SQL array."""
    (boundaries_json,) = (
        df.selectExpr("_place", f"{hash_to_unit_interval('_place')} AS _draw")
        .filter(f"_draw * {df.count()} < {limit}")
        .orderBy("_draw", "_place")
        .limit(limit)
        .selectExpr(
            f"to_json(sort_array(collect_list(_place)), {_MICROSECOND_TIMESTAMP_OPTIONS})"
        )
        .first()
    )
    schema = literal(f"ARRAY<{df.schema['_place'].dataType.simpleString()}>")
    return f"from_json({literal(boundaries_json)}, {schema}, {_MICROSECOND_TIMESTAMP_OPTIONS})"
