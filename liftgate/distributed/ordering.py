"""Running aggregates over ordered groups that are too large for one task.

A window partitioned by experiment sorts each experiment in a single task. This module first splits
each large group into range buckets of similar size. A window then only has to cover one bucket, and
the aggregates of the group's preceding buckets are joined in from a small broadcast table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.distributed.checkpoints import checkpoint
from liftgate.distributed.joins import null_safe_join
from liftgate.functions.sql import (
    alias_expressions,
    pushdown_barrier,
    with_columns,
    double,
    identifier,
    aggregate_by,
)

# The limits apply to the total bucket count across all groups. They bound both broadcast tables,
# at one boundary and two carry-over rows per bucket, regardless of the input size.
MIN_BUCKETS = 64
MAX_BUCKETS = 65_536
ROWS_PER_BUCKET = 20_000
SAMPLES_PER_BUCKET = 4

# Target maximum number of rows sorted by a single task.
MAX_SORT_ROWS = 5_000_000

# A group's boundaries form a search tree of up to two levels, with 2^7 children per node.
NODE_BITS = 7

# SQL templates that merge the aggregate of a group's preceding buckets with the bucket-local one.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + {}",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


@dataclass(frozen=True)
class OrderedBuckets:
    """Fixed boundaries that split groups of rows into range buckets.

    Rows are grouped by ``keys`` and sorted by the ``order`` columns, ascending with nulls last.
    Only the first two sort columns determine the bucket, so together they should be nearly unique,
    such as a value and an id. Rows whose first sort column is null go to their group's last bucket.

    The boundaries come from a random sample. They only affect which task processes a row, not the
    results. They are checkpointed, so bucket assignment is deterministic across passes over the
    data and task retries.

    Attributes:
        nodes: The search trees of all groups, one row per node.
        depth: The number of comparisons needed to search the largest tree.
        bucket_rows: The average number of rows per bucket.
    """

    keys: Sequence[str]
    order: Sequence[str]
    nodes: DataFrame
    depth: int
    bucket_rows: float

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        wanted: float | None = None,
    ) -> OrderedBuckets:
        """Sample boundaries for about ``wanted`` buckets, derived from the row count by default.

        Pass ``row_count``, or an upper bound on it, if it is known.
        """
        row_count = max(rows.count() if row_count is None else row_count, 1)
        wanted = row_count / ROWS_PER_BUCKET if wanted is None else wanted
        num_buckets = min(max(wanted, MIN_BUCKETS), MAX_BUCKETS)
        sample_fraction = min(num_buckets * SAMPLES_PER_BUCKET / row_count, 1.0)
        sample_df = _with_group_hash(
            rows.filter(f"rand(0) < {double(sample_fraction)}"), keys
        )
        nodes_df = checkpoint(_build_search_nodes(sample_df, order[0], order[:2][-1]))
        max_boundaries, total_boundaries = nodes_df.selectExpr(
            "max(_boundaries)", "sum(size(_values))"
        ).first()
        if (total_boundaries or 0) > 2 * max(MAX_BUCKETS, MIN_BUCKETS):
            raise ValueError(
                f"{total_boundaries} boundaries are too many: there are over {row_count} rows"
            )
        return cls(
            keys,
            order,
            nodes_df,
            (max_boundaries or 1).bit_length(),
            SAMPLES_PER_BUCKET / sample_fraction,
        )

    @property
    def bucket_keys(self) -> list[str]:
        """The columns that identify a bucket."""
        return [*self.keys, "_bucket"]

    def up_to_row(self, partition_cols: Sequence[str]) -> str:
        """Return an OVER clause for the sorted rows from the partition start to the current row."""
        order_by = ", ".join(f"{column} NULLS LAST" for column in self.order)
        partition_clause = f"PARTITION BY {', '.join(partition_cols)}"
        return f"OVER ({partition_clause} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``_bucket``, which increases in sort order and is -1 in groups without boundaries."""
        value_col = self.order[0]
        search_df = with_columns(_with_group_hash(rows, self.keys), _node="0")
        bits_by_level = {
            "_is_root": self.depth - NODE_BITS,
            "NOT _is_root": min(self.depth, NODE_BITS),
        }
        has_boundaries = "false"
        for level_filter, bits in bits_by_level.items():
            if bits > 0:
                nodes_df = self.nodes.filter(level_filter).select(
                    "_group", "_node", "_values", "_ties"
                )
                joined_df = search_df.join(
                    F.broadcast(nodes_df), ["_group", "_node"], "left"
                )
                search_df = joined_df.selectExpr(
                    "*", *alias_expressions(self._search_steps(bits))
                ).selectExpr(
                    *map(identifier, rows.columns),
                    "_group",
                    f"shiftleft(_node, {NODE_BITS}) | _passed_0 AS _node",
                    f"{has_boundaries} OR _values IS NOT NULL AS _is_cut",
                )
                has_boundaries = "_is_cut"
        bucket_expr = (
            f"IF(_is_cut, IF({value_col} IS NULL, {1 << self.depth}, _node), -1)"
        )
        return search_df.selectExpr("*", pushdown_barrier(_bucket=bucket_expr)).drop(
            "_node", "_is_cut"
        )

    def _search_steps(self, bits: int) -> dict[str, str]:
        """Build the SQL expressions for a binary search, unrolled to allow code generation.

        ``_passed_0`` is the number of the node's boundaries that sort at or before the row.
        """
        value_col = self.order[0]
        tiebreaker_col = self.order[:2][-1]
        steps, lower_bound = {}, "0"
        for bit in reversed(range(bits)):
            pivot_index = f"{lower_bound} | {(1 << bit) - 1}"
            pivot = f"_pivot_{bit}"
            tiebreak_condition = f"{tiebreaker_col} IS NULL OR {tiebreaker_col} >= get(_ties, {pivot_index})"
            at_or_after_pivot = f"IF({value_col} = {pivot}, {tiebreak_condition}, {value_col} > {pivot})"
            steps[pivot] = f"get(_values, {pivot_index})"
            steps[f"_passed_{bit}"] = (
                f"{lower_bound} | IF({at_or_after_pivot}, {1 << bit}, 0)"
            )
            lower_bound = f"_passed_{bit}"
        return steps

    def running(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, tuple[str, str]],
        totals: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running aggregates over each row and all preceding rows in its group.

        Args:
            rows: The input DataFrame. Rows with equal keys and sort values go to the same task in
                an undefined order, so pre-aggregate them if there can be many.
            aggregates: Maps each output column to a function (``sum``, ``min`` or ``max``) and the
                expression to aggregate. Summed expressions must not be null.
            totals: Maps each output column to an expression to sum over the whole group.
        """
        totals = totals or {}
        bucketed_df = self.assign(rows)
        running_window = self.up_to_row(self.bucket_keys)
        bucket_window = f"OVER (PARTITION BY {', '.join(self.bucket_keys)})"
        local_agg_df = with_columns(
            bucketed_df,
            **{
                name: f"{agg_func}({expr}) {running_window}"
                for name, (agg_func, expr) in aggregates.items()
            },
            **{name: f"sum({expr}) {bucket_window}" for name, expr in totals.items()},
        )
        carryover_df = F.broadcast(self._carried(bucketed_df, aggregates, totals))
        combined_df = with_columns(
            null_safe_join(local_agg_df, carryover_df, self.bucket_keys, "left"),
            **{
                name: _COMBINE_TEMPLATES[agg_func].format(f"_carried_{name}", name)
                for name, (agg_func, _) in aggregates.items()
            },
            **{name: f"coalesce(_carried_{name}, {name})" for name in totals},
        )
        return combined_df.selectExpr(
            *map(identifier, [*rows.columns, *aggregates, *totals])
        )

    def _carried(
        self,
        bucketed_df: DataFrame,
        aggregates: Mapping[str, tuple[str, str]],
        totals: Mapping[str, str],
    ) -> DataFrame:
        bucket_agg_df = aggregate_by(
            bucketed_df.filter("_bucket >= 0"),
            ["_group", *self.bucket_keys],
            **{
                name: f"{agg_func}({expr})"
                for name, (agg_func, expr) in aggregates.items()
            },
            **{name: f"sum({expr})" for name, expr in totals.items()},
        )
        group_window = f"PARTITION BY {', '.join(['_group', *self.keys])}"
        preceding_window = f"{group_window} ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        carryover_exprs = {
            name: f"{agg_func}({name}) OVER ({preceding_window})"
            for name, (agg_func, _) in aggregates.items()
        }
        carryover_exprs |= {
            name: f"sum({name}) OVER ({group_window})" for name in totals
        }
        return bucket_agg_df.selectExpr(
            *self.bucket_keys,
            *alias_expressions(
                {f"_carried_{name}": expr for name, expr in carryover_exprs.items()}
            ),
        )


def sorted_spans(rows: DataFrame, order: Sequence[str], row_count: int) -> DataFrame:
    """Sort distinct rows and label short runs with a ``_span`` id that increases in sort order.

    Nothing is broadcast, so the partition count can scale as ``MAX_SORT_ROWS`` requires.
    ``row_count`` may be an upper bound. Span length and span count both grow with its square root.
    """
    num_partitions = max(
        row_count // MAX_SORT_ROWS + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    span_length = min(max(int(row_count**0.5) // 50, 64), MAX_SORT_ROWS)
    sorted_df = rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    return checkpoint(
        with_columns(
            sorted_df, _span=f"monotonically_increasing_id() DIV {span_length}"
        )
    )


def _with_group_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_group``, a hash of the keys. A hash collision only makes groups share boundaries.

    It must stay a column even for a single group: a constant join key would cause a nested loop join.
    """
    return rows.selectExpr(
        "*", pushdown_barrier(_group=f"xxhash64({', '.join(keys) or '0'})")
    )


def _build_search_nodes(
    sample_df: DataFrame, value: str, tiebreaker_col: str
) -> DataFrame:
    """Select evenly spaced rows of each group's sample as boundaries and pack them into tree nodes.

    Every 128th boundary goes to the group's root node, and the runs in between form its leaves.
    """
    fanout = 1 << NODE_BITS
    order_by = f"{value} NULLS LAST, {tiebreaker_col} NULLS LAST"
    ranked_df = sample_df.selectExpr(
        "_group",
        f"{value} AS _value",
        f"{tiebreaker_col} AS _tie",
        f"row_number() OVER (PARTITION BY _group ORDER BY {order_by}) AS _rank",
        "count(*) OVER (PARTITION BY _group) AS _probed",
    )
    stride = f"greatest({SAMPLES_PER_BUCKET}, _probed DIV {fanout**2} + 1)"
    boundaries_df = ranked_df.filter(
        f"_rank % {stride} = 0 AND _value IS NOT NULL"
    ).selectExpr(
        "*",
        f"int(_rank DIV {stride}) AS _number",
        f"_number % {fanout} = 0 AS _is_root",
        f"IF(_is_root, 0, shiftright(_number, {NODE_BITS})) AS _node",
    )
    sorted_boundaries = "sort_array(collect_list(struct(_number, _value, _tie)))"
    return aggregate_by(
        boundaries_df,
        ["_group", "_is_root", "_node"],
        _values=f"{sorted_boundaries}._value",
        _ties=f"{sorted_boundaries}._tie",
        _boundaries="max(_number)",
    )
