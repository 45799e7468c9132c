"""Exact equal-count tiles that match ``ntile``, without a full sort of each group.

One aggregation counts each group's rows per ordered bucket, which gives the rank range of that
*span* of rows. Most spans fall within one tile and need no sorting. Only the few boundary spans,
which cross a tile boundary, are shuffled and sorted. Large ones are split until they fit in a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import checkpoint, materialize
from liftgate.distributed.joins import null_safe_join, shuffle_partitions
from liftgate.distributed.ordering import MAX_SORT_ROWS, OrderedBuckets
from liftgate.functions.sql import with_columns, aggregate_by

# Skew threshold: a boundary span this many times the average bucket size is dominated by duplicates,
# which bucketing cannot split. They are pre-aggregated into one row with a count before the shuffle.
CROWDED = 8
COPIES_PER_CHUNK = 10_000


class _Spans(NamedTuple):
    """The bucketed rows and a summary table with one row per span."""

    buckets: OrderedBuckets
    rows: DataFrame
    table: DataFrame
    largest_cut: int

    @property
    def crowded(self) -> bool:
        return self.largest_cut > min(CROWDED * self.buckets.bucket_rows, MAX_SORT_ROWS)


def sum_by_tile(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tiles: int,
    measures: Mapping[str, str],
    row_count: int | None = None,
) -> DataFrame:
    """Sum ``measures`` per group and non-empty ``tile``.

    Args:
        rows: The rows to split into tiles.
        keys: The grouping columns.
        order: The columns to sort by, ascending with nulls last.
        tiles: The number of tiles. Their sizes differ by at most one, larger tiles first.
        measures: SQL expressions over the ``order`` columns, keyed by output column name.
        row_count: The number of rows or a bound on it, if that is cheaper than counting them.
    """
    spans = _find_spans(rows, keys, order, tiles, measures, row_count)
    interior_df = spans.table.filter("tile IS NOT NULL").select(
        *keys, "tile", *measures
    )
    boundary_df = _split_boundary_spans(spans, tiles).selectExpr(
        *keys,
        "tile",
        *(f"({sql}) * _copies AS {name}" for name, sql in measures.items()),
    )
    sum_exprs = {name: f"sum({name})" for name in measures}
    return aggregate_by(
        interior_df.unionByName(boundary_df), [*keys, "tile"], **sum_exprs
    )


def assign_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tiles: int,
    row_count: int | None = None,
) -> DataFrame:
    """Return each row's key and order columns with its ``tile``. See :func:`sum_by_tile`."""
    spans = _find_spans(rows, keys, order, tiles, {}, row_count)
    span_keys = spans.buckets.bucket_keys
    columns = [*keys, *order, "tile"]
    interior_spans = spans.table.filter("tile IS NOT NULL").select(*span_keys, "tile")
    interior_df = null_safe_join(spans.rows, interior_spans, span_keys, "inner")
    boundary_df = _split_boundary_spans(spans, tiles)
    if spans.crowded:
        boundary_df = _explode_copies(boundary_df, columns)
    return interior_df.select(*columns).union(boundary_df.select(*columns))


def _find_spans(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tiles: int,
    measures: Mapping[str, str],
    row_count: int | None,
) -> _Spans:
    """Compute each span's measure sums, rank offset and ``tile`` (null for boundary spans)."""
    if tiles < 1:
        raise ValueError(f"tiles must be at least 1, not {tiles}")
    row_count = rows.count() if row_count is None else row_count
    # More buckets mean fewer rows to sort but more setup cost; the square root balances the two.
    buckets = OrderedBuckets.of(rows, keys, order, row_count, wanted=8 * row_count**0.5)
    bucketed_df = buckets.assign(rows.select(*keys, *order))
    sum_exprs = {name: f"sum({sql})" for name, sql in measures.items()}
    sizes_df = aggregate_by(
        bucketed_df, ["_group", *buckets.bucket_keys], _size="count(*)", **sum_exprs
    )
    partition_clause = f"PARTITION BY {', '.join(['_group', *keys])}"
    offsets_df = with_columns(
        sizes_df,
        _before=f"sum(_size) OVER ({partition_clause} ORDER BY _bucket) - _size",
        _total=f"sum(_size) OVER ({partition_clause})",
    )
    spans_df = materialize(
        with_columns(
            _with_tile(offsets_df, tiles), _span="monotonically_increasing_id()"
        )
    )
    max_boundary_size = (
        spans_df.filter("tile IS NULL").selectExpr("max(_size)").first()[0]
    )
    return _Spans(buckets, bucketed_df, spans_df, max_boundary_size or 0)


def _with_tile(spans: DataFrame, tiles: int) -> DataFrame:
    first_tile = _tile_of("_before + 1", tiles)
    last_tile = _tile_of("_before + _size", tiles)
    return with_columns(
        spans, tile=f"IF({first_tile} = {last_tile}, {first_tile}, NULL)"
    )


def _split_boundary_spans(spans: _Spans, tiles: int) -> DataFrame:
    """Return the boundary spans' rows, each with a ``tile`` and its ``_copies`` in that tile."""
    buckets = spans.buckets
    span_columns = ["_span", "_before", "_total"]
    boundary_spans = spans.table.filter("tile IS NULL").select(
        *buckets.bucket_keys, *span_columns
    )
    boundary_df = null_safe_join(
        spans.rows, boundary_spans, buckets.bucket_keys, "inner"
    )
    running_window = buckets.up_to_row(["_span"])
    if not spans.crowded:
        ranked_df = with_columns(
            boundary_df, _last=f"_before + row_number() {running_window}"
        )
        return with_columns(ranked_df, tile=_tile_of("_last", tiles), _copies="1L")
    distinct = aggregate_by(
        boundary_df, [*span_columns, *buckets.keys, *buckets.order], _size="count(*)"
    )
    if spans.largest_cut <= MAX_SORT_ROWS:
        return _sort_spans(distinct, running_window, tiles)
    tiled_dfs = _refine_spans(distinct, buckets, tiles)
    return reduce(
        DataFrame.union,
        (df.select(*distinct.columns, "tile", "_copies") for df in tiled_dfs),
    )


def _refine_spans(
    distinct: DataFrame, buckets: OrderedBuckets, tiles: int
) -> Iterator[DataFrame]:
    """Yield tiled DataFrames, splitting spans above ``MAX_SORT_ROWS`` until no progress is made."""
    columns = distinct.columns
    previous_row_count = None
    while True:
        distinct = checkpoint(distinct)
        large_spans = materialize(
            distinct.groupBy("_span").count().filter(f"count > {MAX_SORT_ROWS}")
        )
        row_count = large_spans.selectExpr("sum(count)").first()[0]
        is_last_pass = row_count in (None, previous_row_count)
        sortable_df = (
            distinct
            if is_last_pass
            else null_safe_join(distinct, large_spans, ["_span"], "left_anti")
        )
        yield _sort_spans(sortable_df, buckets.up_to_row(["_span"]), tiles)
        if is_last_pass:
            return
        oversized_df = null_safe_join(distinct, large_spans, ["_span"], "left_semi")
        sub_buckets = OrderedBuckets.of(
            oversized_df, ["_span"], buckets.order, row_count
        )
        bucketed_df = sub_buckets.assign(oversized_df)
        sizes_df = aggregate_by(
            bucketed_df,
            [*sub_buckets.bucket_keys, "_before", "_total"],
            _size="sum(_size)",
        )
        offset_expr = (
            "_before + sum(_size) OVER (PARTITION BY _span ORDER BY _bucket) - _size"
        )
        sub_spans = _with_tile(
            with_columns(sizes_df, _before=offset_expr), tiles
        ).selectExpr(
            *sub_buckets.bucket_keys,
            "_before",
            "tile",
            "monotonically_increasing_id() AS _part",
        )
        lookup_df = materialize(sub_spans)
        joined_df = null_safe_join(
            bucketed_df.drop("_before"), lookup_df, sub_buckets.bucket_keys, "inner"
        )
        yield with_columns(joined_df.filter("tile IS NOT NULL"), _copies="_size")
        distinct = with_columns(joined_df.filter("tile IS NULL"), _span="_part").select(
            *columns
        )
        previous_row_count = row_count


def _sort_spans(distinct: DataFrame, up_to_row: str, tiles: int) -> DataFrame:
    """Rank rows that each represent ``_size`` duplicates, and split their counts across tiles."""
    ranked_df = with_columns(distinct, _last=f"_before + sum(_size) {up_to_row}")
    tile_range = (
        f"sequence({_tile_of('_last - _size + 1', tiles)}, {_tile_of('_last', tiles)})"
    )
    overlap_start = f"greatest(_last - _size, {_last_rank('tile - 1', tiles)})"
    return with_columns(
        ranked_df.selectExpr("*", f"explode({tile_range}) AS tile"),
        _copies=f"least(_last, {_last_rank('tile', tiles)}) - {overlap_start}",
    )


def _explode_copies(counted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replicate each row ``_copies`` times, in chunks to spread large counts across tasks."""
    chunk_offsets_expr = (
        f"explode(sequence(0L, _copies - 1, {COPIES_PER_CHUNK}L)) AS _done"
    )
    replicate_expr = (
        f"explode(sequence(1L, least(_copies - _done, {COPIES_PER_CHUNK})))"
    )
    # Set the partition count explicitly, or AQE would coalesce this small shuffle into one task.
    num_partitions = shuffle_partitions(counted.sparkSession)
    chunks_df = counted.selectExpr("*", chunk_offsets_expr).repartition(
        num_partitions, *columns, "_done"
    )
    return chunks_df.selectExpr("*", replicate_expr)


def _last_rank(tile: str, tiles: int) -> str:
    return f"(({tile}) * (_total DIV {tiles}) + least({tile}, _total % {tiles}))"


def _tile_of(rank: str, tiles: int) -> str:
    """Build the expression that maps a rank to its tile.

    One formula is exact for ranks in the larger tiles and the other for ranks in the smaller tiles.
    Each underestimates outside its own range, so their maximum is correct.
    """
    large_tile_index = f"({rank} - 1) DIV (_total DIV {tiles} + 1)"
    small_tile_index = (
        f"({rank} - 1 - _total % {tiles}) DIV greatest(_total DIV {tiles}, 1)"
    )
    return f"int(greatest({large_tile_index}, {small_tile_index}) + 1)"
