"""Repair conversation structure so that user and assistant turns alternate.

Rows in a conversation are ordered by ``turn`` (nulls first), then by role and text. Each row is
flagged with the first fault that applies: *blank* if its text is only ASCII whitespace, *duplicate*
if an earlier row has the same role and text, or *truncated* if it does not end in ``.``, ``!`` or
``?``. The repair is the minimum-cost edit sequence that makes the role initials match
``(s?(ua)+)?``:

- Keep a row (0), or Rerole it to user or assistant (1); a truncated row costs 5 more either way.
- Delete a row (2). Blank and duplicate rows are always deleted.
- Insert an empty user or assistant turn (5).

The *audit* string consists of the edits' initials, and cost ties are broken by the smallest audit.
Repairs keep the texts in the JVM: Python receives one symbol per row and computes the edits with
:mod:`liftgate.llm.turn_edits`.

The unit of work is a size-bounded *segment*, almost always an entire conversation. Longer
conversations are sorted across tasks, and a tree reduction over transition matrices finds the
states at their segment boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from liftgate.distributed.checkpoints import checkpoint
from liftgate.distributed.joins import null_safe_join
from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.llm import turn_edits
from liftgate.llm.turn_edits import DONE, END, OTHER_ROLE, START, UNUSABLE, Path

# Maximum rows and text bytes per segment. The last text may exceed the byte limit.
SEGMENT_ROWS = 4096
SEGMENT_BYTES = 4 * 1024**2

# Each node in a long conversation's reduction tree has at most 2 ** TREE_BITS children.
TREE_BITS = 14

FAULTS = ("blank", "duplicate", "truncated")

_FAULT_SQL = """CASE
    WHEN last = '' THEN 'blank'
    WHEN seen THEN 'duplicate'
    WHEN last NOT IN ('.', '!', '?') THEN 'truncated'
END"""
_SYMBOL_SQL = (
    f"IF(fault IS NULL, initial, IF(fault = 'truncated', upper(initial), '{UNUSABLE}'))"
)
_VALID_TRANSITION_PATTERN = "'s(?=u)|u(?=a)|a(?=u)'"
_MATRIX_TYPE = "array<array<struct<state: int, cost: long>>>"
_STATES_TYPE = "array<struct<segment: long, entry: int, exit: int>>"
_REPAIR_TYPE = (
    "struct<cost: long, audit: string, steps: array<struct<place: int, role: string>>>"
)
_REPAIRED_TURNS_SQL = """transform(repair.steps, step -> named_struct(
    'turn', get(turns, step.place).turn,
    'role', coalesce(step.role, get(turns, step.place).role),
    'text', coalesce(get(turns, step.place).text, '')))"""


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Return the repaired turns of each conversation.

    Returns ``conv_id``, a consecutively renumbered ``turn``, ``role``, ``text`` and
    ``source_turn``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form a single
    conversation. Repeated rows count as duplicates, and texts are never truncated. Empty input
    and conversations whose turns are all deleted produce no rows.
    """
    short_convs, long_segments = _segment_and_repair(turns)
    segments = with_columns(short_convs, before="0L")
    if long_segments is not None:
        offset_expr = "sum(size) OVER (PARTITION BY conv_id ORDER BY segment) - size"
        sizes = long_segments.selectExpr("conv_id", "segment", "size(repaired) AS size")
        offsets = with_columns(sizes, before=offset_expr).drop("size")
        with_offsets = null_safe_join(
            long_segments, offsets, ["conv_id", "segment"], "inner"
        )
        segments = segments.unionByName(with_offsets)
    exploded = segments.selectExpr(
        "conv_id", "before", "posexplode(repaired) AS (place, new)"
    )
    return exploded.selectExpr(
        "conv_id",
        "before + place AS turn",
        "new.role",
        "new.text",
        "new.turn AS source_turn",
    )


def repair_report(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Report each conversation's faults and the edits that :func:`repair_conversations` applies.

    Returns ``conv_id``; ``gaps``, the count of missing turn numbers between the minimum and
    maximum; the ``blank``, ``duplicate`` and ``truncated`` row counts; ``illegal``, the count of
    invalid role transitions; the repair's ``cost`` and ``audit``; and ``repaired_sha256``, a hash
    of the repaired ``role:text`` lines. Any ``conv_id`` in ``expected`` that has no turns is
    reported as an empty conversation.

    Hashing is sequential, so the repaired segments of a long conversation are streamed through a
    single task, one at a time.
    """
    short_convs, long_segments = _segment_and_repair(turns)
    lines_expr = r"array_join(transform(repaired, turn -> concat(turn.role, ':', turn.text)), '\n')"
    metric_cols = ["gaps", *FAULTS, "illegal", "cost"]
    reports = [with_columns(short_convs, repaired_sha256=f"sha2({lines_expr}, 256)")]
    if long_segments is not None:
        reports.append(
            _merge_segment_reports(with_columns(long_segments, lines=lines_expr))
        )
    reports = [
        with_columns(r, gaps="coalesce(last_turn - first_turn + 1 - n_turns, 0)")
        for r in reports
    ]
    if expected is not None:
        expected_ids, actual_ids = (
            df.select("conv_id").distinct() for df in (expected, turns)
        )
        missing_ids = null_safe_join(expected_ids, actual_ids, ["conv_id"], "left_anti")
        zeros = dict.fromkeys(metric_cols, "0L")
        reports.append(
            with_columns(
                missing_ids, **zeros, audit="''", repaired_sha256="sha2('', 256)"
            )
        )
    output_cols = ["conv_id", *metric_cols, "audit", "repaired_sha256"]
    return reduce(DataFrame.union, (report.select(output_cols) for report in reports))


def _segment_and_repair(turns: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return repaired short conversations and repaired segments of long ones (None if absent)."""
    df = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    sizes = aggregate_by(
        df, ["conv_id"], rows="count(*)", bytes="sum(octet_length(text))"
    )
    oversized = sizes.where(f"rows > {SEGMENT_ROWS} OR bytes > {SEGMENT_BYTES}").select(
        "conv_id"
    )
    long_ids = checkpoint(oversized)
    long_segments = None
    if long_ids.count() > 0:
        long_segments = _repair_long_conversations(
            null_safe_join(df, long_ids, ["conv_id"], "left_semi")
        )
        df = null_safe_join(df, long_ids, ["conv_id"], "left_anti")
    is_duplicate = (
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1"
    )
    short_convs = _build_segments(
        with_columns(df.repartition("conv_id"), seen=is_duplicate, place="0L"),
        ["conv_id"],
    )
    terminated = with_columns(
        short_convs, symbols=f"symbols || '{END}'", entry=str(START), exit=str(DONE)
    )
    return _repair_segments(terminated), long_segments


def _build_segments(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group turns into segments and count their faults. Requires the ``seen`` duplicate flag."""
    classified = df.selectExpr(
        "*",
        r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1) AS last",
        f"IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE}') AS initial",
        f"{_FAULT_SQL} AS fault",
        f"{_SYMBOL_SQL} AS symbol",
    )
    segments = aggregate_by(
        classified,
        keys,
        segment="min(place)",
        turns="sort_array(collect_list(struct(turn, role, text, seen, initial, symbol)))",
        first_turn="min(turn)",
        last_turn="max(turn)",
        **{fault: f"count_if(fault = '{fault}')" for fault in FAULTS},
    )
    return segments.drop(*keys[1:]).selectExpr(
        "*",
        "size(array_distinct(array_compact(turns.turn))) AS n_turns",
        "array_join(turns.symbol, '') AS symbols",
        "array_join(turns.initial, '') AS initials",
        f"length(initials) - 1L - regexp_count(initials, {_VALID_TRANSITION_PATTERN}) AS illegal",
    )


def _repair_segments(segments: DataFrame) -> DataFrame:
    """Apply the minimum-cost edits that take each segment from its ``entry`` to ``exit`` state."""
    arrow_type = to_arrow_type(DataType.fromDDL(_REPAIR_TYPE))

    def compute_repairs(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        unique_cases, repairs = {}, []
        cases = zip(
            symbols.to_pylist(), entry_states.to_pylist(), exit_states.to_pylist()
        )
        case_indices = [
            unique_cases.setdefault(case, len(unique_cases)) for case in cases
        ]
        rows = turn_edits.transition_rows([case[:2] for case in unique_cases])
        for (sequence, entry_state, exit_state), row in zip(unique_cases, rows):
            cost, audit = turn_edits.path_to(exit_state, row)
            repairs.append(
                (cost, audit, turn_edits.apply_turn_edits(sequence, audit, entry_state))
            )
        return pa.array(repairs, arrow_type).take(pa.array(case_indices, pa.int64()))

    with_repairs = segments.withColumn(
        "repair", F.arrow_udf(compute_repairs, _REPAIR_TYPE)("symbols", "entry", "exit")
    )
    repaired = with_columns(
        with_repairs,
        cost="repair.cost",
        audit="repair.audit",
        repaired=_REPAIRED_TURNS_SQL,
    )
    return repaired.drop("turns", "symbols", "entry", "exit", "repair")


def _repair_long_conversations(df: DataFrame) -> DataFrame:
    """Segment and repair conversations of any length, salting to spread equal rows across tasks."""
    salted = with_columns(checkpoint(df), salt="spark_partition_id()")
    ordered = salted.orderBy("conv_id", "turn", "role", "text", "salt").drop("salt")
    message_hash = "unhex(sha2(concat(sha2(role, 256), text), 256))"
    indexed = checkpoint(
        with_columns(
            ordered, place="monotonically_increasing_id()", message=message_hash
        )
    )
    first_occurrences = checkpoint(
        aggregate_by(indexed, ["conv_id", "message"], first="min(place)")
    )
    cumulative_bytes = (
        "sum(octet_length(text)) OVER (PARTITION BY conv_id, run ORDER BY place)"
    )
    joined = null_safe_join(indexed, first_occurrences, ["conv_id", "message"], "inner")
    row_chunks = with_columns(
        joined, seen="place > first", run=f"place DIV {SEGMENT_ROWS}"
    )
    byte_chunks = with_columns(
        row_chunks,
        part=f"({cumulative_bytes} - octet_length(text)) DIV {SEGMENT_BYTES}",
    )
    segments = checkpoint(_build_segments(byte_chunks, ["conv_id", "run", "part"]))

    last_segments = checkpoint(aggregate_by(segments, ["conv_id"], last="max(segment)"))
    terminated = null_safe_join(
        segments, last_segments, ["conv_id"], "inner"
    ).selectExpr(
        "conv_id",
        "segment",
        f"IF(segment = last, symbols || '{END}', symbols) AS symbols",
    )
    leaves = checkpoint(terminated.withColumn("matrix", _transition_matrix("symbols")))
    max_segment_id = last_segments.selectExpr("max(last)").first()[0]
    states = _with_boundary_states(leaves, max_segment_id.bit_length()).drop("matrix")
    with_states = null_safe_join(
        segments.drop("symbols"), states, ["conv_id", "segment"], "inner"
    )
    return checkpoint(_repair_segments(with_states))


def _transition_matrix(symbols_col: str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_MATRIX_TYPE))

    def compute_matrices(symbols: pa.Array) -> pa.Array:
        cases = [
            (sequence, state)
            for sequence in symbols.to_pylist()
            for state in range(DONE)
        ]
        rows = [[path[:2] for path in row] for row in turn_edits.transition_rows(cases)]
        return pa.array(
            [rows[start : start + DONE] for start in range(0, len(rows), DONE)],
            arrow_type,
        )

    return F.arrow_udf(compute_matrices, _MATRIX_TYPE)(symbols_col)


def _with_boundary_states(nodes: DataFrame, id_bits: int) -> DataFrame:
    """Add the optimal repair's ``entry`` and ``exit`` states to nodes with ``id_bits``-bit IDs.

    Transition matrices are multiplied bottom-up through the tree, then states are propagated
    top-down to the children.
    """
    if id_bits <= 0:
        return with_columns(nodes, entry=str(START), exit=str(DONE))
    grouped = aggregate_by(
        with_columns(
            nodes,
            child="struct(segment, matrix)",
            segment=f"shiftright(segment, {TREE_BITS})",
        ),
        ["conv_id", "segment"],
        children="array_sort(collect_list(child), (a, b) -> int(sign(a.segment - b.segment)))",
    )
    product = F.udf(_multiply_matrices, _MATRIX_TYPE, useArrow=False)(
        F.col("children.matrix")
    )
    parents = _with_boundary_states(
        checkpoint(grouped.withColumn("matrix", product)), id_bits - TREE_BITS
    )
    child_states_udf = F.udf(_trace_child_states, _STATES_TYPE, useArrow=False)
    states = parents.select(
        "conv_id", F.inline(child_states_udf("children", "entry", "exit"))
    )
    return null_safe_join(nodes, states, ["conv_id", "segment"], "inner")


def _to_traceback_matrix(matrix: list) -> turn_edits.Matrix:
    """Convert a stored matrix to paths that record their exit states for traceback."""
    return [[Path(state, cost, str(state)) for state, cost in row] for row in matrix]


def _multiply_matrices(matrices: list) -> list:
    product = reduce(turn_edits.multiply, map(_to_traceback_matrix, matrices))
    return [[path[:2] for path in row] for row in product]


def _trace_child_states(
    children: list, entry: int, state: int
) -> list[tuple[int, int, int]]:
    row = turn_edits.compose_transitions(
        entry, (_to_traceback_matrix(child.matrix) for child in children)
    )
    states = [entry, *map(int, turn_edits.path_to(state, row)[1])]
    return [(child.segment, *pair) for child, pair in zip(children, pairwise(states))]


def _merge_segment_reports(segments: DataFrame) -> DataFrame:
    """Aggregate segment-level reports into one report per long conversation."""
    over_clause = "OVER (PARTITION BY conv_id ORDER BY segment)"
    with_boundaries = with_columns(
        segments.drop("repaired", "lines", "audit"),
        border=f"lag(right(initials, 1)) {over_clause} || left(initials, 1)",
        continues=f"first_turn = lag(last_turn) {over_clause}",
    )
    totals = aggregate_by(
        with_boundaries,
        ["conv_id"],
        first_turn="min(first_turn)",
        last_turn="max(last_turn)",
        n_turns="sum(n_turns) - count_if(continues)",
        illegal=f"sum(illegal) + count_if(regexp_count(border, {_VALID_TRANSITION_PATTERN}) = 0)",
        **{name: f"sum({name})" for name in (*FAULTS, "cost")},
    )
    schema = segments.selectExpr(
        "conv_id", "audit", "lines AS repaired_sha256"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for conv_id, conv_segments in groupby(rows, lambda row: row[0].as_py()):
            hasher = hashlib.sha256()
            audits = []
            separator = b""
            for _, audit, lines in conv_segments:
                audits.append(audit.as_py())
                if content := lines.as_py():
                    hasher.update(separator + content)
                    separator = b"\n"
            columns = [[conv_id], ["".join(audits)], [hasher.hexdigest()]]
            yield pa.record_batch(columns, arrow_schema)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    digests = ordered.selectExpr("conv_id", "audit", "binary(lines)").mapInArrow(
        hash_conversations, schema
    )
    return null_safe_join(totals, digests, ["conv_id"], "inner")
