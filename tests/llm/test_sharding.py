from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import product
from math import ceil, floor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from liftgate.llm import queries
from liftgate.llm.sharding import load_layout, read_shards, reshard, infer_layout
from liftgate.llm.transfers import plan_transfers
from tests.llm.corpora import make_edge_case_documents


def write_files(directory, lengths_by_file) -> str:
    directory.mkdir()
    next_id = 0
    for file_index, lengths in enumerate(lengths_by_file):
        ids = range(next_id, next_id + len(lengths))
        next_id = next_id + len(lengths)
        table = pa.table({"doc_id": ids, "text": ["x" * length for length in lengths]})
        pq.write_table(
            table, directory / f"part {file_index}%.parquet", row_group_size=50
        )
    return str(directory)


def random_lengths(*counts: int) -> list[list[int]]:
    rng = random.Random(0)
    return [[rng.randrange(200) for _ in range(count)] for count in counts]


def shard_sizes(rows) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    sizes, slots_by_shard = Counter(), {}
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard.setdefault(row.shard, []).append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=5),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
    st.sampled_from([0, 0.25, 0.5]),
)
def test_transfer_plan_minimizes_total_then_cross_site_bytes(
    sizes, capacities, tolerance
):
    total = sum(sizes)
    total_capacity = sum(capacities)
    low = total * (1 - tolerance)
    high = total * (1 + tolerance)
    allowed = [
        range(floor(low * c / total_capacity), ceil(high * c / total_capacity) + 1)
        for c in capacities
    ]

    def min_transfer_cost(final_sizes):
        surplus = [
            old - new for old, new in zip([*sizes, *[0] * 4], [*final_sizes, *[0] * 5])
        ]
        return sum(max(delta, 0) for delta in surplus), abs(sum(surplus[0::2]))

    plan_args = dict(enumerate(sizes)), dict(enumerate(capacities))
    plan = plan_transfers(*plan_args, tolerance, site_of=lambda shard: shard % 2)
    final_sizes = tuple(
        sum(t.size for t in plan if t.target == n) for n in range(len(capacities))
    )
    moved_bytes = sum(t.size for t in plan if t.source != t.target)
    cross_site_bytes = sum(t.size for t in plan if (t.source - t.target) % 2)
    assert [
        sum(t.size for t in plan if t.source == n) for n in range(len(sizes))
    ] == sizes
    assert final_sizes in product(*allowed)
    assert (moved_bytes, cross_site_bytes) == min(
        min_transfer_cost(f) for f in product(*allowed) if sum(f) == total
    )


@pytest.mark.parametrize("counts", [(900,), (400, 30, 250, 90), (20,) * 25])
def test_shard_sizes_are_within_one_row_of_target(
    spark, tmp_path, monkeypatch, configure, counts
):
    monkeypatch.setattr("liftgate.llm.sharding.BLOCK_ROWS", 16)
    monkeypatch.setattr("liftgate.llm.sharding.RANGES_PER_SCAN", 12)
    configure({"spark.sql.files.maxPartitionBytes": "8000"})
    old_layout = infer_layout(
        spark, write_files(tmp_path / "old", random_lengths(*counts))
    )
    before = {row.doc_id: row for row in read_shards(spark, old_layout).collect()}
    capacities = [2, 1, 1, 1, 3, 1, 1]
    after = read_shards(
        spark, reshard(spark, old_layout, capacities, str(tmp_path / "new"))
    ).collect()
    assert sorted(row[:3] for row in after) == sorted(
        row[:3] for row in before.values()
    )
    old_sizes = shard_sizes(before.values())
    new_sizes = shard_sizes(after)
    target_sizes = {
        n: new_sizes.total() * capacity / 10 for n, capacity in enumerate(capacities)
    }
    assert all(
        abs(new_sizes[shard] - target) <= 216 for shard, target in target_sizes.items()
    )
    min_moved_bytes = sum(
        max(size - target_sizes.get(shard, 0), 0) for shard, size in old_sizes.items()
    )
    moved_bytes = sum(
        row.size for row in after if row.shard != before[row.doc_id].shard
    )
    assert moved_bytes <= min_moved_bytes + 216 * min(len(counts), 7)


def test_only_files_that_lose_rows_are_rewritten(spark, tmp_path):
    source = write_files(
        tmp_path / "old", [[84] * count for count in (200, 100, 60, 40)]
    )
    old_layout = infer_layout(spark, source)
    target = str(tmp_path / "new")
    new_layout = reshard(spark, old_layout, 4, target)
    assert set(old_layout.files) & set(new_layout.files) == set(old_layout.files[1:])
    assert load_layout(spark, target) == new_layout
    assert reshard(spark, new_layout, 4, target) == new_layout
    expanded_layout = reshard(
        spark, load_layout(spark, target), 5, target, tolerance=0.25
    )
    sizes = shard_sizes(read_shards(spark, expanded_layout).collect())
    assert (sizes.total(), sizes[4]) == (40_000, 6000)
    assert read_shards(spark, old_layout).count() == 400


def test_failed_reshard_preserves_previous_layout(spark, tmp_path, monkeypatch):
    old_layout = infer_layout(spark, write_files(tmp_path / "old", random_lengths(50)))
    target = str(tmp_path / "new")
    with pytest.raises(FileNotFoundError):
        load_layout(spark, target)
    committed_layout = reshard(spark, old_layout, 2, target)
    monkeypatch.setattr("liftgate.llm.sharding._measure", lambda written: [])
    with pytest.raises(RuntimeError):
        reshard(spark, committed_layout, 3, target)
    assert load_layout(spark, target) == committed_layout


def test_oversized_row_gets_its_own_shard(spark, tmp_path):
    lengths = [[84] * 30 + [90_000] + [84] * 10 + [5000], [5000]]
    old_layout = infer_layout(spark, write_files(tmp_path / "old", lengths))
    sizes = shard_sizes(
        read_shards(
            spark, reshard(spark, old_layout, 7, str(tmp_path / "new"))
        ).collect()
    )
    assert sorted(sizes.values()) == [1000] * 4 + [5016, 5016, 90_016]


def test_reshard_preserves_edge_case_rows_with_column_name_collisions(spark, tmp_path):
    colliding_cols = ["uri", "run", "split", "number", "_metadata"]
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys([*colliding_cols, "Shard", "size"], F.lit("own"))
    )
    docs.write.parquet(source := str(tmp_path / "old"))
    layout = reshard(spark, infer_layout(spark, source), 40, str(tmp_path / "new"))
    rows = read_shards(spark, layout).collect()
    assert Counter(row[:-3] for row in rows) == Counter(
        row[:-2] for row in docs.collect()
    )
    assert set(shard_sizes(rows)) <= set(range(40))
    assert {row.size for row in rows if row.text is None} == {16}


def test_reshard_handles_empty_input(spark, tmp_path):
    make_edge_case_documents(spark).filter("false").write.parquet(
        source := str(tmp_path / "old")
    )
    reshard(spark, infer_layout(spark, source), 3, target := str(tmp_path / "new"))
    assert read_shards(spark, load_layout(spark, target)).collect() == []


def test_sample_is_resharded_into_forty_balanced_shards(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir).collect()
    texts = {row.doc_id: (row.text or "").encode() for row in docs}
    rows = queries.resharded_documents(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    sizes = shard_sizes(rows)
    assert set(sizes) == set(range(40))
    assert max(sizes.values()) - min(sizes.values()) <= max(row.size for row in rows)
