"""Tests that the skew-resistant primitives match native Spark results and balance partitions."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from liftgate.distributed import blocks, ordering, tiles
from liftgate.distributed.checkpoints import checkpoint, materialize, get_checkpoint_dir
from liftgate.distributed.iteration import iterate_until_converged
from liftgate.distributed.joins import null_safe_join
from liftgate.distributed.ordering import OrderedBuckets
from liftgate.functions.solvers import NotConvergedError
from liftgate.functions.sql import with_columns
from liftgate.operators.population import user_fact
from liftgate.queries import gates, gates_sql
from tests.compare import assert_same_rows, run_sql

ORDER = ["value", "tie", "flag"]
WINDOW = "PARTITION BY grp ORDER BY value NULLS LAST, tie NULLS LAST, flag NULLS LAST"


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed rows: a third are duplicates; the rest form one hot group and many of 1 to 40 rows."""
    return spark.range(0, 9000, numPartitions=6).selectExpr(
        "id",
        """CASE WHEN id % 3 = 0 OR id > 900 THEN 'hot'
            WHEN id > 30 THEN string(int(sqrt(id - 31))) END AS grp""",
        "CASE WHEN id % 3 = 0 THEN 2D WHEN id % 50 != 1 THEN pmod(hash(id), 7) END AS value",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 20 != 2 THEN pmod(hash(-id), 900) END AS tie",
        "IF(id % 3 = 0, 1, id % 2) AS flag",
    )


def get_partition_sizes(df) -> list[int]:
    return [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize(("count", "buckets"), [(1, 32), (3, 200), (7, 1), (10, 1024)])
@pytest.mark.parametrize("crowded", [0, 10**9], ids=["merged", "unmerged"])
def test_tiles_match_ntile(skewed, monkeypatch, count, buckets, crowded):
    monkeypatch.setattr(tiles, "CROWDED", crowded)
    monkeypatch.setattr(ordering, "NODE_BITS", 3 if count == 3 else 7)
    monkeypatch.setattr(ordering, "MAX_BUCKETS", buckets)
    monkeypatch.setattr(ordering, "MIN_BUCKETS", buckets)
    monkeypatch.setattr(tiles, "COPIES_PER_CHUNK", 70)
    expected = skewed.selectExpr(
        "grp", *ORDER, f"ntile({count}) OVER ({WINDOW}) AS tile"
    )
    assert_same_rows(tiles.assign_tiles(skewed, ["grp"], ORDER, count), expected)
    assert_same_rows(
        tiles.sum_by_tile(
            skewed, ["grp"], ORDER, count, {"flags": "flag", "ties": "tie"}
        ),
        expected.groupBy("grp", "tile").agg(
            F.sum("flag").alias("flags"), F.sum("tie").alias("ties")
        ),
    )


def test_spans_are_split_until_within_max_sort_rows(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_BUCKETS", 16)
    monkeypatch.setattr(tiles, "MAX_SORT_ROWS", 60)
    span_sizes = []

    def sort_spy(df, *args, original_sort=tiles._sort_spans):
        span_sizes.append([size for _, size in df.groupBy("_span").count().collect()])
        return original_sort(df, *args)

    monkeypatch.setattr(tiles, "_sort_spans", sort_spy)
    expected = skewed.selectExpr("grp", *ORDER, f"ntile(3) OVER ({WINDOW}) AS tile")
    assert_same_rows(tiles.assign_tiles(skewed, ["grp"], ORDER, 3), expected)
    assert len(span_sizes) > 1 and max(sum(span_sizes, [])) <= 60


def test_sorted_spans_follow_sort_order_and_bound_partition_size(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SORT_ROWS", 300)
    spans_df = ordering.sorted_spans(skewed, ["grp", "value", "id"], row_count=9000)
    span_ids = [row._span for row in spans_df.orderBy("grp", "value", "id").collect()]
    assert span_ids == sorted(span_ids) and max(Counter(span_ids).values()) <= 64
    assert max(get_partition_sizes(spans_df)) < 1.5 * 300


def test_distribution_distance_is_exact_with_small_partitions(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_SORT_ROWS", 1000)
    expected = run_sql(gates_sql.FEATURE_DISTRIBUTION_DISTANCE, odd_dir)
    assert_same_rows(gates.feature_distribution_distance(spark, odd_dir), expected)


@pytest.mark.parametrize("row_count", [None, 10**13])
def test_running_aggregates_match_window_for_any_bucket_boundaries(skewed, row_count):
    buckets = OrderedBuckets.of(skewed, ["grp"], ["value", "id"], row_count)
    aggregates = {agg: (agg, "hash(id)") for agg in ("sum", "min", "max")}
    window = "PARTITION BY grp ORDER BY value NULLS LAST, id"
    assert_same_rows(
        buckets.running(skewed, aggregates, totals={"total": "flag"}),
        skewed.selectExpr(
            "*",
            *(f"{agg}(hash(id)) OVER ({window}) AS {agg}" for agg in aggregates),
            "sum(flag) OVER (PARTITION BY grp) AS total",
        ),
    )


def test_assign_tiles_spreads_duplicates_across_partitions(spark):
    duplicates_df = spark.range(400_000).selectExpr(
        "'hot' AS grp", "double(id < 0) AS value"
    )
    sizes = get_partition_sizes(
        tiles.assign_tiles(duplicates_df, ["grp"], ["value"], 3)
    )
    assert sum(sizes) == 400_000 and max(sizes) < 400_000 / 3


def test_underestimated_row_count_raises_instead_of_inflating_broadcast(
    skewed, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_BUCKETS", 64)
    with pytest.raises(ValueError, match="too many"):
        OrderedBuckets.of(skewed, ["grp"], ["value", "id"], row_count=10)


def test_buckets_split_hot_group_with_frequent_value(skewed):
    bucketed_df = OrderedBuckets.of(skewed, ["grp"], ["value", "id"]).assign(skewed)
    assert (
        bucketed_df.groupBy("grp", "_bucket").count().agg(F.max("count")).first()[0]
        < 9000 / 10
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("large", [False, True])
def test_null_safe_join_matches_null_keys(request, skewed, how, large):
    lookup_df = (
        skewed.filter("tie IS NULL OR tie % 2 = 1")
        .groupBy("tie")
        .agg(F.max("id").alias("found"))
    )
    renamed_df = lookup_df.withColumnRenamed("tie", "other")
    expected = (
        skewed.join(renamed_df, F.expr("tie <=> other"), how).drop("other").toArrow()
    )
    if large:
        request.getfixturevalue("no_broadcasts")
    assert_same_rows(null_safe_join(skewed, lookup_df, ["tie"], how), expected)


def test_user_fact_is_lazy_and_lets_aqe_split_hot_key(spark, no_broadcasts, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    ids = spark.range(0, 32_000, 1, 32).selectExpr("'e' AS experiment_id", "id")
    staged = with_columns(
        ids, user_id="IF(id % 4 = 0, id, 1)", treatment_flag="0L", f0="sqrt(id)"
    )
    variant_expr = "IF(id % 3 = 1, 'Treatment', 'Control')"
    population = with_columns(
        ids, user_id="id", variant=variant_expr, is_in_analysis="id % 8 != 0"
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning the fact")
    fact_df = user_fact(staged, population)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    partitions = (
        fact_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("f0")).collect()
    )
    assert max(size for _, size, _ in partitions) < 24_000 / 2
    assert get_job_ids("planning the fact") == []
    assert sorted(fact_df.select("id", "treatment_flag").collect()) == [
        (n, int(n % 4 > 0 or n % 3 == 1)) for n in range(32_000) if n % 8
    ]


def test_materialized_aggregate_joins_without_shuffle(spark, capsys):
    df = spark.range(5_000_000).selectExpr("id % 3 AS key", "id")
    null_safe_join(df, materialize(df.groupBy("key").count()), ["key"]).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_checkpoint_is_reliable_and_uses_shared_dir(spark):
    lineage = checkpoint(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_follows_session_config():
    set_dir_calls = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: "hdfs://a/old/1f",
        setCheckpointDir=set_dir_calls.append,
    )
    for directory in ("hdfs:///old/", "hdfs:///new"):
        session = SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": directory}
        )
        assert get_checkpoint_dir(session) == directory
    assert set_dir_calls == ["hdfs:///new"]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_groups_converge_independently(spark, monkeypatch):
    initial_df = spark.range(1, 4).selectExpr("id", "0 AS passes", "false AS settled")

    def step(state_df):
        return with_columns(state_df, passes="passes + 1", settled="passes + 1 = id")

    assert sorted(iterate_until_converged(initial_df, step).collect()) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    monkeypatch.setattr("liftgate.distributed.iteration.MAX_PASSES", 2)
    with pytest.raises(NotConvergedError):
        iterate_until_converged(initial_df, step)


def test_block_sums_match_groupby_aggregation(skewed, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(blocks, "MAX_OPEN_GROUPS", 5)
    sums = blocks.sum_block_statistics(
        skewed, ["grp"], ["id", "flag"], lambda block: block.sum(axis=0)
    )
    expected = skewed.groupBy("grp").agg(F.array(F.sum("id"), F.sum("flag")))
    assert dict(sums.collect()) == dict(expected.collect())


@pytest.mark.parametrize("cells", [64, 1 << 24])
def test_co_occurrences_match_brute_force_pair_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(blocks, "MAX_INCIDENCE_CELLS", cells)
    rng = Random(1)
    items = [f"é{i}" for i in range(40)]
    baskets = [rng.sample(items, rng.randrange(5)) for _ in range(300)] + [items]
    baskets += [items[:2]] * 700
    df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items array<string>"
    ).coalesce(2)
    actual = {
        (row.item, row.other): row.baskets
        for row in blocks.count_co_occurrences(df).collect()
    }
    assert actual == Counter(
        pair for basket in baskets for pair in product(basket, repeat=2)
    )
