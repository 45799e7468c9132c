from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from liftgate.llm.arrays import mix64, unmix64
from liftgate.llm.exchange import Exchange, Records, ShuffleRouter, _unpack_records
from liftgate.llm.repeated_spans import (
    MAX_KMERS_PER_HASH,
    _extract_kmers,
    _salt_sorted_kmers,
)
from liftgate.llm.words import Words
from tests.llm.corpora import documents, random_words


@pytest.mark.parametrize("fan_out", [5000, 4])
def test_task_count_scales_with_corpus_and_equal_hashes_are_colocated(
    spark, monkeypatch, small_slices, fan_out
):
    monkeypatch.setattr("liftgate.llm.exchange.MAX_FAN_OUT", fan_out)
    monkeypatch.setattr("liftgate.llm.exchange.BUCKET_BYTES", 400)
    monkeypatch.setattr("liftgate.llm.exchange.BUCKETS_PER_TASK", 2)
    texts = [" ".join(random_words(seed, 60, vocabulary=300)) for seed in range(40)]
    exchange = Exchange(documents(spark, enumerate(texts)))

    def emit_words(texts, doc_ids):
        words = Words(texts)
        return Records(words.hashes, doc_ids[words.rows], words.starts)

    def count_hashes(records):
        return {"times": np.unique(records.hashes, return_counts=True)[1]}

    counts_df = exchange.reduce_by_hash(emit_words, count_hashes, "times long")
    rows = counts_df.selectExpr("times", "spark_partition_id() AS task").collect()
    assert sorted(row.times for row in rows) == sorted(
        Counter(" ".join(texts).split()).values()
    )
    assert max(row.task for row in rows) >= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_shuffle_blocks_stay_full_from_500_mb_to_100_tb(spark):
    texts = [" ".join(random_words(seed, 360)).encode() for seed in range(1000)]
    records = _extract_kmers(13, texts, np.arange(1000))
    shuffle_bytes = []
    for corpus_bytes, levels in (
        (5 * 10**8, 1),
        (3 * 10**10, 2),
        (10**12, 2),
        (10**14, 2),
    ):
        router = ShuffleRouter.for_text(spark, corpus_bytes)
        sent = pa.table(router.send(records, sender=1))
        for blocks in sent, router.relay(sent, levels - 1, _salt_sorted_kmers):
            assert router.levels == levels
            assert len(records.hashes) / blocks.num_rows > 60
            shuffle_bytes.append(blocks.nbytes + 64 * blocks.num_rows)
    assert router.buckets > 23_000_000
    assert max(shuffle_bytes) < 1.25 * min(shuffle_bytes)


def test_hot_key_does_not_skew_relays_or_buckets():
    router = ShuffleRouter(fan_out=30, levels=2)
    hot_hash = np.array([12345], np.uint64)
    senders = range(2 * router.buckets)
    sent = pa.concat_tables(
        pa.table(router.send(Records(hot_hash, np.array([n]), np.array([0])), n))
        for n in senders
    )
    relay_inputs = [
        sent.filter(sent["bucket"].to_numpy() == n) for n in np.unique(sent["bucket"])
    ]
    assert max(map(len, relay_inputs)) < 4 * router.fan_out
    received = _unpack_records(
        pa.concat_tables(
            router.relay(blocks, 1, _salt_sorted_kmers) for blocks in relay_inputs
        )
    )
    assert (
        np.count_nonzero(received.hashes == hot_hash)
        <= MAX_KMERS_PER_HASH * router.fan_out
    )
    assert set(received.tags) == set(senders)


def test_unmix64_inverts_mix64():
    values = np.array([0, 1, -1, 2**63 - 1, -(2**63), 123456789])
    assert list(unmix64(mix64(values))) == list(values)
