from __future__ import annotations

from liftgate.llm.batches import (
    ARROW_BATCH_SETTING,
    ARROW_BATCH_SIZE,
    limit_arrow_batches,
)


def test_limits_arrow_batch_size_only_when_unset(spark, configure):
    spark.conf.unset(ARROW_BATCH_SETTING)
    limit_arrow_batches(spark)
    assert spark.conf.get(ARROW_BATCH_SETTING) == ARROW_BATCH_SIZE
    configure({ARROW_BATCH_SETTING: "32m"})
    limit_arrow_batches(spark)
    assert spark.conf.get(ARROW_BATCH_SETTING) == "32m"
