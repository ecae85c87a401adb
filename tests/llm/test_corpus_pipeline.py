"""The stages of the corpus pipeline."""

import corpus_pipeline
from tidewater.llm.common import BATCH_SETTING, BATCH_SIZE, table


def test_a_stage_that_a_caller_writes_sends_small_batches_to_python(spark, sf001):
    before = spark.conf.get(BATCH_SETTING)
    try:
        for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_leaked):
            spark.conf.set(BATCH_SETTING, before)
            stage(spark, table(spark, sf001, "documents"), sf001)
            assert spark.conf.get(BATCH_SETTING) == BATCH_SIZE
    finally:
        spark.conf.set(BATCH_SETTING, before)
