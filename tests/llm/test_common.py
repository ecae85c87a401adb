import pandas as pd
from pyspark.sql import functions as F

from tidewater.llm.common import BATCH_SETTING, stored


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(parts):
        for part in parts:
            yield pd.DataFrame({"chars": [int(part["text"].str.len().sum())]})
    before = spark.conf.get(BATCH_SETTING)
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("ten chars "), 500).alias("text"))
    got = [r.chars for r in stored(texts.mapInPandas(sizes, "chars long"), "batches").collect()]
    assert sum(got) == 20_000_000 and max(got) < 5_000_000
    assert spark.conf.get(BATCH_SETTING) == before
