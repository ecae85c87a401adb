"""A Bloom filter of 64-bit hashes, to leave rows out of a shuffle that meet nothing there."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 16
LEAST_BITS, MOST_BITS = 15, 30  # as powers of two; 2^30 bits are 128 MB
BYTES = 4096                    # of one of Spark's bitmaps


class HashFilter:
    """Says of any hash whether it may be among those of a table's one column; a no is sure.

    Spark gathers the bits, and they are broadcast. Their number is bounded: beyond the bound
    more hashes pass that needn't, but none is lost.
    """

    def __init__(self, hashes: DataFrame):
        size = min(max((hashes.count() * BITS_PER_HASH).bit_length(), LEAST_BITS), MOST_BITS)
        place = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << size) - 1)) + 1
        maps = hashes.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
        bits = np.zeros((1 << size) // 8, np.uint8)
        for number, found in maps.toLocalIterator():
            bits[(number - 1) * BYTES:number * BYTES] = np.frombuffer(found, np.uint8)
        self._sent = hashes.sparkSession.sparkContext.broadcast(bits)

    def may_hold(self, column: str) -> Column:
        """Of each hash of a column, whether it may be there."""
        sent = self._sent

        @F.pandas_udf("boolean")
        def test(hashes: pd.Series) -> pd.Series:
            return pd.Series(_among(sent.value, hashes.to_numpy(np.int64)))
        return test(column)

    def may_hold_at(self, column: str) -> Column:
        """The places in an array of hashes, from 0, whose hash may be there."""
        sent = self._sent

        @F.pandas_udf("array<int>")
        def places(arrays: pd.Series) -> pd.Series:
            return pd.Series([np.flatnonzero(_among(sent.value, a)).astype(np.int32) for a in arrays], dtype=object)
        return places(column)


def _among(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & (len(bits) * 8 - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
