import random

from tidewater.llm.hash_filter import HashFilter


def test_every_known_hash_passes_and_few_others(spark):
    r = random.Random(9)
    known = [(r.randrange(-1 << 63, 1 << 63),) for _ in range(3000)] + [(0,), (-1,), ((1 << 63) - 1,)]
    other = [(r.randrange(-1 << 63, 1 << 63),) for _ in range(3000)]
    f = HashFilter(spark.createDataFrame(known, "h long"))
    assert spark.createDataFrame(known, "x long").where(f.may_hold("x")).count() == len(known)
    assert spark.createDataFrame(other, "x long").where(f.may_hold("x")).count() < 400
    arrays = spark.createDataFrame([([known[0][0], other[0][0], known[1][0]],), ([],)], "x array<long>")
    assert [set(row[0]) >= want for row, want in zip(arrays.select(f.may_hold_at("x")).collect(), ({0, 2}, set()))] == [True, True]
    assert spark.createDataFrame(other, "x long").where(HashFilter(spark.createDataFrame([], "h long")).may_hold("x")).count() == 0
