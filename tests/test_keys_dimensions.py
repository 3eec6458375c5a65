from pyspark.sql import functions as F

from searchlake import schemas
from searchlake.operators import dimensions as dims
from searchlake.operators.keys import number_rows
from searchlake.operators.merge import DuplicateSourceKeys, merge_upsert


def test_number_rows_consecutive_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    a = number_rows(df.repartition(7), ["v"], start=10, key_col="k").collect()
    b = number_rows(df.repartition(3), ["v"], start=10, key_col="k").collect()
    c = number_rows(df, ["v"], start=10, key_col="k", partitions=1).collect()
    ka = {r.v: r.k for r in a}
    assert ka == {r.v: r.k for r in b} == {r.v: r.k for r in c}
    assert sorted(ka.values()) == list(range(11, 5011))
    assert all(ka[v] == v + 11 for v in ka)


def test_number_rows_puts_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "u string")
    got = {r.u: r.k for r in number_rows(df, ["u"], key_col="k").collect()}
    assert got == {"a": 1, "b": 2, None: 3}


def members(spark, rows):
    return spark.createDataFrame(rows, "day string, platform string, device_type string")


def test_append_dimension_keeps_earlier_keys(spark):
    empty = spark.createDataFrame([], schemas.DIM_PLATFORM)
    s1, new1 = dims.load_dimension_day(empty, members(spark, [("d1", "web", "web"), ("d1", "ios", "mobile")]),
                                       dims.PLATFORM)
    s2, new2 = dims.load_dimension_day(s1, members(spark, [("d2", "web", "web"), ("d2", "android", "mobile")]),
                                       dims.PLATFORM)
    state = {r.platform: r.platform_key for r in s2.collect()}
    assert state == {"ios": 1, "web": 2, "android": 3}
    assert [r.platform for r in new2.collect()] == ["android"]


def test_backfill_equals_day_by_day(spark):
    rows = [("d1", "web", "web"), ("d1", "ios", "mobile"), ("d2", "web", "web"), ("d2", "android", "mobile"),
            ("d3", "", "others"), ("d3", "unknown", "others"), ("d1", "smarttv", "smarttv")]
    state = spark.createDataFrame([], schemas.DIM_PLATFORM)
    for d in ["d1", "d2", "d3"]:
        state, _ = dims.load_dimension_day(state, members(spark, [r for r in rows if r[0] == d]), dims.PLATFORM)
    back = dims.backfill_dimension(members(spark, rows), dims.PLATFORM)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, back.collect()))


def test_merge_rejects_repeated_source_keys(spark):
    t = spark.createDataFrame([("u1", 1)], "k string, v int")
    s = spark.createDataFrame([("u2", 2), ("u2", 3)], "k string, v int")
    try:
        merge_upsert(t, s, ["k"], {"v": lambda a, b: b})
        raise AssertionError("expected a rejection")
    except DuplicateSourceKeys:
        pass


def test_merge_upsert(spark):
    t = spark.createDataFrame([("u1", 1), ("u2", 2)], "k string, v int")
    s = spark.createDataFrame([("u2", 20), ("u3", 30)], "k string, v int")
    got = sorted(map(tuple, merge_upsert(t, s, ["k"], {"v": lambda a, b: a + b}).collect()))
    assert got == [("u1", 1), ("u2", 22), ("u3", 30)]
