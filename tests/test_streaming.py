import os

from pyspark.sql import functions as F

from searchlake import schemas
from searchlake.session import scratch_path
from searchlake.streaming.hourly import hourly_counts, hourly_partials, start_hourly
from searchlake.streaming.land import start_land_dedup


def stage(spark, root, dest, days):
    log = spark.read.schema(schemas.SEARCH_LOG).parquet(f"{root}/search_log.parquet")
    log.where(F.col("log_date").isin(days)).write.mode("append").partitionBy("log_date").parquet(dest)


def test_landing_stream_resumes_without_loss_or_repeats(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log = spark.read.schema(schemas.SEARCH_LOG).parquet(f"{root}/search_log.parquet")
    days = sorted(r[0] for r in log.select("log_date").distinct().collect())
    src, sink, ck = (scratch_path(spark, n) for n in ("src", "sink", "ck"))
    half = len(days) // 2
    stage(spark, root, src, days[:half])
    start_land_dedup(spark, src, sink, ck, max_files_per_trigger=2).awaitTermination()
    stage(spark, root, src, days[half:])
    start_land_dedup(spark, src, sink, ck, max_files_per_trigger=2).awaitTermination()
    start_land_dedup(spark, src, sink, ck).awaitTermination()
    landed = spark.read.schema(schemas.SEARCH_LOG).parquet(sink).select(*schemas.RAW_COLUMNS)
    expected = log.select(*schemas.RAW_COLUMNS).distinct()
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).isEmpty() and expected.exceptAll(landed).isEmpty()


def test_hourly_counts_survive_a_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log = spark.read.schema(schemas.SEARCH_LOG).parquet(f"{root}/search_log.parquet")
    days = sorted(r[0] for r in log.select("log_date").distinct().collect())
    src, partials, ck = (scratch_path(spark, n) for n in ("hsrc", "partials", "hck"))
    stage(spark, root, src, days[:5])
    start_hourly(spark, src, partials, ck).awaitTermination()
    stage(spark, root, src, days[5:])
    start_hourly(spark, src, partials, ck).awaitTermination()
    got = {r.window_start: (r.searches, r.users) for r in hourly_counts(spark.read.parquet(partials)).collect()}
    ts = F.col("datetime").try_cast("timestamp_ntz")
    uid = F.coalesce(F.nullif("user_id", F.lit("")), F.lit("00000000"))
    exp = log.where((F.col("category") == "enter") & ts.isNotNull()) \
             .groupBy(F.date_trunc("hour", ts).alias("h")) \
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(uid).alias("u")).collect()
    assert got == {r.h.replace(tzinfo=None): (r.n, r.u) for r in exp}


def test_hours_do_not_depend_on_the_session_zone(spark):
    rows = [("u", "enter", t) for t in ("2025-03-09 01:59:59.999", "2025-03-09 02:30:00", "2025-03-09T03:30:00", "x")]
    log = spark.createDataFrame([*rows, ("u", "quit", "2025-03-09 05:00:00")], "user_id string, category string, datetime string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        counts = hourly_counts(hourly_partials(log))
        assert dict(counts.dtypes)["window_start"] == "timestamp_ntz"
        got = sorted((str(r.window_start), r.searches, r.users) for r in counts.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(f"2025-03-09 0{h}:00:00", 1, 1) for h in (1, 2, 3)]
