"""Landing by day: what a repeated load replaces, and what the checks find in the stored table."""
import glob

from searchlake import schemas
from searchlake.plans import jobs
from searchlake.plans.star import Star
from searchlake.session import stored_path
from searchlake.sources.tables import replace_day


def log_rows(spark, *rows):
    """Rows of the raw log from ``(log_date, eventid)``; every other column is null."""
    names = schemas.SEARCH_LOG.names
    return spark.createDataFrame([tuple({"log_date": d, "eventid": e}.get(n) for n in names) for d, e in rows],
                                 schemas.SEARCH_LOG)


def ids(df):
    return sorted((r.log_date, r.eventid) for r in df.collect())


def test_landing_replaces_days_and_checks_read_the_stored_table(spark, tmp_dir):
    first = [("20250301", "a"), ("20250301", "a"), ("20250302", "b"), ("20250303", "c")]
    log_rows(spark, *first).write.parquet(f"{tmp_dir}/search_log.parquet")
    assert ids(jobs.land_search_day(spark, tmp_dir)) == first
    assert all(r.equal for r in jobs.reconcile_landing_counts(spark, tmp_dir).collect())

    # One day changes and another loses all its rows; each is landed on its own.
    log_rows(spark, *first[:2], ("20250302", "new")).write.mode("overwrite").parquet(f"{tmp_dir}/search_log.parquet")
    assert ids(jobs.land_search_day(spark, tmp_dir, "20250302")) == [*first[:2], ("20250302", "new"), first[3]]
    assert ids(jobs.land_search_day(spark, tmp_dir, "20250303")) == [*first[:2], ("20250302", "new")]
    assert jobs.reconcile_landing_rows(spark, tmp_dir).count() == 0

    # The stored table loses one of two equal rows and gains one the log doesn't have.
    path = stored_path(spark, tmp_dir, jobs.BRONZE)
    replace_day(log_rows(spark, ("20250301", "a"), ("20250301", "z")), path, "log_date", "20250301")
    found = {(r.side, r.eventid) for r in jobs.reconcile_landing_rows(spark, tmp_dir).collect()}
    assert found == {("missing", "a"), ("extra", "z")}
    replace_day(log_rows(spark, ("20250301", "a")), path, "log_date", "20250301")
    counts = {r.log_date: (r.source_rows, r.landed_rows, r.equal) for r in
              jobs.reconcile_landing_counts(spark, tmp_dir).collect()}
    assert counts == {"20250301": (2, 1, False), "20250302": (1, 1, True)}


def test_landing_leaves_rows_in_their_tasks(spark, tmp_dir):
    days = [f"202503{d:02}" for d in range(1, 5)]
    for part in "abc":
        log_rows(spark, *[(d, part) for d in days]).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/search_log.parquet")
    assert ids(jobs.land_search_day(spark, tmp_dir)) == sorted((d, p) for d in days for p in "abc")
    files = glob.glob(f"{stored_path(spark, tmp_dir, jobs.BRONZE).removeprefix('file:')}/log_date=20250301/*.parquet")
    assert len(files) == 3


def test_calendar_covers_every_day_of_the_log(spark, tmp_dir):
    for days, expected in (([], ("20200101", "20301231")), (["20250301"], ("20200101", "20301231")),
                           (["20190704", "20310102"], ("20190101", "20311231"))):
        log_rows(spark, *[(d, "a") for d in days]).write.mode("overwrite").parquet(f"{tmp_dir}/search_log.parquet")
        keys = [r.date_key for r in Star(spark, tmp_dir).dim_date.select("date_key").collect()]
        assert (min(keys), max(keys)) == expected
