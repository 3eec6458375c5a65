"""Reports neither store tables as large as the log nor differ from those over the stored tables."""

import datetime as dt
import shutil

import pytest
from searchlake import schemas
from searchlake.plans import jobs, publish

LARGE = {"searches", "fact", "mart_search_base", "mart_search_category"}


@pytest.fixture(scope="module")
def roots(spark, tmp_path_factory):
    """The same input twice: nothing is stored for the first, and all tables are stored for the second."""
    first, second = (str(tmp_path_factory.mktemp("narrow") / name) for name in ("first", "second"))
    titles = ["one piece", "one punch man", "dragon ball", "dragon tales"]
    log = []
    for i in range(120):  # searches made up for the test; some repeat, share an id or have none
        day = f"2025030{1 + i % 3}"
        log.append((day, None if i % 17 == 0 else f"e{i // 2 if i % 5 == 0 else i}", f"2025-03-0{1 + i % 3} {i % 24:02d}:10:00.000",
                    None if i % 7 == 0 else f"u{i % 9}", [*titles, "ONE  piec", "zzz", None][i % 7], "quit" if i % 11 == 0 else "enter",
                    ["fpt", " VNPT ", None][i % 3], ["android", "SMART_TV", None][i % 3], "wifi", "search",
                    ["Max:direct"] if i % 9 < 3 else None))
    log += log[::6] + [("20250301", "", "2025-03-01 09:00:00.000", "u1", t, "enter", "fpt", "ios", "3g", "search", None) for t in titles * 2]
    catalog = [(f"id{i}", t, t.replace(" ", "-"), *[""] * 7, "VN", "Drama, War" if i % 2 else "War") for i, t in enumerate(titles)]
    tables = {"search_log": (log, schemas.SEARCH_LOG), "title_catalog": (catalog, schemas.TITLE_CATALOG),
              "prior_users": ([("u1", "registered", None, dt.datetime(2025, 2, 1))], schemas.PRIOR_USERS),
              "prior_subscriptions": ([(1, "max", "direct", 1)], schemas.PRIOR_SUBSCRIPTIONS),
              "prior_plan_spells": ([(1, "u4", 1, 1, dt.date(2025, 2, 1), dt.date(2025, 2, 28), None)], schemas.PRIOR_PLAN_SPELLS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{first}/{name}.parquet")
    shutil.copytree(first, second)
    assert all(getattr(jobs.star(spark, second), name) is not None for name in LARGE)
    return first, second


@pytest.mark.parametrize("job", [
    jobs.approx_top_keywords,
    jobs.category_frequency_monthly,
    jobs.daily_active_users,
    publish.dimension_as_of,
    jobs.guest_categories_by_device,
    publish.publish_star_daily,
    jobs.quality_accepted_values,
    jobs.quality_not_null_marts,
    jobs.searcher_retention_weekly,
    jobs.slot_category_heatmap,
    jobs.title_search_trend_daily,
    jobs.top_categories_by_device,
    jobs.approx_daily_active_users,
    jobs.catalog_supply_demand,
])
def test_reports_store_no_table_as_large_as_the_log(spark, roots, job):
    narrow, stored = (sorted(map(str, job(spark, root).collect())) for root in roots)
    assert narrow == stored
    assert not LARGE & vars(jobs.star(spark, roots[0])).keys()
