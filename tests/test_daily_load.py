"""The day-by-day load agrees with the one-pass state over the same days."""

import os

from pyspark.sql import functions as F

from searchlake.plans.daily import Warehouse, load_day, load_days
from searchlake.plans.publish import WarehouseCopy, publish_star, published_rows
from searchlake.plans.star import Star
from searchlake.session import scratch_path
from searchlake.sources.tables import read_table
from searchlake.streaming.star_append import apply_batch


def rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_three_daily_loads_equal_one_pass(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    days = sorted(r[0] for r in spark.read.parquet(f"{root}/search_log.parquet")
                  .select("log_date").distinct().collect())[:3]
    wh = Warehouse(spark, root, scratch_path(spark, "test_wh"))
    for d in days:
        load_day(wh, d)
    as_of = f"{days[-1][:4]}-{days[-1][4:6]}-{days[-1][6:]}"
    st = Star(spark, root, as_of=days[-1])
    for name, expected in [("dim_category", st.dim_category), ("dim_platform", st.dim_platform),
                           ("dim_network", st.dim_network), ("dim_subscription", st.dim_subscription),
                           ("dim_user", st.dim_user), ("bridge_user_plan", st.bridge)]:
        assert rows(wh.read_state(name, as_of=as_of)) == rows(expected), name
    assert rows(wh.fact()) == rows(st.fact)

    # The copy holds every table as it stood after each day, also when it is published twice.
    copy = WarehouseCopy(spark, scratch_path(spark, "copy"))
    publish_star(st, copy)
    publish_star(st, copy)
    sizes = {(r.log_date, r.table_name): r.copy_rows for r in published_rows(copy, st.raw_log).collect()}
    assert len(sizes) == len(days) * 7
    for d in days:
        iso = f"{d[:4]}-{d[4:6]}-{d[6:]}"
        for name in ["dim_category", "dim_subscription", "dim_user", "bridge_user_plan"]:
            state = rows(wh.read_state(name, as_of=iso))
            assert rows(copy.read(name, as_of=d)) == state and sizes[d, name] == len(state), (d, name)
        assert sizes[d, "fact_customer_search"] == wh.fact().where(F.col("date_key") <= d).count()
    before_first = "2000-01-01"
    prior = rows(read_table(spark, root, "prior_users"))
    assert rows(wh.read_state("dim_user", as_of=before_first)) == rows(copy.read("dim_user", as_of="00000000")) == prior

    # Reloading a day adds no fact rows with an id.
    before = wh.fact().where(F.col("event_id").isNotNull()).count()
    load_days(wh, [days[-1]])
    assert wh.fact().where(F.col("event_id").isNotNull()).count() == before


def test_parts_late_days_and_replays_equal_a_clean_load(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log = read_table(spark, root, "search_log")
    days = sorted(r[0] for r in log.select("log_date").distinct().collect())[:2]
    clean = Warehouse(spark, root, scratch_path(spark, "clean"))
    load_days(clean, days)

    # The second day comes first; the first one late, in two parts, of which one is sent twice.
    wh = Warehouse(spark, root, scratch_path(spark, "parts"))
    half = F.pmod(F.xxhash64(*log.columns), F.lit(2))
    summaries = wh.table("summaries")
    apply_batch(log.where(F.col("log_date") == days[1]), 0, wh, summaries)
    early = wh.read_state("dim_network").collect()
    for batch_id, part in [(1, 0), (2, 1), (2, 1)]:
        apply_batch(log.where((F.col("log_date") == days[0]) & (half == part)), batch_id, wh, summaries)

    for name, key in [("dim_category", "category_key"), ("dim_platform", "platform_key"),
                      ("dim_network", "network_key"), ("dim_subscription", "subscription_key")]:
        assert rows(wh.read_state(name), [key]) == rows(clean.read_state(name), [key]), name
    assert rows(wh.read_state("dim_user")) == rows(clean.read_state("dim_user"))
    keys = ["user_plan_key", "subscription_key"]
    assert sorted(map(str, rows(wh.read_state("bridge_user_plan"), keys))) \
        == sorted(map(str, rows(clean.read_state("bridge_user_plan"), keys)))
    assert set(early) <= set(wh.read_state("dim_network").collect())  # issued keys stay

    def named(w):
        facts = w.fact().join(w.read_state("dim_network"), "network_key", "left")
        return sorted(map(str, facts.select("date_key", "event_id", "proxy_isp", "network_type").collect()))
    assert named(wh) == named(clean)
