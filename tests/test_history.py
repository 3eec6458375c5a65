import datetime as dt
import random

import pytest

from searchlake import schemas
from searchlake.operators import bridge as br
from searchlake.operators.users import backfill_users, upsert_users, user_batch

D = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(8)]


def obs_df(spark, rows):
    return spark.createDataFrame(rows, "user_id string, subscription_key long, day date")


def empty_bridge(spark):
    return spark.createDataFrame([], schemas.BRIDGE_USER_PLAN)


def state(df):
    return sorted((r.user_plan_key, r.user_id, r.subscription_key, r.is_effective, r.first_effective_date,
                   r.recent_effective_date, r.last_effective_date) for r in df.collect())


def replay(spark, prior, obs, days, touch):
    cur = prior
    for d in days:
        cur = br.load_bridge_day(cur, obs_df(spark, [o for o in obs if o[2] == d]), d, touch)
        cur = spark.createDataFrame(cur.collect(), schemas.BRIDGE_USER_PLAN)
    return cur


@pytest.mark.parametrize("touch", [False, True])
def test_plan_returns_after_a_gap(spark, touch):
    d1, d2, d3 = D[:3]
    obs = [("u1", 1, d1), ("u1", 1, d3)]
    got = state(replay(spark, empty_bridge(spark), obs, [d1, d2, d3], touch))
    if touch:
        assert got == [(1, "u1", 1, 0, d1, d3, d1), (2, "u1", 1, 1, d3, d3, None)]
    else:
        assert got == [(1, "u1", 1, 0, d1, d1, d1), (2, "u1", 1, 1, d3, d3, None)]


@pytest.mark.parametrize("touch", [False, True])
@pytest.mark.parametrize("seed", [3, 4])
def test_backfill_equals_daily_replay(spark, touch, seed):
    rnd = random.Random(seed)
    users = ["u1", "u2", "007", None]
    obs = sorted({(rnd.choice(users), rnd.choice([1, 2]), rnd.choice(D)) for _ in range(40)},
                 key=lambda o: (o[2], str(o[0]), o[1]))
    prior_rows = [(1, "u1", 1, 1, dt.date(2025, 1, 1), dt.date(2025, 2, 28), None),
                  (2, "u2", 2, 0, dt.date(2025, 1, 1), dt.date(2025, 1, 5), dt.date(2025, 1, 5)),
                  (3, "007", 2, 1, dt.date(2025, 2, 1), dt.date(2025, 2, 28), None)]
    prior = spark.createDataFrame(prior_rows, schemas.BRIDGE_USER_PLAN)
    daily = state(replay(spark, prior, obs, D, touch))
    back = state(br.backfill_bridge(prior, obs_df(spark, obs), D[0], D[-1], touch))
    assert daily == back


def test_plan_history_runs(spark):
    obs = spark.createDataFrame([("u", "vip", "direct", d) for d in [D[0], D[1], D[3], D[7]]],
                                "user_id string, plan_name string, plan_type string, day date")
    got = sorted((r.first_effective_date, r.recent_effective_date, r.last_effective_date, r.is_effective)
                 for r in br.plan_history(obs, D[7]).collect())
    assert got == [(D[0], D[1], D[1], 0), (D[3], D[3], D[3], 0), (D[7], D[7], None, 1)]


def searches(spark, rows):
    return spark.createDataFrame(rows, "user_id string, date_log string, date_key string")


def test_user_upsert_day_by_day_equals_backfill(spark):
    prior = spark.createDataFrame(
        [("u1", "registered", None, dt.datetime(2025, 2, 1)),
         ("u2", "registered", dt.datetime(2024, 1, 1), dt.datetime(2025, 2, 27))], schemas.DIM_USER)
    rows = [("u1", "2025-03-01 10:00:00", "20250301"), ("u1", "2025-03-02 09:00:00.5", "20250302"),
            ("u3", "2025-03-02T08:00:00", "20250302"), ("00000000", "2025-03-01 01:00:00", "20250301"),
            ("u2", "2025-03-02 23:59:59.999999", "20250302")]
    cur = prior
    for day in ["20250301", "20250302"]:
        cur = upsert_users(cur, user_batch(searches(spark, [r for r in rows if r[2] == day])))
    back = backfill_users(prior, searches(spark, rows))
    assert sorted(map(tuple, cur.collect())) == sorted(map(tuple, back.collect()))
    got = {r.user_id: r for r in back.collect()}
    assert got["u1"].first_search_dt == dt.datetime(2025, 3, 1, 10)
    assert got["u2"].first_search_dt == dt.datetime(2024, 1, 1)
    assert got["00000000"].user_type == "guest" and got["u3"].user_type == "registered"
