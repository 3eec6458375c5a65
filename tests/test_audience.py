"""Conversions, retention, supply and demand, and the likeliest converters, on hand-written rows."""
import datetime as dt
from collections import Counter

import pytest

from searchlake import schemas
from searchlake.operators.audience import plan_conversions, supply_demand, weekly_retention
from searchlake.operators.reports import ready_to_convert_users

GUEST = "00000000"


def mart(spark, rows, state="noplan"):
    columns = "user_id string, date_key string, user_state_at_search string"
    return spark.createDataFrame([(u, d, state) for u, d in rows], columns)


def day(n):
    return dt.date(2025, 3, n)


def test_conversions(spark):
    base = mart(spark, [("a", "20250302"), ("a", "20250302"), ("a", "20250304"), ("a", "20250305"), ("b", "20250303"), ("01", "20250301"),
                        ("1", "20250309"), (GUEST, "20250301")])
    spells = [(1, "a", 1, 0, day(5), day(6), day(6)), (2, "a", 2, 1, day(5), day(7), None), (3, "a", 1, 1, day(9), day(9), None),
              (4, "b", 1, 1, day(3), day(4), None), (5, "01", 9, 1, day(2), day(4), None), (6, "1", 1, 1, day(2), day(4), None),
              (7, GUEST, 1, 1, day(5), day(6), None), (8, None, 1, 1, day(5), day(6), None)]
    plans = spark.createDataFrame([(1, "max", "month", 1), (2, "vip", "giftcode", 0)], schemas.DIM_SUBSCRIPTION)
    got = {tuple(r) for r in plan_conversions(base, spark.createDataFrame(spells, schemas.BRIDGE_USER_PLAN), plans).collect()}
    assert got == {("a", "max", "month", day(5), day(2), 3, 3), ("a", "vip", "giftcode", day(5), day(2), 3, 3),
                   ("01", None, None, day(2), day(1), 1, 1)}


def test_retention(spark):
    # 2 and 9 March 2025 are Sundays.
    base = mart(spark, [("a", "20250301"), ("a", "20250302"), ("a", "20250302"), ("b", "20250302"), ("b", "20250316"), ("c", "20250308"),
                        (GUEST, "20250301")])
    got = {tuple(r) for r in weekly_retention(base).collect()}
    assert got == {(dt.date(2025, 2, 23), 0, 1, 1.0), (dt.date(2025, 2, 23), 1, 1, 1.0), (day(2), 0, 2, 1.0), (day(2), 2, 1, 0.5)}


def test_supply_and_demand(spark):
    titles = [("1", "A / B | A", "VN, US,", "2020-01-01"), ("2", "", "VN", ""), ("3", "A", "", "2020-05-05")]
    row = dict.fromkeys(schemas.TITLE_CATALOG.names, "")
    catalog = spark.createDataFrame([row | {"_id": i, "genres": g, "origin_country": c, "release_date": d} for i, g, c, d in titles],
                                    schemas.TITLE_CATALOG)
    match = spark.createDataFrame([("x", "1", True), ("xx", "1", True), ("y", "2", True), ("z", "3", False)],
                                  "keyword_slug string, title_id string, matched boolean")
    searches = spark.createDataFrame([("x", "enter")] * 2 + [("xx", "enter"), ("y", "enter"), ("y", "quit"), ("z", "enter")],
                                     "original_keyword_slug string, category string")
    rows = supply_demand(catalog, match, searches).collect()
    got = {(r.attribute, r.value): (r.titles, r.searches) for r in rows}
    assert got == {("genre", "A"): (2, 3), ("genre", "B"): (1, 3), ("genre", ""): (1, 1), ("origin_country", "VN"): (2, 4),
                   ("origin_country", "US"): (1, 3), ("origin_country", ""): (1, 0), ("release_year", "2020"): (2, 3), ("release_year", ""): (1, 1)}
    vn = next(r for r in rows if r.value == "VN")
    assert (vn.title_share, vn.search_share, vn.demand_index) == pytest.approx((2 / 3, 1, 1.5))
    assert {r.search_share for r in supply_demand(catalog, match, searches.limit(0)).collect()} == {None}


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.5, 1.0])
def test_likeliest_converters(spark, fraction):
    rows = [(f"u{k % 23}", "20250301") for k in range(150)] + [("top", "20250301")] * 9
    counts = sorted(Counter(u for u, _ in rows).items(), key=lambda c: (-c[1], c[0]))
    base = mart(spark, rows).union(mart(spark, [("u1", "20250301")] * 50, "plan"))
    got = ready_to_convert_users(base, fraction).orderBy("rank").collect()
    keep = -int(-fraction * len(counts) // 1)
    assert [tuple(r) for r in got] == [(k + 1, u, n) for k, (u, n) in enumerate(counts[:keep])]
