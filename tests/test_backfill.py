"""Late rows, batches in any order and a changed catalog."""
import datetime as dt
import random

from searchlake import schemas
from searchlake.operators.matching import match_keywords
from searchlake.operators.users import user_batch, widen_users
from searchlake.plans.history import SearchHistory
from searchlake.plans.refresh import changed_matches, correct_searches
from searchlake.session import materialize, scratch_path
from searchlake.sources.tables import read_partitioned, write_day_partitions

MATCH = "keyword_slug string, title_id string, title string, title_slug string, score double, matched boolean, genres string"


def test_users_do_not_depend_on_the_order_of_batches(spark):
    rnd = random.Random(1)
    searches = [(rnd.choice(["1", "01", "2", "00000000"]), rnd.choice([None, "no time", f"2025-03-{rnd.randrange(1, 28):02} 10:00:00"]))
                for _ in range(60)]
    day = dt.datetime(2025, 3, 5)
    prior = spark.createDataFrame([("1", "vip", None, day), ("2", "registered", day, day), ("9", "registered", None, None)],
                                  schemas.PRIOR_USERS)
    frame = spark.createDataFrame(searches, "user_id string, date_log string")
    whole = sorted(map(str, widen_users(prior, user_batch(frame)).collect()))
    state = prior
    for low, high in [(30, 60), (0, 20), (10, 40), (0, 20)]:  # out of order, overlapping, one of them twice
        part = spark.createDataFrame(searches[low:high], frame.schema)
        state = materialize(widen_users(state, user_batch(part)), "users")
    assert sorted(map(str, state.collect())) == whole
    rows = {r.user_id: r for r in state.collect()}
    times = [dt.datetime.fromisoformat(t) for u, t in searches if u == "2" and t and t != "no time"]
    assert (rows["2"].first_search_dt, rows["2"].last_search_dt) == (min([day, *times]), max([day, *times]))
    assert rows["1"].user_type == "vip" and rows["00000000"].user_type == "guest" and rows["9"].last_search_dt is None


def raw(folder, event, time, keyword="Dun", user="7", platform=None):
    return folder, event, time, user, keyword, "enter", None, platform, "WIFI", "search", None


def test_a_late_row_rebuilds_only_its_day(spark):
    match = spark.createDataFrame([("dun", "t", "Dune", "dune", 0.9, True, "Sci-Fi"), ("x", None, None, None, 0.0, False, None)], MATCH)
    rows = [raw("20250301", "a", "2025-03-01 10:00:00"), raw("20250301", "a", "2025-03-01 10:00:00"),
            raw("20250301", "b", "2025-03-02T00:00:01", "x", None, " Smart_TV "), raw("20250302", "c", "2025-03-02 09:00:00"),
            raw("20250302", "d", "soon"), raw("20250302", "e", "2025-03-02 09:00:00", None), raw("20250302", "f", "2025-03-02 09:00:00", "??"),
            raw("20250303", "g", "2025-03-03 09:00:00")]
    history = SearchHistory(spark, scratch_path(spark, "history"))

    def log(rows):
        return spark.createDataFrame(rows, schemas.SEARCH_LOG)

    assert history.rebuild(log(rows), match) == ["20250301", "20250302", "20250303"]
    got = {r.event_id: r for r in history.read().collect()}
    assert history.read().count() == 4 and set(got) == {"a", "b", "c", "g"}
    assert tuple(got["a"]) == ("a", dt.datetime(2025, 3, 1, 10), "20250301", "7", "Dune", "dune", "Sci-Fi", "enter", "search",
                               "unknown", "others", "unknown", "wifi", "unknown")
    assert tuple(got["b"])[2:7] == ("20250302", "00000000", "x", "x", "not_matched") and got["b"].device_type == "smarttv"

    rows.append(raw("20250303", "late", "2025-03-01 23:00:00"))
    assert history.rebuild(log(rows), match, ["20250303"]) == ["20250301"]
    assert {r.event_id for r in history.read().collect()} == {"a", "b", "c", "g", "late"}
    assert history.rebuild(log(rows), match, ["20250303"]) == []
    assert history.rebuild(log([r for r in rows if r[1] != "g"]), match, ["20250303"]) == ["20250303"]
    assert {r.event_id for r in history.read().collect()} == {"a", "b", "c", "late"}


def test_rematch_after_a_catalog_refresh(spark):
    def catalog(titles):
        return spark.createDataFrame([(k, t, t.lower().replace(" ", "-"), *[""] * 8, g) for k, t, g in titles], schemas.TITLE_CATALOG)

    rnd = random.Random(2)
    words = ["ember", "atlas", "winter", "falcon", "harbor", "signal", "midnight", "copper"]
    titles = [(f"{k:03}", " ".join(rnd.sample(words, 3)), rnd.choice(["A", "A, B"])) for k in range(60)]
    newer = [(k, t, "C" if k == "003" else g) for k, t, g in titles[:50]] + [(f"n{k}", " ".join(rnd.sample(words, 2)), "N") for k in range(12)]
    slugs = spark.createDataFrame([(w,) for w in {"-".join(rnd.sample(words, rnd.randrange(1, 4)))[rnd.randrange(3):] for _ in range(80)}
                                   | {"zzz"} | {t.lower().replace(" ", "-") for _, t, _ in titles[:5]}], "keyword_slug string")
    old = materialize(match_keywords(slugs, catalog(titles)))
    new = materialize(match_keywords(slugs, catalog(newer), earlier=old))
    assert sorted(map(str, new.collect())) == sorted(map(str, match_keywords(slugs, catalog(newer)).collect()))
    assert changed_matches(old, old).count() == 0
    changes = materialize(changed_matches(old, new))
    changed = {r.keyword_slug: r for r in changes.collect()}
    assert 0 < len(changed) < slugs.count() and titles[3][1].lower().replace(" ", "-") in changed

    # Stored searches of two days; only the first has a keyword that changed.
    same = next(r.keyword_slug for r in old.where("matched").collect() if r.keyword_slug not in changed)
    other = next(iter(changed))
    row = {f.name: None for f in schemas.NORMALIZED_SEARCHES.fields}
    stored = [row | {"event_id": "1", "date_key": "20250301", "original_keyword_slug": other, "keyword_normalized": "old"},
              row | {"event_id": "2", "date_key": "20250301", "original_keyword_slug": same, "keyword_normalized": "kept"},
              row | {"event_id": "3", "date_key": "20250302", "original_keyword_slug": same, "keyword_normalized": "kept"}]
    path = scratch_path(spark, "stored")
    write_day_partitions(spark.createDataFrame(stored, schemas.NORMALIZED_SEARCHES), path, "date_key")
    assert correct_searches(spark, path, changes) == ["20250301"]
    titles_now = {r.event_id: r.keyword_normalized for r in read_partitioned(spark, path, schemas.NORMALIZED_SEARCHES).collect()}
    assert titles_now == {"1": changed[other].new_title, "2": "kept", "3": "kept"}
