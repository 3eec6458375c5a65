"""Session paths and known users against plain loops, with sessions that span many ranges."""
import datetime as dt
import random
from collections import Counter, defaultdict

from searchlake import schemas
from searchlake.operators.sessions import known_users, reformulations, search_paths
from searchlake.plans.sessions import load_session_searches
from searchlake.session import scratch_path

START = dt.datetime(2025, 3, 1, 23, 50)
MATCH = [("dune", "t1", "Dune", "dune", 0.9, True, "Sci-Fi"), ("dun", "t1", "Dune", "dune", 0.4, False, "Sci-Fi"),
         ("none", None, None, None, 0.0, False, None), ("up", "t2", "Up", "up", 1.0, True, "")]


def match(spark):
    return spark.createDataFrame(MATCH, "keyword_slug string, title_id string, title string, title_slug string, "
                                        "score double, matched boolean, genres string")


def events(seed=3):
    """Made-up events: one session holds half of them, times repeat, some rows repeat or lack a value."""
    rnd = random.Random(seed)
    rows = [(rnd.choice([1, 1, 1, 2, 3, 4]), rnd.choice([None] + [START + dt.timedelta(seconds=rnd.randrange(400))] * 20),
             rnd.choice([None, "", "7", "07", "8"]), rnd.choice(["Dune", "dun", "dun", "Up", "?", None]),
             rnd.choice(["enter", "enter", "enter", "quit", "Quit"]), rnd.choice(["web", None])) for _ in range(900)]
    return rows + rows[:50]


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SESSION_LOG)


def expected_paths(rows):
    sessions = defaultdict(list)
    for session, time, _, keyword, category, _ in set(rows):
        if time and category in ("enter", "quit"):
            sessions[session].append((time, category, keyword is None, keyword or "", keyword))
    out = {}
    for session, found in sessions.items():
        path, number = None, 0
        for time, category, _, _, keyword in sorted(found, key=lambda e: e[:4]):
            if category == "enter":
                if path is None:
                    number += 1
                    path = out[session, number] = [time, None, []]
                path[2].append(keyword)
            elif path:
                path[1], path = time, None
    return out


def test_paths(spark):
    rows = events()
    expected = expected_paths(rows)
    got = search_paths(frame(spark, rows)).collect()
    assert {(r.session_id, r.path_no): [r.started_at, r.ended_at, r.keywords] for r in got} == expected
    assert len(got) == len(expected) and all(r.searches == len(r.keywords) for r in got)
    assert search_paths(frame(spark, [])).count() == 0


def test_known_users(spark):
    rows = [r for r in events(5) if r[1]]
    got = Counter((r.session_id, r.event_time, r.user_id, r.known_user_id) for r in known_users(frame(spark, rows)).collect())
    expected = Counter()
    for session, time, user, *_ in rows:
        later = sorted((t, u) for s, t, u, *_ in rows if s == session and t >= time and u)
        expected[session, time, user or "00000000", user or (later[0][1] if later else "00000000")] += 1
    assert got == expected


def test_sessions_load_once(spark):
    rows, path = events(7), scratch_path(spark, "sessions")
    first = load_session_searches(frame(spark, rows[:400]), match(spark), path).count()
    everything = load_session_searches(frame(spark, rows), match(spark), path).collect()
    again = load_session_searches(frame(spark, rows), match(spark), path).count()
    kept = [r for r in set(rows) if r[1] and r[3] != "?"]
    assert first < len(everything) == again == len(kept)
    assert {(r.keyword, r.keyword_slug, r.keyword_category) for r in everything} == {
        ("Dune", "dune", "Sci-Fi"), ("dun", "dun", "not_matched"), ("Up", "up", ""), (None, "none", "not_matched")}
    assert {r.date_key for r in everything} == {"20250301"}


def test_reformulations(spark):
    typed = [["dun", "?", "dun", None, "Dune", "dun"], ["DUN", "Up"], ["dun"], ["Up", "Dune"]]
    paths = spark.createDataFrame([(1, k, t) for k, t in enumerate(typed)], "session_id long, path_no int, keywords array<string>")
    got = sorted(tuple(r) for r in reformulations(paths, match(spark)).collect())
    assert got == [("dun", "t1", "Dune", "dune", 1, 3, 1 / 3), ("dun", "t2", "Up", "up", 1, 3, 1 / 3)]
