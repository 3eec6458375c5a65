import json

from searchlake import schemas
from searchlake.operators import profiling, quality
from searchlake.sources.catalog_pages import catalog_from_pages, refresh_catalog


def test_reconcile_rows_finds_missing_and_extra_repeats(spark):
    src = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "k string, v int")
    dst = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    got = sorted(tuple(r) for r in quality.reconcile_rows(src, dst, ["k", "v"]).collect())
    assert got == [("extra", "b", 3), ("missing", "a", 1)]


def test_checks_catch_planted_faults(spark):
    base = spark.createDataFrame([("e1", "plan"), ("e1", "Plan"), ("e2", None), (None, "guest")],
                                 "event_id string, user_state_at_search string")
    dup = quality.check_unique(base, "event_id").collect()
    assert [(r.event_id, r.occurrences) for r in dup] == [("e1", 2)]
    bad = quality.check_accepted_values({"m": base}, "user_state_at_search").collect()
    assert [(r.mart, r.value, r.rows) for r in bad] == [("m", "Plan", 1)]
    nulls = {r.column_name: r.null_count for r in
             quality.check_not_null({"m": (base, ["event_id", "user_state_at_search"])}).collect()}
    assert nulls == {"event_id": 1, "user_state_at_search": 1}
    fact = spark.createDataFrame([(1,), (9,), (None,)], "k int")
    dim = spark.createDataFrame([(1,)], "k int")
    refs = quality.check_references(fact, [("k", dim, "k")]).collect()
    assert [(r.key_value, r.rows) for r in refs] == [("9", 1)]


def test_duplicate_ids_are_found_without_moving_whole_rows(spark):
    rows = [("a", "x", ["p"]), ("a", "x", ["p"]), ("b", "x", ["p"]), ("b", None, ["p"]), ("b", "x", ["p", None]), ("c", "x", None),
            (None, "x", None), (None, "x", None)]
    log = spark.createDataFrame([tuple({"eventid": e, "keyword": k, "userPlansMap": p}.get(n) for n in schemas.SEARCH_LOG.names)
                                 for e, k, p in rows], schemas.SEARCH_LOG)
    found = profiling.duplicate_event_ids(log)
    assert sorted(map(tuple, found.collect())) == [("a", 2, 1, False), ("b", 3, 3, True)]
    moved = found._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert len(moved) == 2 and "userPlansMap" not in moved[0]


def test_malformed_plan_items(spark):
    log = spark.createDataFrame([("20250301", "e1", "u", ["broken", ":x", "Max:", "a:b:c", "VIP:direct", None])],
                                "log_date string, eventid string, user_id string, userPlansMap array<string>")
    got = [(r.item, r.reason) for r in profiling.malformed_plan_entries(log).collect()]
    assert got == [("broken", "no_separator"), (":x", "empty_name"), ("Max:", "empty_type"),
                   ("a:b:c", "extra_pieces"), (None, "no_separator")]


def page(batch, n, items):
    return (n, batch, n, None, json.dumps({"status": "ok", "result": {"page": n, "items": items}}))


def test_catalog_from_pages_and_merge(spark):
    # Made-up crawl pages for the test.
    p1 = [{"_id": "a", "title": "Alpha", "slug": "alpha", "rating": 7.0, "runtime": 90,
           "overview": " line\nnext ", "origin_country": ["VN", "KR"], "genres": [{"name": "Drama"}, {}]},
          {"_id": "b", "title": "Beta", "overview": None}, {"title": "no id"}]
    p2 = [{"_id": "a", "title": "Alpha again"}]
    p3 = [{"_id": "b", "title": "Beta v2", "slug": "beta"}]
    pages = spark.createDataFrame([page(1, 1, p1), page(1, 2, p2), page(2, 3, p3), page(2, 4, [])],
                                  "page_id long, crawl_batch int, page int, fetched_at timestamp, body string")
    flat = {(r.crawl_batch, r._id): r for r in catalog_from_pages(pages).collect()}
    assert set(flat) == {(1, "a"), (1, "b"), (2, "b")}
    a = flat[(1, "a")]
    assert (a.title, a.rating, a.runtime, a.overview, a.origin_country, a.genres) == \
        ("Alpha", "7.0", "90", "line next", "VN, KR", "Drama, ")
    assert flat[(1, "b")].overview == "" and flat[(1, "b")].slug == ""
    stored = spark.createDataFrame([("b", "Old B", "old-b") + ("",) * 9, ("z", "Zed", "zed") + ("",) * 9],
                                   ", ".join(f"{c} string" for c in
                                             ["_id", "title", "slug", "original_title", "release_date", "status",
                                              "quality", "rating", "runtime", "overview", "origin_country",
                                              "genres"]))
    merged = {r._id: r.title for r in refresh_catalog(stored, pages).collect()}
    assert merged == {"a": "Alpha", "b": "Beta v2", "z": "Zed"}


def test_heat_map_pivot_matches_long_form(spark):
    from searchlake.operators.reports import SLOTS, slot_category, slot_category_pivot

    cat = spark.createDataFrame([("Night", "Drama"), ("Night", "Drama"), ("Morning", "War"), ("Evening", "")],
                                "time_slot string, category string")
    wide = {r.category: r for r in slot_category_pivot(cat).collect()}
    for r in slot_category(cat).collect():
        assert wide[r.category][r.time_slot] == r.searches
    assert sum(wide["Drama"][s] for s in SLOTS) == 2 and wide["War"]["Night"] == 0
