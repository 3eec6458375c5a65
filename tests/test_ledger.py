"""Surrogate keys from the ledger: laws over days, and loads that are repeated, late or broken off."""
import os

import pytest
from pyspark.sql import functions as F

from searchlake.operators.ledger import KeyLedger
from searchlake.plans import jobs
from searchlake.plans.daily import Warehouse, load_days
from searchlake.session import scratch_path
from searchlake.sources.tables import read_table


def issue(ledger, rows):
    members = ledger.spark.createDataFrame(rows, "day string, name string, kind string")
    return {(r.name, r.kind): r.k for r in ledger.issue("things", members, "day", ["name", "kind"], "k").collect()}


def test_members_keep_their_keys(spark):
    ledger = KeyLedger(spark, scratch_path(spark, "ledger"))
    ledger.open("things", 10)
    ledger.open("things", 99)  # known already, so this changes nothing
    first = issue(ledger, [("d2", "b", "x"), ("d1", "z", None), ("d2", "a", "x"), ("d1", None, "x")])
    assert first == {("z", None): 11, (None, "x"): 12, ("a", "x"): 13, ("b", "x"): 14}
    assert issue(ledger, [("d2", "b", "x"), ("d1", "z", None)]) == {("b", "x"): 14, ("z", None): 11}
    late = issue(ledger, [("d1", "z", None), ("d1", "c", "x"), ("d2", "a", "x")])
    assert late == {("z", None): 11, ("c", "x"): 15, ("a", "x"): 13}
    assert issue(ledger, []) == {}
    assert ledger.marks().first()["current_max"] == 15
    days = spark.createDataFrame([("d0",), ("d1",), ("d2",), ("d2",)], "log_date string")
    got = sorted(map(tuple, ledger.daily(days, ["things", "others"]).where("entity_name = 'things'").collect()))
    assert got == [("d0", "things", 0, None, None, 10), ("d1", "things", 3, 11, 15, 15), ("d2", "things", 2, 13, 14, 15)]


def test_a_load_that_broke_off_finds_its_range_again(spark, monkeypatch):
    ledger = KeyLedger(spark, scratch_path(spark, "ledger"))
    from searchlake.operators import ledger as module

    write = module.table_append

    def stopped(frame, path, partition_by=None):
        if "/keys/" in path:
            raise RuntimeError("stopped")
        write(frame, path, partition_by)

    monkeypatch.setattr(module, "table_append", stopped)
    with pytest.raises(RuntimeError):
        issue(ledger, [("d1", "a", "x"), ("d1", "b", "x")])
    monkeypatch.setattr(module, "table_append", write)
    assert issue(ledger, [("d1", "a", "x"), ("d1", "b", "x")]) == {("a", "x"): 1, ("b", "x"): 2}
    assert ledger.ranges().count() == 1


def test_ledger_of_all_loads(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = jobs.surrogate_key_ledger(spark, root).orderBy("entity_name", "log_date").collect()
    days = read_table(spark, root, "search_log").select("log_date").distinct().count()
    assert len(rows) == 5 * days
    tables = {"dim_category": jobs.dim_category_load, "dim_platform": jobs.dim_platform_load, "dim_network": jobs.dim_network_load,
              "dim_subscription": jobs.dim_subscription_load, "bridge_user_plan": jobs.bridge_user_plan_load}
    marks = {r.entity_name: r.current_max for r in jobs.key_registry_state(spark, root).collect()}
    priors = {"dim_subscription": "prior_subscriptions", "bridge_user_plan": "prior_plan_spells"}
    for name, load in tables.items():
        table = load(spark, root)
        old = read_table(spark, root, priors[name]) if name in priors else table.limit(0)
        mark = old.agg(F.max(old.columns[0] if name in priors else table.columns[0])).first()[0] or 0
        issued = 0
        for r in (r for r in rows if r.entity_name == name):
            assert (r.first_key, r.last_key) == ((mark + 1, mark + r.issued) if r.issued else (None, None))
            mark, issued = mark + r.issued, issued + r.issued
            assert r.current_max == mark
        assert (mark, issued) == (marks[name], table.count() - old.count())
        assert table.agg(F.max(table.columns[0])).first()[0] == mark


def test_late_and_repeated_days_change_no_key(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log = read_table(spark, root, "search_log")
    days = sorted(r[0] for r in log.select("log_date").distinct().collect())[:3]
    wh = Warehouse(spark, root, scratch_path(spark, "ledger_wh"))

    def keys():
        spells = wh.read_state("bridge_user_plan").select("user_id", "subscription_key", "first_effective_date", "user_plan_key")
        networks = wh.read_state("dim_network").select("proxy_isp", "network_type", F.lit(0), "network_key")
        return {tuple(r)[:3]: r[3] for r in [*spells.collect(), *networks.collect()]}

    load_days(wh, days[1:])
    before = keys()
    load_days(wh, [days[1]])
    assert keys() == before
    load_days(wh, [days[0]])
    after = keys()
    assert all(after[k] == v for k, v in before.items() if k in after) and len(after) > len(before) / 2
    spells = wh.read_state("bridge_user_plan")
    assert spells.count() == spells.select("user_plan_key").distinct().count()
