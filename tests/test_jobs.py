"""Jobs over a folder: laws between their results, and inputs that change within a session."""
import os
import shutil

from pyspark.sql import functions as F

from searchlake.plans import jobs


def test_plan_churn_counts_every_spell(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    bridge = jobs.bridge_user_plan_load(spark, root)
    total = jobs.plan_churn_monthly(spark, root).agg(F.sum("opened"), F.sum("closed")).first()
    assert tuple(total) == (bridge.count(), bridge.where("last_effective_date is not null").count())


def test_correction_pairs_agree_with_the_match_rate(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    pairs = jobs.keyword_correction_pairs(spark, root)
    matched = jobs.match_rate_daily(spark, root).agg(F.sum("matched")).first()[0]
    assert pairs.where("matched").agg(F.sum("searches")).first()[0] == matched
    rows = [(-r.searches, r.keyword_slug) for r in pairs.collect()]
    assert rows == sorted(rows)


def test_genre_reports_do_not_store_the_genre_mart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    jobs.clear_cache()
    searches = jobs.category_frequency(spark, root).agg(F.sum("searches")).first()[0]
    assert "mart_search_category" not in vars(jobs.star(spark, root))
    assert searches == jobs.mart_search_category(spark, root).count() > 0


def test_changed_input_gives_new_results(spark, data_dir, tmp_dir):
    root = os.path.join(tmp_dir, "tables")
    os.mkdir(root)
    for name in os.listdir(os.path.join(data_dir, "sf0.001")):
        os.symlink(os.path.join(data_dir, "sf0.001", name), os.path.join(root, name))
    before = jobs.input_state(spark, root)
    assert jobs.input_state(spark, root) == before
    shutil.copy(os.path.join(data_dir, "sf0.001", "title_catalog.parquet"), os.path.join(root, "more.parquet"))
    assert jobs.input_state(spark, root) != before
