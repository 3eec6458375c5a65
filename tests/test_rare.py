"""Joins and de-duplication that leave most rows of a log where they are."""
import os
import time

from searchlake.operators.rare import join_keywords, split_shared
from searchlake.session import materialize


def test_common_and_other_keywords_find_their_row(spark):
    typed = ["up", "up", "up", "dune", "dune", None, "heat", "?"]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(typed)], "id int, keyword string")
    words = spark.createDataFrame([("up", "Up", 3), ("dune", "Dune", 2), (None, "None", 1), ("heat", "Heat", 1)],
                                  "_typed string, title string, _n long")
    expected = [(0, "up", "Up"), (1, "up", "Up"), (2, "up", "Up"), (3, "dune", "Dune"), (4, "dune", "Dune"), (5, None, "None"),
                (6, "heat", "Heat")]
    for common in (1, 2, 100):
        assert sorted(map(tuple, join_keywords(rows, words, "keyword", common).collect())) == expected


def test_rows_that_may_repeat_are_kept_apart(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1), *((f"c{i}", i) for i in range(500))]
    single, shared = split_shared(spark.createDataFrame(rows, "id string, n int"), ["id"])
    single, shared = [tuple(r) for r in single.collect()], [tuple(r) for r in shared.collect()]
    assert sorted(map(str, single + shared)) == sorted(map(str, rows))
    assert not {i for i, _ in single} & {"a", None}
    assert len(shared) < 50


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return sum(f.endswith(".data") for d in folders for _, _, files in os.walk(d) for f in files)

    before = shuffled()
    stored = materialize(spark.range(5000).selectExpr("id % 1000 as k").repartition(4, "k"))
    deadline = time.time() + 20  # files are removed in the background
    while shuffled() > before and time.time() < deadline:
        time.sleep(0.2)
    assert shuffled() <= before
    assert stored.count() == 5000
