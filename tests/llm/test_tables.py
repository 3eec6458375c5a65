"""URL filter, sharding, tool calls and the stages of the pipeline."""
import json
import zlib
from collections import defaultdict

from searchlake.llm.sharding import shard_documents
from searchlake.llm.tool_calls import canonical_json, format_tool_chats, problems
from searchlake.llm.url_filter import Rule, filter_urls

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]


def test_url_filter(spark):
    urls = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "https://my-example.com/de/": ("my-example.com", "/de/", None, "allow"),
        "https://www.example.com/de/1": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "https://www.bad.org/p/?utm_source=x&b=1&a=2#f": ("www.bad.org", "/p/", None, "block"),
        "https://bad.org/q": ("bad.org", "/q", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "b") for k, u in enumerate(urls)] * 2, "page_id long, url string, block string")
    listed = spark.createDataFrame([("http://bad.org/p?a=2&b=1",), (None,), ("http://example.net/en/x",)], "url string")
    got = filter_urls(pages, RULES, listed).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == list(urls.values())[r.page_id]
    assert filter_urls(pages, [], listed.limit(0)).where("verdict = 'block'").count() == 0


def test_shards(documents):
    texts = [None, "", "é", *["hot text"] * 300, *[f"text {k} " * (k % 37) for k in range(600)], "long " * 3000]
    shards, groups = defaultdict(list), defaultdict(set)
    for r in shard_documents(documents(texts), 6).collect():
        t = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(t) + 8, zlib.crc32(t))
        shards[r.shard].append(r)
        groups[t].add(r.shard)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert len(sizes) == 6 and max(sizes) < 1.02 * min(sizes)
    assert [t for t, s in groups.items() if len(s) > 1] == [b"hot text"]  # a third of all rows fit no single shard
    assert shard_documents(documents([]), 6).count() == 0


def call(i, name="add", **arguments):
    return (i, name, json.dumps(arguments))


def test_tool_chats(spark):
    # Made-up chats: calls out of order, without results, in a circle, and results without calls.
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    messages = spark.createDataFrame([
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None, [call("b", a={"$result": "a"}), call("a", b=1, a=2), call("c", a={"$result": "b"})], None),
        (1, 2, "tool", "3", None, "a"), (1, 3, "tool", "4", None, "b"), (1, 4, "tool", "5", None, "b"),
        (1, 5, "tool", "?", None, "zz"),
        (2, 0, "assistant", "x", [call("p", a={"$result": "q"}), call("q", a={"$result": "p"}), call("r", "no", a="t")], None),
        (2, 1, None, None, None, None),
    ], "conv_id long, turn long, role string, text string, "
       "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    rows = format_tool_chats(messages, schemas).collect()
    calls = {r.call_id: r for r in rows if r.kind == "call"}
    assert [calls[k].step for k in "abc"] == [1, 2, 3] and len(rows) == 4 + 7 + 1
    assert calls["a"].problems == [] and json.loads(json.loads(calls["a"].json)["arguments"]) == {"a": 2, "b": 1}
    assert calls["b"].problems == ["repeated result"] and json.loads(calls["b"].json)["result"] == "4"
    assert calls["c"].problems == ["no result"] and calls["zz"].problems == ["result without a call"]
    assert "circular use" in calls["p"].problems and "name: no such tool" in calls["r"].problems


def test_tool_chats_keep_every_call_and_result(spark):
    # Made-up chats that number calls anew each turn, leave identifiers out, repeat rows and hold bad numbers.
    schemas = {"add": {"type": "object", "properties": {"a": {"type": ["integer", "null"]}}}}
    bad = [("n", "add", '{"a": 1e999}'), ("", "add", '{"a": NaN}'), (None, "add", '{"a": "\\ud800"}'), ("n", None, None)]
    messages = spark.createDataFrame([
        (1, 0, "assistant", None, [call("c0", a=1)], None), (1, 1, "tool", "one", None, "c0"),
        (1, 2, "assistant", None, [call("c0", a=2), call("c1", a={"$result": "c0"})], None), (1, 3, "tool", "two", None, "c0"),
        (1, 4, "tool", "three", None, None), (None, 0, "assistant", None, bad, None), (None, 1, "tool", "four", None, "n"),
        (2, 0, "assistant", None, [call("x", a=None)], None), (2, 0, "assistant", None, [call("x", a=None)], None),
    ], "conv_id long, turn long, role string, text string, "
       "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    rows = [r for r in format_tool_chats(messages, schemas).collect() if r.kind != "message"]
    assert len(rows) == 3 + 1 + 4 + 2
    results = {(r.conv_id, r.turn, r.call_id): json.loads(r.json).get("result") for r in rows if r.conv_id == 1}
    assert results == {(1, 0, "c0"): "one", (1, 2, "c0"): "two", (1, 2, "c1"): None, (1, 4, None): "three"}
    assert [r.step for r in rows if r.call_id == "c1"] == [2]
    lost = [r for r in rows if r.conv_id is None]
    assert sum("arguments: not JSON" in r.problems for r in lost) == 3
    assert [json.loads(r.json)["result"] for r in lost if "no result" not in r.problems] == ["four"]
    assert all(r.problems == ["no result", "repeated call id"] for r in rows if r.conv_id == 2)
    assert format_tool_chats(messages.limit(0), schemas).count() == 0


def test_schema_problems_and_canonical_json():
    schema = {"type": "object", "additionalProperties": False, "required": ["n"],
              "properties": {"n": {"type": "number"}, "l": {"type": "array", "items": {"enum": ["x", "y"]}}}}
    assert problems({"n": 1.5, "l": ["x"]}, schema) == []
    assert problems({"l": ["z"], "m": 0}, schema) == [
        "arguments.n: missing", "arguments.l[0]: not one of the choices", "arguments.m: unknown"]
    assert problems([1], schema) == ["arguments: not of type object"]
    assert canonical_json({"b": "é", "a": [1, None]}) == '{"a":[1,null],"b":"é"}'


def test_pipeline_stages(documents, spark, tmp_dir):
    import corpus_pipeline

    item = " ".join(f"q{k}" for k in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    base, passage = " ".join(f"a{k}" for k in range(200)), " ".join(f"p{k}" for k in range(60))
    rest = " ".join(f"r{k}" for k in range(40))
    texts = [base, base + " more", None, "123", f"start of it {item} end of it", passage + " one", f"three {passage} {rest}"]
    docs = documents(texts, langs={0: "en", 4: "en"})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_dir)
        assert docs.columns == documents([]).columns
    assert {r.doc_id: " ".join(r.text.split()) for r in docs.collect()} == {
        0: base, 4: "start of it end of it", 5: texts[5], 6: "three " + rest}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tmp_dir).count() == 4


def test_benchmark_passages_leave_rows_with_repeated_and_null_ids(documents, spark, tmp_dir):
    import corpus_pipeline

    item = " ".join(f"q{k}" for k in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").coalesce(1).write.parquet(f"{tmp_dir}/benchmark.parquet")
    rows = [(5, f"loaded twice {item} end"), (5, f"loaded twice {item} end"), (None, f"no id {item} here"),
            (None, f"another one {item} without"), (7, f"one text {item} of seven"), (7, "other text of seven")]
    docs = spark.createDataFrame([(i, t, None, None, 0, "k") for i, t in rows], documents([]).schema).coalesce(1)
    cut = corpus_pipeline.cut_benchmark_passages(spark, docs, tmp_dir)
    assert cut.columns == docs.columns
    assert sorted((r.doc_id or 0, " ".join(r.text.split())) for r in cut.collect()) == [
        (0, "another one without"), (0, "no id here"), (5, "loaded twice end"), (5, "loaded twice end"),
        (7, "one text of seven"), (7, "other text of seven")]


def test_near_duplicates_with_repeated_and_null_ids(documents, spark, tmp_dir):
    import corpus_pipeline

    rows = [(5, "a text loaded twice over"), (5, "a text loaded twice over"), (None, "no id at all here"),
            (None, "no id at all here"), (7, "one text of number seven"), (7, "other text of number seven")]
    docs = spark.createDataFrame([(i, t, None, None, 0, "k") for i, t in rows], documents([]).schema).coalesce(1)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tmp_dir)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, rows[2][1]), (5, rows[0][1]), (7, rows[4][1]), (7, rows[5][1])]
