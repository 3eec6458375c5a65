"""Tokens, packing, languages, benchmark passages and quality measures."""
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from searchlake.llm.decontamination import find_benchmark_passages
from searchlake.llm.language import LanguageLabeller, fit_languages, label_languages
from searchlake.llm.packing import TokenIds, pack_documents, plan_sequences, tokenizer_path
from searchlake.llm.quality_rules import FEATURES, cover, decision_list, learn_rules, text_measures, with_features
from searchlake.llm.token_counts import count_tokens, ranked_pieces

ODD = [None, "", " ", "  two  blanks ", "tab\tand\n\nlines \n x", "<|endoftext|> it's <0x41>", "▁ a▁b", "日本語 😀 \x00",
       "é ²³ ½", "a" * 3000, "The same words. " * 700]


def test_token_counts_match_the_tokenizer(documents):
    pieces = ranked_pieces(tokenizer_path("piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram(pieces, 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    got = [r.n_tokens for r in count_tokens(documents(ODD)).orderBy("doc_id").collect()]
    assert got == [len(exact.encode(t or "", add_special_tokens=False).ids) for t in ODD]


def test_added_tokens_inside_texts_get_their_ids():
    exact = Tokenizer.from_file(tokenizer_path())
    texts = [*ODD, "one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|>b  <|endoftext|>", "<|endoftext |>"]
    got = TokenIds(tokenizer_path())(pa.array(texts))
    assert [ids.tolist() for ids in got] == [exact.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_is_a_round_trip(documents):
    exact = Tokenizer.from_file(tokenizer_path())
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(ODD * 5), length=64).collect():
        assert len(r.ids) == 4 * r.length
        texts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, t in enumerate(ODD * 5):
        parts = [ids for _, ids in sorted(texts[k])]
        assert sum(parts, []) == exact.encode(t or "", add_special_tokens=False).ids + [2]
        assert all(len(p) == 64 for p in parts[1:])
    for parts in map(sorted, sequences.values()):
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))
        assert parts[0][0] == 0 and sum(parts[-1]) <= 64
    assert pack_documents(documents([])).count() == 0


def test_plan_uses_every_piece_and_fills_gaps_with_two():
    counts = {7: 3, 6: 4, 5: 2, 2: 9, 1: 1}
    used = Counter()
    for lengths, times in plan_sequences(counts, 10):
        assert sum(lengths) <= 10
        for n in lengths:
            used[n] += times
    assert used == counts
    # 6 and 3 leave a gap of one; 3 makes way for two pieces of 2.
    assert plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == ([6, 2, 2], 1)


def test_languages(documents, spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    model = fit_languages(rows.where("doc_id % 5 <> 0"))
    held_out = rows.where("doc_id % 5 = 0")
    right = held_out.join(label_languages(held_out, model), "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.95
    got = label_languages(documents(ODD[:4] + ["123 ²³", "Привет"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and got[4].lang_pred == "und" and got[5].lang_pred != "und"
    assert label_languages(documents(["x"]), fit_languages(documents([]))).first().lang_pred == "und"


def test_mixed_text_is_labelled_as_by_trying_all():
    from itertools import product

    labeller = LanguageLabeller({"languages": ["a", "b"], "scripts": {}, "rows": {}, "scores": np.zeros((2, 2))}, 3.0)
    for seed in range(60):
        scores = -np.random.default_rng(seed).integers(0, 5, (8, 2)).astype(np.float32)
        value = lambda path: sum(scores[k, p] for k, p in enumerate(path)) - 3 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, product(range(2), repeat=8)))
        path = [k for k, a, b in labeller._viterbi(scores) for _ in range(a, b)]
        assert value(path) == best
        top = int(scores.sum(0).argmax())
        if labeller._uniform(scores, top):
            assert value([top] * 8) == best


def brute_hits(text, items, width=10):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = find(text), set(), set()
    for item, t in items:
        w = find(t)
        n = min(width, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == w[k:k + n]:
                    hit |= set(range(j, j + n))
                    found.add(item)
    return len(words), hit, sorted(found)


def test_benchmark_passages(documents, spark):
    items = [(1, " ".join(f"q{k}" for k in range(14))), (2, "Tiny item"), (3, None), (4, "!"), (5, "é1"), (2, "Tiny item"),
             (6, " ".join(f"q{k}" for k in range(3, 15)))]
    texts = ["x " + items[0][1].upper() + ", y", "a tiny-ITEM here", None, "", "é1 é1 x tiny", items[0][1][:30],
             "z " * 3000 + items[6][1], "q0 q1 " * 50]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000_000, 10):
        got = {r.doc_id: r for r in find_benchmark_passages(documents(texts), benchmark, block_words=block).collect()}
        for k, t in enumerate(texts):
            n, hit, found = brute_hits(t, items)
            assert (got[k].n_words, got[k]["items"]) == (n, found)
            assert {x for s in got[k].hits for x in range(s.start, s.stop)} == hit
            assert all(a.stop < b.start for a, b in zip(got[k].hits, got[k].hits[1:]))


def test_benchmark_passages_in_blocks_keep_rows_with_repeated_and_null_ids(spark):
    benchmark = spark.createDataFrame([(k, f"item{k} of the test") for k in range(9)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x item3 of the test"), (1, "item3 of the test item8 of the test"), (None, "item0 of the test"),
                                  (None, None)], "doc_id long, text string")
    for block in (1_000_000, 10):
        got = find_benchmark_passages(docs, benchmark, block_words=block).collect()
        assert sorted((r.doc_id or 0, r.n_words, [tuple(s) for s in r.hits], r["items"]) for r in got) == [
            (0, 0, [], []), (0, 4, [(0, 4)], [0]), (1, 5, [(1, 5)], [3]), (1, 8, [(0, 8)], [3, 8])]


def test_text_measures(documents):
    texts = [*ODD, "a b c a b c a b c d", "x\nx \nx\n\n\n x y z q x y z", "#$ %|<>&* A"]
    for r in text_measures(documents(texts)).collect():
        t = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = defaultdict(list)
        for k in range(len(w) - 2):
            windows[tuple(w[k:k + 3])].append(k)
        lines = [x for x in t.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len({x for v in windows.values() if len(v) > 1 for k in v for x in (k, k + 1, k + 2)})


def test_rules_find_thresholds(spark, documents):
    values = np.random.default_rng(1).random((900, len(FEATURES)))
    bad = (values[:, 0] > 0.7) & (values[:, 2] <= 0.5) | (values[:, 4] > 0.9)
    hit = np.zeros(900, bool)
    for rule in cover(values, bad):
        hit |= np.logical_and.reduce([c.holds(values) for c in rule])
    assert (hit == bad).mean() > 0.97
    assert cover(values[:0], bad[:0]) == [] and cover(values, np.zeros(900, bool)) == []
    measures = text_measures(documents(["plain words here"] * 40 + ["# $ % | <"] * 40 + [None]))
    labels = spark.createDataFrame([(k, int(k < 40)) for k in range(80)] + [(80, None)], "doc_id long, quality int")
    judged = with_features(measures).withColumn("rule", decision_list(learn_rules(measures, labels))).collect()
    assert all((r.rule is None) == (r.doc_id < 40) for r in judged if r.doc_id < 80)
    assert decision_list([]) is not None
