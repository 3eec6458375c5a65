"""Near duplicates, repeated passages and components against brute force."""
import random
import re
from itertools import combinations

import numpy as np

from searchlake.llm.components import connected_components
from searchlake.llm.near_duplicates import COUNTERS, near_duplicate_groups, prefix_keys
from searchlake.llm.repeated_passages import compact_windows, repeated_passages, window_spans
from searchlake.llm.words import WORD, cut_words, join_spans, remove_spans


def text(seed, words=120):
    return " ".join(random.Random(seed).choices([f"w{k}" for k in range(3000)], k=words))


def edited(base, *places):
    words = base.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def shingles(t):
    w = re.findall(WORD, (t or "").lower())
    n = min(5, len(w))
    return {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()


def brute_groups(texts, percent=85):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return [(k, len(s), root[k], root[k] == k) for k, s in enumerate(sets)]


def test_near_duplicate_groups(documents):
    base, other = text(1), text(2)
    # Edits far from each other link to the base only; the last three differ much from it but not among themselves.
    star = [edited(base, k) for k in range(3, 110, 9)] + [edited(base, k, 119 - k) for k in range(0, 40, 6)]
    apart = edited(base, 10, 30, 50, 70, 90)
    odd = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "a b c d e f"]
    texts = odd + star + [base, base.upper(), other, apart, edited(apart, 110), apart + " more", text(3, 5000)] + [base] * 20
    random.Random(5).shuffle(texts)
    got = near_duplicate_groups(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == brute_groups(texts)


def test_near_duplicates_of_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_prefix_keys_meet_for_every_similar_pair():
    rng, rarity = np.random.default_rng(3), np.zeros(COUNTERS, np.int64)
    for _ in range(300):
        n = int(rng.integers(1, 80))
        a = rng.integers(0, 2**63, n, dtype=np.uint64)
        b = np.concatenate([a[:n - int(rng.integers(0, n // 8 + 1))],
                            rng.integers(0, 2**63, int(rng.integers(0, n // 8 + 1)), dtype=np.uint64)])
        small, large = sorted((a, b), key=len)
        if len(np.intersect1d(a, b)) >= 0.85 * len(np.union1d(a, b)):
            assert np.isin(prefix_keys(small, rarity, 0.85)[0], prefix_keys(large, rarity, 0.85)[1]).any()


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (301, 300)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)} | {300: 300, 301: 300}


def test_compact_windows_cover_every_stretch():
    values = np.random.default_rng(1).permutation(60)
    windows = compact_windows(values, 10)
    for i in range(60):
        for j in range(i + 10, 61):
            centre = i + values[i:j].argmin()
            assert sum(s <= i and j <= e and c == centre for s, c, e in windows) == 1


def test_windows_of_several_series_stay_apart():
    values, centres = np.array([5, 3, 3, 9, 1, 2]), np.array([0, 4, 6, 2, 5, 1])
    starts, stops = window_spans(values, centres, np.array([0, 0, 0, 1, 1, 2]), np.array([8, 8, 8, 7, 7, 3]))
    assert starts.tolist() == [0, 0, 0, 0, 0, 0] and stops.tolist() == [4, 8, 8, 5, 7, 3]


def test_repeated_passages(documents):
    passage, near = text(10, 60), edited(text(11, 110), 50)
    texts = [text(20) + " " + passage + " " + text(21), passage.upper() + " " + text(22), text(23), None, "", "short",
             text(11, 110), text(24) + "\n" + near, text(25) + " " + text(10, 60)[:150], text(26, 6000) + " " + passage]
    docs = documents(texts)
    got = {(r.doc_id, r.first_id, r.start, r.stop) for r in repeated_passages(docs).collect()}
    assert got == {(1, 0, 0, 60), (9, 0, 6000, 6060), (7, 6, 120, 230)}
    spans = repeated_passages(docs).selectExpr("doc_id", "array(struct(start, stop)) as spans")
    cut = {r.doc_id: r for r in remove_spans(docs, spans).collect()}
    assert cut[7].text.split() == text(24).split() and cut[0].text == texts[0] and cut[3].text is None
    assert cut[7].key == "k" and repeated_passages(documents([])).count() == 0


def test_repeated_passages_made_of_common_lines(documents):
    # The first documents have one line each; later ones share two lines in a row, exactly or with an edit.
    lines = [text(100 + k, 45) for k in range(24)]
    passages = [f"{a} {b}" for a, b in zip(lines[::2], lines[1::2])]
    texts = [f"{text(200 + k)} {line} {text(300 + k)}" for k, line in enumerate(lines)]
    texts += [f"{text(400 + k)} {p}" for k, p in enumerate(passages)]
    texts += [f"{edited(p, 45) if k % 3 == 0 else p} {text(500 + k)}" for k, p in enumerate(passages)]
    found = {r.doc_id: (r.start, r.stop, r.first_id) for r in repeated_passages(documents(texts)).collect()}
    assert found == {36 + k: (0, 90, 24 + k) for k in range(12)}


def test_passages_of_one_word_and_all_exact_repeats(documents):
    # Documents share stretches of 50 words, some of one word or one phrase over and over.
    rng = random.Random(8)
    stretches = [text(600 + k, 50) for k in range(8)] + [" ".join(["again"] * 70), " ".join(["buy", "now", "here"] * 30)]
    texts = [f"{text(700 + k, rng.randrange(60))} {rng.choice(stretches)} {text(800 + k, rng.randrange(60))}" for k in range(40)]
    words = [t.split() for t in texts]
    held = [{tuple(w[j:j + 50]) for j in range(len(w) - 49)} for w in words]
    repeats = {k for k in range(40) if any(held[k] & held[j] for j in range(k))}
    found = repeated_passages(documents(texts)).collect()
    assert {r.doc_id for r in found} == repeats
    assert all(r.stop - r.start >= 50 for r in found)


def test_cutting_words():
    assert join_spans([(5, 7), (0, 2), (2, 3)]) == [(0, 3), (5, 7)]
    assert cut_words("a  b\nc d e", [(1, 3)]) == "a   d e"
