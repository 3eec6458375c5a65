from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from searchlake.llm.alignment import align_tokens, weigh_links
from searchlake.llm.packing import tokenizer_path
from searchlake.session import materialize

TEXTS = ["The unaligned naïveté of tokenizers, e.g. hypersegmentation.", None, "", " ", "  two  blanks  ", "\n", "a \n b\n",
         "a changed ▁ mark", "<|endoftext|> and <s> are plain text here", "日本語のテキスト 漢字 漢字", "tab\t end ", "nul\0 \x1c x",
         "again again again", "again again again", "word" * 3000, "The unaligned naïveté"]


@pytest.fixture(scope="module")
def files():
    return tokenizer_path(), tokenizer_path("piece_bpe_32k.model")


def tokens(text, byte_file, piece_file):
    """Ids and byte ranges under both tokenizers, straight from their libraries."""
    first, second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    visible = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    visible |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible.values())}
    a = [(k, bytes(visible[c] for c in first.id_to_token(k))) for k in first.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(k, second.id_to_piece(k)) for k in second.encode(text)]
    b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()) for k, p in pieces]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return [], []
    out = []
    for side in (a, b):
        at, places = 0, []
        for k, token in side:
            places.append((k, at, at + len(token)))
            at += len(token)
        out.append(places)
    return out


def test_alignment_equals_brute_force(spark, documents, files):
    expected, count = {}, Counter()
    for doc_id, text in enumerate(TEXTS):
        a, b = tokens(text, *files) if text else ([], [])
        groups, left, right = [], [], []
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            left, right = ([str(k) for k, _, e in side if start < e <= end] for side in (a, b)
                           for start in [groups[-1][1] if groups else 0])
            groups.append((",".join(left) + "|" + ",".join(right), end))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] if len(a) < 1000 else \
            [(i, j) for i, s, e in a for j, t, f in b[max(0, s // 5 - 9):] if s < f and t < e]
        count.update(links)
        expected[doc_id] = (len(a), len(b), len(groups), links, "".join(g + ";" for g, _ in groups))
    most = Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    rows = weigh_links(materialize(align_tokens(documents(TEXTS).repartition(3), *files))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        n_a, n_b, n_groups, links, groups = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.alignment) == (n_a, n_b, n_groups, len(links), groups), TEXTS[r.doc_id]
        assert r.count_sum == sum(count[p] for p in links)
        assert r.n_best == sum(count[p] == most[p[1]] for p in links)


def test_no_documents_and_null_ids(spark, documents, files):
    assert weigh_links(materialize(align_tokens(documents([]), *files))).count() == 0
    rows = align_tokens(spark.createDataFrame([(None, "a b"), (None, "a b"), (None, None)], "doc_id long, text string"), *files)
    assert sorted((r.doc_id, r.n_a) for r in rows.collect()) == [(None, 0), (None, 2), (None, 2)]
