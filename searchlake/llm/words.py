"""Words, word shingles and their hashes, shared by the corpus operators.

Words are runs of bytes that are no ASCII white space, with A-Z lower-cased.
Hashes have 64 bits, so two different shingles of a pair of documents are taken
for equal with a chance of about 1 in 10^13 for texts of a thousand words.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from searchlake.llm.bloom import mark_possible
from searchlake.session import materialize

#: A word of a text.
WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
#: Entries a task keeps of values computed per distinct word.
MEMO_WORDS = 400_000

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Memo(dict):
    """Values of a function, kept for at most ``limit`` arguments at a time."""

    def __init__(self, function: Callable, limit: int = MEMO_WORDS):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word of ``text``."""
    words = text.lower().split() if text else []
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


_KEPT: dict = {}


def keep_one(name: str, make: Callable):
    """What ``make`` returned for ``name``, kept from task to task; another name takes its place.

    A worker process thus holds one large lookup table at a time.
    """
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = make()
    return _KEPT[name]


def returns_memory(task: Callable) -> Callable:
    """``task`` over Arrow batches, after which its worker gives the memory it no longer uses back to the system.

    Workers live on between tasks, and an executor has more of them than cores.
    """
    @wraps(task)
    def run(batches):
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the C library of Linux has it
            trim(0)

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (two multiply-and-shift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the windows of ``size`` words in order; of fewer words, the whole sequence is one."""
    n = len(words)
    if n == 0:
        return words
    width = min(n, size)
    out = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        out += words[k:n - width + 1 + k] * _MULTIPLIERS[k]
    return mix(out + np.uint64(width))


def min_hashes(items: np.ndarray, count: int, first: int = 16) -> np.ndarray:
    """Minima of ``count`` hash functions over a non-empty set of hashed items."""
    out = np.empty(count, np.uint64)
    for k in range(count):
        out[k] = (items * _MULTIPLIERS[first + k]).min()
    return out


def cut_words(text: str, spans: list[tuple[int, int]], word: str = WORD) -> str:
    """``text`` without the words in ``spans`` (sorted, apart) and without what stands between them."""
    places = [m.span() for m in re.finditer(word, text)]
    out, at = [], 0
    for start, stop in spans:
        out.append(text[at:places[start][0]])
        at = places[stop - 1][1]
    return "".join([*out, text[at:]])


def join_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def remove_spans(docs: DataFrame, spans: DataFrame, word: str = WORD) -> DataFrame:
    """``docs`` with the words of ``spans (doc_id, spans)`` cut out of ``text``; all other columns stay.

    ``spans`` has one row per document, with an array of ``{start, stop}`` that
    count matches of ``word``. Documents that lose all their words are left out.
    """
    @returns_memory
    def cut(batches):
        for batch in batches:
            spans, texts = batch.column("_spans").to_pylist(), batch.column("text").to_pylist()
            texts = [cut_words(t, join_spans([(s["start"], s["stop"]) for s in found]), word) if found and t else t
                     for t, found in zip(texts, spans)]
            left = [not found or bool(t and re.search(word, t)) for t, found in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in docs_columns],
                names=docs_columns).filter(pa.array(left, pa.bool_()))

    docs_columns = docs.columns
    spans = materialize(spans.select("doc_id", F.col("spans").alias("_spans")), "spans")
    marked = mark_possible(docs, "doc_id", spans.select("doc_id"))
    changed = (marked.where("_possible").join(spans, "doc_id", "left").select(*docs_columns, "_spans")
               .mapInArrow(cut, docs.schema))
    return marked.where("not _possible").select(*docs_columns).union(changed)
