"""Find benchmark passages in training documents.

The word windows of all benchmark items form a hash set that every task holds;
documents are scanned once against it. A set beyond ``BLOCK_WORDS`` is split into
blocks of items, so what a task holds is bounded whatever the benchmark's size. Each
block has a pass of its own, in which every document carries what was found so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.session import materialize

WINDOW_WORDS = 10
#: Words of benchmark items held by a task at a time (about 250 MB).
BLOCK_WORDS = 1_000_000

#: A word of a text, before A-Z are lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def content_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


class _Vocabulary(dict):
    """Numbers of words from 1; 0 for any other word."""

    def __missing__(self, word):
        return 0


class WindowSet:
    """The word windows of benchmark items and the items that hold each."""

    def __init__(self, items: list[tuple[int, bytes]], width: int = WINDOW_WORDS):
        self.vocabulary = _Vocabulary()
        self.windows: dict[int, dict[bytes, set]] = {}
        for item_id, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in content_words(text)],
                           np.int32)
            if n := min(len(ids), width):
                held = self.windows.setdefault(n, {})
                for k in range(len(ids) - n + 1):
                    held.setdefault(ids[k:k + n].tobytes(), set()).add(item_id)
        pairs = {w[:8] for n, held in self.windows.items() if n > 1 for w in held}
        self.starts = np.sort(np.frombuffer(b"".join(pairs), np.int64))

    def scan(self, text: bytes | None) -> tuple[int, np.ndarray, set]:
        """Number of words, positions of words inside a window, and the items found."""
        words = content_words(text)
        ids = np.fromiter(map(self.vocabulary.__getitem__, words), np.int32, len(words))
        hit, items = np.zeros(len(ids), bool), set()
        if len(ids) > 1 and len(self.starts):
            pairs = ids[:-1].astype(np.int64) | (ids[1:].astype(np.int64) << 32)
            known = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
            at = np.minimum(np.searchsorted(self.starts, pairs[known]), len(self.starts) - 1)
            known = known[self.starts[at] == pairs[known]]
        else:
            known = np.empty(0, np.int64)
        unknown_before = np.concatenate([[0], np.cumsum(ids == 0)])
        for n, held in self.windows.items():
            starts = known if n > 1 else np.flatnonzero(ids)
            starts = starts[starts + n <= len(ids)]
            starts = starts[unknown_before[starts + n] == unknown_before[starts]]
            for k in starts.tolist():
                if found := held.get(ids[k:k + n].tobytes()):
                    hit[k:k + n] = True
                    items |= found
        return len(ids), np.flatnonzero(hit), items


def _blocks(benchmark: DataFrame, most: int) -> list[DataFrame]:
    """``benchmark`` in parts of about ``most`` words, by a hash of the item."""
    words = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(words // (2 * most)) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [benchmark.where(part == k) for k in range(parts)] if parts > 1 else [benchmark]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                            block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, n_words, hits, items)`` for each row of ``docs (doc_id, text)``.

    ``hits`` has the spans ``{start, stop}`` of words inside any occurrence of a
    window of ``width`` consecutive words of an item of ``benchmark (item_id,
    text)``; an item of fewer words is one window. ``items`` has the ids of the
    items found, in order. Null texts and texts without words hold nothing, and
    so do items without words or without an id.
    """
    parts = _blocks(benchmark.where("item_id is not null and text is not null"), block_words)
    found = "hits array<struct<start:int,stop:int>>, items array<long>"
    span = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    rows = docs.select("doc_id", F.col("text").cast("binary"), F.array().cast("array<struct<start:int,stop:int>>").alias("hits"),
                       F.array().cast("array<long>").alias("items"))
    for part in parts:
        items = [(r[0], bytes(r[1])) for r in part.select("item_id", F.col("text").cast("binary")).distinct().collect()]
        held, last = docs.sparkSession.sparkContext.broadcast(items), part is parts[-1]

        def scan(batches, held=held, last=last):
            windows = WindowSet(held.value, width)
            for batch in batches:
                sizes, spans, ids = [], [], []
                for text, before, known in zip(batch.column(1), *(c.to_pylist() for c in batch.columns[2:])):
                    n, at, items = windows.scan(text.as_py())
                    if before:
                        at = np.unique(np.concatenate([at, *(np.arange(s["start"], s["stop"]) for s in before)]))
                    breaks = np.flatnonzero(np.diff(at) > 1)
                    first = at[np.concatenate([[0], breaks + 1])] if len(at) else []
                    end = at[np.concatenate([breaks, [len(at) - 1]])] if len(at) else []
                    sizes.append(n)
                    spans.append([{"start": int(a), "stop": int(b) + 1} for a, b in zip(first, end)])
                    ids.append(sorted(items.union(known)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()) if last else batch.column(1),
                     pa.array(spans, pa.list_(span)), pa.array(ids, pa.list_(pa.int64()))],
                    names=["doc_id", "n_words" if last else "text", "hits", "items"])

        rows = rows.mapInArrow(scan, f"doc_id long, {'n_words long' if last else 'text binary'}, {found}")
        rows = rows if last else materialize(rows, "benchmark-hits")
    return rows
