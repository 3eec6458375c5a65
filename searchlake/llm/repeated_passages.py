"""Find passages that recur, exactly or nearly, in other documents.

For each of a few hash functions, the smallest hash in a stretch of five-word
shingles is that stretch's signature. A Cartesian tree over the hashes gives
compact windows: all stretches of a window have its centre as their smallest
hash. Only windows of passage length matter, about two per ``min_words`` words.
Documents whose windows share a signature are joined, and the windows' intervals
are verified on the words of both texts.

Each passage is compared with the first document that has its signature, so a
passage that recurs in any number of documents costs one comparison in each. The
first document may have no more than a common line of it. What stays unmatched is
therefore grouped anew by longer signatures: by every stretch of passage length as
a whole, which finds all exact repeats, and by several minima of it at once, more
in each round, which separates passages that only share a line from near copies.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.bloom import possible_texts
from searchlake.llm.words import SHINGLE_WORDS, mix, returns_memory, shingle_hashes, word_hashes
from searchlake.session import materialize

MIN_WORDS = 50
#: Hash functions. A passage of 50 words is missed by one with a chance of about
#: 0.1 if repeated exactly and 0.3 at a similarity of 0.8, and so by all with 0.0001 and 0.01.
HASHES = 4
SIMILARITY = 0.8
#: Minima that a signature of an unmatched stretch joins, by round, and such signatures per stretch.
#: At a similarity of 0.8 two stretches share none of the first round's with a chance of 0.015.
MINIMA, MINIMA_SETS = (4, 16, 64), 8
_JOIN = 0xD1342543DE82EF95


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The ``best`` (``np.minimum`` or ``np.maximum``) of each stretch of ``width`` values, along the last axis."""
    reach = 1
    while 2 * reach <= width:
        values = best(values[..., :-reach], values[..., reach:])
        reach *= 2
    rest = width - reach
    return best(values[..., :-rest], values[..., rest:]) if rest else values


def stretch_centres(values: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Where ``values`` have the smallest one of some stretch of ``width`` along the last axis, an array per axis."""
    n = values.shape[-1]
    if n < width:
        return (np.empty(0, int),) * values.ndim
    least = np.zeros((*values.shape[:-1], n + width - 1), values.dtype)
    least[..., width - 1:n] = sliding(np.minimum, values, width)
    return np.nonzero(sliding(np.maximum, least, width) == values)


def next_lower(values: np.ndarray, borders: np.ndarray, step: int) -> np.ndarray:
    """The place of the next lower value after (``step`` 1) or before (-1) each one, or -1.

    A value whose neighbour in this direction lies behind one of ``borders`` is marked there.
    """
    near = np.where(borders, -1, np.arange(step, len(values) + step))
    open_ = np.flatnonzero(~borders)
    while len(open_):
        # All between a value and its neighbour is as high as the neighbour at least, so both can be passed at once.
        open_ = open_[values[near[open_]] >= values[open_]]
        near[open_] = near[near[open_]]
        open_ = open_[near[open_] >= 0]
    return near


def window_spans(values: np.ndarray, centres: np.ndarray, series: np.ndarray,
                 sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of the window around each of ``centres``, which hold ``values`` and lie in ``series`` of ``sizes``."""
    new = np.concatenate([[True], series[1:] != series[:-1], [True]])
    before, after = next_lower(values, new[:-1], -1), next_lower(values, new[1:], 1)
    return np.where(before < 0, 0, centres[before] + 1), np.where(after < 0, sizes, centres[after])


def compact_windows(values: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """``(start, centre, stop)`` of the Cartesian tree's nodes over at least ``width`` values.

    Only such nodes are the smallest value of some stretch of ``width``, and their windows end at each other.
    Equal values have the same window, each as a centre of its own.
    """
    centres, = stretch_centres(values, width)
    if not len(centres):
        return []
    one = np.zeros(len(centres), int)
    starts, stops = window_spans(values[centres], centres, one, one + len(values))
    return list(zip(starts.tolist(), centres.tolist(), stops.tolist()))


def passage_windows(docs: DataFrame, min_words: int = MIN_WORDS, hashes: int = HASHES) -> DataFrame:
    """``(signature, doc_id, start, stop)``: the compact windows of every text, in shingles.

    A signature joins the smallest shingle with its neighbour five words on (for
    every other hash function, back), so that common phrases don't match.
    """
    width = min_words - SHINGLE_WORDS + 1
    salts = mix(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1)

    @returns_memory
    def windows(batches):
        for batch in batches:
            parts = []
            for row, text in enumerate(batch.column(1)):
                shingles = shingle_hashes(word_hashes(text.as_py()))
                if len(shingles) < width:
                    continue
                values = shingles * salts[:, None]
                k, centre = stretch_centres(values, width)
                beside = np.clip(centre + np.where(k % 2 == 0, SHINGLE_WORDS, -SHINGLE_WORDS), 0, len(shingles) - 1)
                mark = shingles[centre] * np.uint64(3) + shingles[beside] + salts[k]
                parts.append((mark, values[k, centre], centre, np.full(len(k), row), row * hashes + k,
                              np.full(len(k), len(shingles))))
            if parts:
                marks, values, centres, rows, series, sizes = map(np.concatenate, zip(*parts))
                starts, stops = window_spans(values, centres, series, sizes)
                marks = mix(marks)
                one = np.unique(mix(marks + starts.astype(np.uint64)) + series.astype(np.uint64), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks[one].view(np.int64)), batch.column(0).take(pa.array(rows[one])),
                     pa.array(starts[one].astype(np.int32)), pa.array(stops[one].astype(np.int32))],
                    names=["signature", "doc_id", "start", "stop"])

    return docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary")).mapInArrow(
        windows, "signature long, doc_id long, start int, stop int")


def first_places(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where ``b`` first has each shingle of ``a``, or -1."""
    order = np.argsort(b, kind="stable")
    place = order[np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)]
    return np.where(b[place] == a, place, -1)


def shared_passages(a: np.ndarray, b: np.ndarray, place: np.ndarray, spans: list[tuple[int, int]],
                    min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> list[tuple[int, int, int, int]]:
    """``(start, stop, start in b, stop in b)`` in words of passages of ``a``, inside ``spans``, that ``b`` has.

    ``a`` and ``b`` are shingles in order, ``place`` is ``first_places(a, b)``. Texts are laid side by side at every
    shift at which they share shingles; runs of equal shingles are joined over
    edits as long as the passage stays similar enough.
    """
    inside = np.zeros(len(a), bool)
    for start, stop in spans:
        inside[start:stop] = True
    inside &= place >= 0
    at = np.flatnonzero(inside)
    shifts, counts = np.unique(place[at] - at, return_counts=True)
    equal_runs = []
    for shift in shifts[counts >= SHINGLE_WORDS].tolist():
        low, high = max(0, -shift), min(len(a), len(b) - shift)
        equal = np.concatenate([[False], a[low:high] == b[low + shift:high + shift], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1]) + low
        equal_runs += [(s, e, shift) for s, e in edges.reshape(-1, 2).tolist()]
    # Of n shingles with m in common, the union has 2n - m.
    density, out, now = 2 * similarity / (1 + similarity), [], None
    for start, stop, shift in sorted(equal_runs):
        if now and stop <= now[1]:
            continue
        start = max(start, now[1]) if now else start
        if now and now[2] + stop - start >= density * (stop - now[0]) and start + shift >= now[4]:
            now = (now[0], stop, now[2] + stop - start, now[3], stop + shift)
        else:
            out.append(now)
            now = (start, stop, stop - start, start + shift, stop + shift)
    width = min_words - SHINGLE_WORDS + 1
    found = [(s, e, bs, be) for s, e, _, bs, be in filter(None, [*out, now]) if e - s >= width]
    for s, e, _, _ in found:
        inside[s:e] = False
    more = SHINGLE_WORDS - 1
    return [(s, e + more, bs, be + more) for s, e, bs, be in sorted(found + equal_stretches(a, b, inside, width))]


def stretch_sums(shingles: np.ndarray, width: int) -> np.ndarray:
    """A hash of each stretch of ``width`` shingles, whatever their order."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    return total[width:] - total[:-width]


def equal_stretches(a: np.ndarray, b: np.ndarray, inside: np.ndarray, width: int) -> list[tuple[int, int, int, int]]:
    """``(start, stop, start in b, stop in b)`` of runs of at least ``width`` shingles of ``a`` that ``b`` has too.

    Looks up whole stretches where ``a`` is ``inside``, and so finds text that repeats itself, such as one word
    many times over, which single shingles can't place.
    """
    if min(len(a), len(b)) < width:
        return []
    at = [k for start, stop in runs(inside) for k in range(start, stop - width + 1)]
    if not at:
        return []
    known, first = np.unique(stretch_sums(b, width), return_index=True)
    sums = stretch_sums(a, width)[at]
    place = np.minimum(np.searchsorted(known, sums), len(known) - 1)
    same = known[place] == sums
    out, done = [], 0
    for start, other in zip(np.array(at)[same].tolist(), first[place[same]].tolist()):
        if start < done:
            continue
        size = min(len(a) - start, len(b) - other)
        differs = np.flatnonzero((a[start:start + size] != b[other:other + size]) | ~inside[start:start + size])
        size = int(differs[0]) if len(differs) else size
        if size >= width:
            out.append((start, start + size, other, other + size))
            done = start + size
    return out


def unmatched_starts(common: np.ndarray, spans: list[tuple[int, int]], passages: list[tuple[int, int]],
                     width: int) -> np.ndarray:
    """Whether the stretch of ``width`` shingles from each place has a ``common`` one but is in no passage.

    Stretches lie inside ``spans``; ``passages`` count words.
    """
    starts = np.zeros(max(0, len(common) - width + 1), bool)
    for start, stop in spans:
        starts[start:max(start, stop - width + 1)] = True
    shared = np.concatenate([[0], np.cumsum(common)])
    starts &= shared[width:] > shared[:len(starts)]
    for start, stop in passages:
        starts[start:max(start, stop - SHINGLE_WORDS + 1 - width + 1)] = False
    return starts


def runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """``(start, stop)`` of the stretches of true ``marks``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]])))
    return [(start, stop) for start, stop in edges.reshape(-1, 2).tolist()]


def stretch_signatures(shingles: np.ndarray, whole: np.ndarray, near: np.ndarray, width: int,
                       minima: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the stretches of ``width`` shingles, with the first and last start of each run that has one.

    Starts marked in ``whole`` get a hash of the whole stretch, those in ``near``
    ``MINIMA_SETS`` hashes of ``minima`` min-hashes each.
    """
    out = []

    def add(values, low):
        new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        out.append((values[new], low + new, low + np.append(new[1:], len(values)) - 1))

    for low, high in runs(whole):
        add(mix(stretch_sums(shingles[low:high + width - 1], width)), low)
    salts = mix(np.arange(MINIMA_SETS * minima, dtype=np.uint64) + np.uint64(1000 * minima)) | np.uint64(1)
    salts = salts.reshape(MINIMA_SETS, minima, 1)
    for low, high in runs(near):
        part = shingles[low:high + width - 1]
        joined = np.repeat(np.arange(1, MINIMA_SETS + 1, dtype=np.uint64)[:, None], high - low, axis=1)
        for k in range(minima):
            joined *= np.uint64(_JOIN)
            joined += sliding(np.minimum, part * salts[:, k], width)
        for values in mix(joined):
            add(values, low)
    return tuple(map(np.concatenate, zip(*out))) if out else (shingles[:0], np.empty(0, int), np.empty(0, int))


def unmatched_windows(docs: DataFrame, unmatched: DataFrame, passages: DataFrame, first: bool, minima: int,
                      min_words: int, similarity: float) -> DataFrame:
    """``(signature, doc_id, start, stop)`` of the ``unmatched`` stretches that no passage found by now covers.

    Whole stretches are hashed in the ``first`` round only, as that settles them.
    Near copies count where the part found by now is too small to make a passage.
    """
    width = min_words - SHINGLE_WORDS + 1
    enough = 2 * similarity / (1 + similarity) * width

    @returns_memory
    def windows(batches):
        for batch in batches:
            parts = []
            for doc_id, starts, found, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                shingles = shingle_hashes(word_hashes(text.as_py()))
                marks, known = np.zeros(len(shingles) - width + 1, bool), np.zeros(len(shingles), bool)
                for s in starts:
                    marks[s["start"]:s["stop"]] = True
                for s in found or []:
                    known[s["start"]:s["stop"] - SHINGLE_WORDS + 1] = True
                known = np.concatenate([[0], np.cumsum(known)])
                known = known[width:] - known[:-width]
                signature, low, high = stretch_signatures(
                    shingles, marks & (known < width) & first, marks & (known < enough), width, minima)
                parts.append((signature, np.full(len(low), doc_id, np.int64), low, high + width))
            if parts:
                signature, ids, low, high = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature.view(np.int64)), pa.array(ids), pa.array(low.astype(np.int32)),
                     pa.array(high.astype(np.int32))], names=["signature", "doc_id", "start", "stop"])

    def spans(rows, name):
        return rows.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias(name))

    rest = materialize(spans(unmatched, "starts").join(spans(passages, "found"), "doc_id", "left"), "unmatched")
    return (rest.join(possible_texts(docs, rest.select("doc_id")), "doc_id").select("doc_id", "starts", "found", "text")
            .mapInArrow(windows, "signature long, doc_id long, start int, stop int"))


def compare_with_first(docs: DataFrame, windows: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Passages that documents share with the first one of the same signature, as ``repeated_passages`` has them.

    Rows without ``first_start`` have the starts of stretches that share less than a passage with it.
    """
    firsts = windows.groupBy("signature").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")) \
        .where("first_id < last_id").drop("last_id")
    pairs = materialize(
        windows.join(firsts, "signature").where("doc_id > first_id").groupBy("doc_id", "first_id")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "pairs")

    @returns_memory
    def verify(batches):
        @lru_cache(16)
        def shingles(text):
            return shingle_hashes(word_hashes(text))

        for batch in batches:
            rows = []
            for doc_id, first_id, spans, text, first in zip(*(c if k > 2 else c.to_pylist()
                                                              for k, c in enumerate(batch.columns))):
                inside = [(s["start"], s["stop"]) for s in spans]
                a, b = shingles(text.as_py()), shingles(first.as_py())
                place = first_places(a, b)
                found = shared_passages(a, b, place, inside, min_words, similarity)
                rows += [(doc_id, s, e, first_id, bs, be) for s, e, bs, be in found]
                rest = unmatched_starts(place >= 0, inside, [f[:2] for f in found], min_words - SHINGLE_WORDS + 1)
                rows += [(doc_id, s, e, first_id, None, None) for s, e in runs(rest)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.int64()) for k in range(6)],
                names=["doc_id", "start", "stop", "first_id", "first_start", "first_stop"])

    texts = possible_texts(docs, pairs.select("doc_id").union(pairs.select("first_id")).distinct())
    return (pairs.join(texts, "doc_id").join(texts.toDF("first_id", "first_text"), "first_id")
            .select("doc_id", "first_id", "spans", "text", "first_text")
            .mapInArrow(verify, "doc_id long, start long, stop long, first_id long, first_start long, first_stop long"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, hashes: int = HASHES,
                      similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, start, stop, first_id, first_start, first_stop)``: passages that an earlier document has.

    ``docs (doc_id, text)`` must have no doc_id twice. Spans count words from 0
    and leave out ``stop``. A passage has at least ``min_words`` words and shares
    ``similarity`` of its five-word shingles with the one of document ``first_id``,
    a smaller id. Null and shorter texts have none; repeats within a document don't count.
    """
    windows, passages = materialize(passage_windows(docs, min_words, hashes), "windows"), None
    for minima in (*MINIMA, None):
        compared = materialize(compare_with_first(docs, windows, min_words, similarity), "compared")
        found, unmatched = compared.where("first_start is not null"), compared.where("first_start is null")
        passages = found if passages is None else passages.union(found)
        if minima is None or unmatched.isEmpty():
            break
        windows = materialize(unmatched_windows(docs, unmatched, passages, minima == MINIMA[0], minima, min_words,
                                                similarity), "windows")
    return passages.distinct()
