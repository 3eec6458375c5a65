"""Pack tokenised documents into training sequences of a fixed length.

The method is best-two-fit: a sequence is filled greedily with the longest
pieces that fit; then its smallest piece makes way for two unpacked pieces that
fill the gap more tightly. Lengths are whole numbers up to the sequence length,
so the plan is made on how many pieces there are of each length, and one step
of it fills as many equal sequences as the counts allow. The plan's size depends
on the sequence length alone; the pieces never leave the executors.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from searchlake.llm.words import keep_one, returns_memory
from searchlake.session import materialize

SEQUENCE_TOKENS = 1024
#: How byte-level BPE tokenizers split a text before they merge.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text that a task tokenises at a time; a longer text makes a part of its own.
PART_BYTES = 2_000_000
#: Groups by which pieces of one length are numbered side by side.
RANK_GROUPS = 64


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_ranks(tokenizer: dict) -> dict[bytes, int] | None:
    """Ids by the bytes of each token if the BPE tokenizer merges in the order of ids, else None.

    Tokenizer files write bytes as visible characters: those that print as
    themselves, the others as the characters from 256 on.
    """
    model, before = tokenizer["model"], tokenizer.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") \
            or tokenizer.get("normalizer"):
        return None
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in prints} | {
        chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in prints)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"]["".join(m)] for m in merges]
    if merged != sorted(merged):
        return None
    tokens = [*byte_of, *map("".join, merges)]
    return {bytes(map(byte_of.__getitem__, t)): model["vocab"][t] for t in tokens}


class TokenIds:
    """Token ids of texts under a byte-level BPE tokenizer file of the ``tokenizers`` library.

    If its merges are ranked by id, ``tiktoken`` makes the same ids in a quarter of
    the time. A new piece starts at every space before a visible character, so the
    distinct stretches between spaces are encoded once for many texts, in one call.
    Texts that hold the string of an added token, such as an end mark, are encoded
    by the tokenizer itself, which gives it the token's id.
    """

    SPACE = frozenset("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | \
        frozenset(map(chr, range(0x2000, 0x200B)))

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True  # so that every stretch starts with an ordinary token
        settings = json.loads(tokenizer.to_str())
        self.tokenizer_file = tokenizer_file
        self.added = "|".join(re.escape(t["content"]) for t in settings["added_tokens"])
        ranks = byte_ranks(settings)
        if ranks:
            self.encode = tiktoken.Encoding("bytes", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        else:
            self.encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        names = tokenizer.get_vocab()
        self.after_space = np.zeros(max(names.values()) + 1, bool)
        self.after_space[[k for name, k in names.items() if name.startswith("\u0120")]] = True  # how files write a space

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer as its file sets it up, loaded for the first text that needs it."""
        return Tokenizer.from_file(self.tokenizer_file)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        out = self.ordinary(texts)
        if self.added:
            for k in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, self.added), False)).tolist():
                out[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32)
        return out

    def ordinary(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text with the strings of special tokens taken for ordinary text."""
        parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = parts.flatten().dictionary_encode()
        place, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        # Several blanks in a row make pieces that reach over spaces: such texts are encoded whole.
        blank = np.fromiter((not w or w[0] in self.SPACE for w in words), bool, len(words))
        ids = np.array(self.encode("".join(" " + w for w, b in zip(words, blank) if not b)), np.uint32)
        first = np.flatnonzero(self.after_space[ids])
        start, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        start[~blank], size[~blank] = first, np.diff(first, append=len(ids))
        offsets, out = parts.offsets.to_numpy() - parts.offsets[0].as_py(), []
        for k, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            rest = place[low + 1:high]
            if blank[rest].any():
                out.append(np.array(self.encode(texts[k].as_py()), np.uint32))
                continue
            sizes = size[rest]
            ends = np.cumsum(sizes)
            after = ids[np.repeat(start[rest] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
            out.append(np.concatenate([np.array(self.encode(words[place[low]]), np.uint32), after]))
        return out


def token_ids(tokenizer_file: str) -> TokenIds:
    """The tokenizer of a worker process, which keeps it from task to task."""
    return keep_one(tokenizer_file, lambda: TokenIds(tokenizer_file))


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's token ids, cut where it exceeds ``length``.

    Every document ends with ``end_id``; a null text counts as empty, so each row
    of ``docs`` gives at least one piece. Longer ones are cut into full pieces, of
    which the first may be shorter. ``ids`` holds little-endian unsigned 32-bit ids.
    """
    @returns_memory
    def cut(batches):
        ids_of = token_ids(tokenizer_file)
        for batch in batches:
            for doc_ids, texts in in_parts(batch, PART_BYTES):
                rows = []
                for doc_id, ids in zip(doc_ids.to_pylist(), ids_of(texts)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                    rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield _pieces(rows)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def in_parts(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The columns ``(doc_id, text)`` of ``batch`` in runs of about ``size`` bytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(batch)]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds.values())],
                                      names=list(kinds))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """``(lengths of one sequence, number of such sequences)`` that use up ``counts`` by length."""
    left = {n: c for n, c in counts.items() if c > 0}
    order = sorted(left)
    plan = []

    def largest(room: int, used: Counter) -> int | None:
        k = bisect_right(order, room) - 1
        while k >= 0 and left[order[k]] <= used[order[k]]:
            k -= 1
        return order[k] if k >= 0 else None

    while order:
        used, room = Counter(), capacity
        while (n := largest(room, used)) is not None:
            used[n] += 1
            room -= n
        if room and sum(used.values()) > 1:
            smallest = min(used)
            gap, best = room + smallest, (smallest, None)
            for k in range(bisect_right(order, gap) - 1, -1, -1):
                a = order[k]
                if 2 * a <= best[0] or best[0] == gap:
                    break
                one = used + Counter({a: 1})
                if left[a] < one[a]:
                    continue
                b = largest(min(a, gap - a), one)
                if b is not None and a + b > best[0]:
                    best = (a + b, (a, b))
            if best[1]:
                used[smallest] -= 1
                used.update(best[1])
                used = +used
        times = min(left[n] // k for n, k in used.items())
        plan.append((sorted(used.elements(), reverse=True), times))
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
                order.remove(n)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces (doc_id, piece, length, ...)``.

    The pieces of a sequence fill it from offset 0 without gaps. Repeated rows
    are packed as often as they occur; no piece may be longer than ``capacity``.
    ``pieces`` is read twice, so pass a stored table if it is costly to compute.
    """
    spark = pieces.sparkSession
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int"))
    cells = grouped.groupBy("length", "_group").count().orderBy("length", "_group").collect()
    counts, starts = Counter(), []
    for row in cells:  # at most capacity x RANK_GROUPS rows
        starts.append((row["length"], row["_group"], counts[row["length"]]))
        counts[row["length"]] += row["count"]
    slots, given, first = [], Counter(), 0
    for lengths, times in plan_sequences(counts, capacity):
        at = 0
        for n, k in Counter(lengths).items():
            slots.append((n, given[n], given[n] + k * times, first, k, at))
            given[n] += k * times
            at += n * k
        first += times
    starts = spark.createDataFrame(starts, "length long, _group int, _start long")
    runs: dict[int, list] = {}
    for n, *run in slots:
        runs.setdefault(n, []).append(tuple(run))
    slots = spark.createDataFrame(
        list(runs.items()), "length long, _runs array<struct<lo:long,hi:long,first:long,each:long,at:long>>")
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (grouped.withColumn("_rank", F.row_number().over(within) - 1)
              .join(F.broadcast(starts), ["length", "_group"]).join(F.broadcast(slots), "length")
              .withColumn("_rank", F.col("_rank") + F.col("_start"))
              .withColumn("_run", F.filter("_runs", lambda r: (r.lo <= F.col("_rank")) & (F.col("_rank") < r.hi))[0])
              .withColumn("_nth", F.col("_rank") - F.col("_run.lo")))
    return ranked.select(
        *pieces.columns,
        (F.col("_run.first") + F.floor(F.col("_nth") / F.col("_run.each"))).alias("sequence_id"),
        (F.col("_run.at") + (F.col("_nth") % F.col("_run.each")) * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2,
                   length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise, cut and pack ``docs``: the pieces with their ids, sequence and place in it."""
    pieces = token_pieces(docs, tokenizer_file or tokenizer_path(), end_id, length)
    return pack_pieces(materialize(pieces, "pieces"), length)
