"""Align the tokens that two tokenizers make of the same texts.

Where a token of both ends at the same byte, the text can be cut without cutting
a token. Such cuts are found by divide and conquer: look for one near the middle
of an interval by bisection, then go on in both halves. An interval without one
is a group: its tokens of one vocabulary stand for its tokens of the other.

Both tokenizers begin a new token at a space after a visible character, so texts
are taken apart there, and every distinct stretch of a block of documents is
tokenised and aligned once. How often two tokens overlap is counted over the
whole corpus. The counts come back to the documents by blocks, of which each asks
once for every pair it has.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from searchlake.llm.packing import PIECE, byte_ranks, in_parts
from searchlake.llm.words import keep_one, returns_memory

#: Where a space begins a new token under both tokenizers; one that ends a text stays with what it follows.
STRETCH = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: Bytes of text in a block; a longer text makes a block of its own.
BLOCK_BYTES = 2_000_000
#: Stretches that the second tokenizer gets in one string; it slows down over long ones.
LINE_STRETCHES = 50
#: Pairs of ids are written as one number: the first id times this, plus the second.
SECOND_IDS = 1 << 32

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, alignment string, "
           "block long, links array<int>, pairs array<long>, counts array<long>")


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers ``i`` of tokens after which both texts can be cut: those with ``a[i - 1]`` in ``b``.

    ``a`` and ``b`` are the rising ends of tokens with the same last value. All
    intervals of one depth are searched side by side.
    """
    low, high, step = np.zeros(1, np.int64), np.array([len(a)]), np.zeros(1, np.int64)
    cuts = [high[high > 0]]
    while len(low):
        # The places of an interval, from its middle outwards: 0, +1, -1, +2, ...
        i = (low + high) // 2 + (step + 1) // 2 * np.where(step % 2, 1, -1)
        inside = (low < i) & (i < high)
        end = a[np.where(inside, i, 1) - 1] if len(a) else i
        hit = inside & (b[np.searchsorted(b, end)] == end) if len(a) else inside
        cuts.append(i[hit])
        on = ~hit & (step < high - low)
        low, high, step = (np.concatenate(c) for c in (
            (low[hit], i[hit], low[on]), (i[hit], high[hit], high[on]), (0 * i[hit], 0 * i[hit], step[on] + 1)))
    return np.sort(np.concatenate(cuts))


class Tokens:
    """Tokens of a text in order: their ids and the bytes at which they end."""

    def __init__(self, ids: np.ndarray, bytes_of: pa.Array):
        taken = bytes_of.take(pa.array(ids))
        self.ids, self.ends = ids, np.frombuffer(taken.buffers()[1], np.int64)[1:len(ids) + 1]
        self.text = taken.buffers()[2].slice(0, self.ends[-1]).to_pybytes() if len(ids) else b""


class Aligner:
    """Aligns stretches of text that begin with a space."""

    def __init__(self, byte_file: str, piece_file: str):
        ranks = byte_ranks(json.loads(Tokenizer.from_file(byte_file).to_str()))
        if ranks is None:
            raise ValueError(f"not a byte-level BPE tokenizer that merges in the order of ids: {byte_file}")
        self.first = Encoding("bytes", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=piece_file)
        known = {k: token for token, k in ranks.items()}
        self.first_bytes = pa.array([known.get(k, b"") for k in range(max(known) + 1)], pa.large_binary())
        self.second_bytes = pa.array(map(self.piece_bytes, range(self.second.get_piece_size())), pa.large_binary())
        ids = range(max(len(self.first_bytes), len(self.second_bytes)))
        self.written = pa.array([f"{k}{mark}" for k in ids for mark in ",|;"], pa.large_string())

    def piece_bytes(self, k: int) -> bytes:
        piece = self.second.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(k) else piece.replace("▁", " ").encode()

    def tokenise(self, stretches: list[str]) -> tuple[Tokens, Tokens] | None:
        """Tokens of the joined stretches; None if one of the tokenizers doesn't keep their bytes."""
        text = "".join(stretches)
        a = Tokens(self.first.encode_to_numpy(text).astype(np.int64), self.first_bytes)
        lines = ["".join(stretches[k:k + LINE_STRETCHES])[1:] for k in range(0, len(stretches), LINE_STRETCHES)]
        ids = [k for line in self.second.encode(lines, num_threads=1) for k in line]  # each gets its first space back
        b = Tokens(np.array(ids, np.int64), self.second_bytes)
        return (a, b) if a.text == b.text == text.encode() else None

    def unkept(self, stretches: list[str]) -> set[str]:
        """The stretches whose bytes a tokenizer changes, found by halving."""
        if self.tokenise(stretches):
            return set()
        half = len(stretches) // 2
        return self.unkept(stretches[:half]) | self.unkept(stretches[half:]) if half else set(stretches)

    def __call__(self, stretches: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray] | None:
        """Per stretch: groups as text, numbers of tokens, groups and links; and all links in order.

        None if one of the tokenizers doesn't keep the bytes of all stretches.
        """
        tokens = self.tokenise(stretches)
        if tokens is None:
            return None
        a, b = tokens
        cut_a = shared_cuts(a.ends, b.ends)
        cut_b = np.searchsorted(b.ends, a.ends[cut_a - 1]) + 1
        # Every stretch between two ends of either kind belongs to one token of each: a link.
        ends = np.union1d(a.ends, b.ends)
        links = a.ids[np.searchsorted(a.ends, ends)] * SECOND_IDS + b.ids[np.searchsorted(b.ends, ends)]
        marks = 3 * np.concatenate([a.ids, b.ids])
        marks[cut_a - 1] += 1
        marks[len(a.ids) + cut_b - 1] += 2
        group = np.concatenate([2 * np.repeat(np.arange(len(cut_a)), np.diff(cut_a, prepend=0)),
                                2 * np.repeat(np.arange(len(cut_b)), np.diff(cut_b, prepend=0)) + 1])
        written = self.written.take(pa.array(marks[np.argsort(group, kind="stable")]))

        stops = np.cumsum(pc.binary_length(pa.array(stretches, pa.string())).to_numpy(), dtype=np.int64)
        upto = np.stack([np.searchsorted(e, stops, "right") for e in (a.ends, b.ends, a.ends[cut_a - 1], ends)], 1)
        offsets = np.frombuffer(written.buffers()[1], np.int64)[np.concatenate([[0], upto[:, 0] + upto[:, 1]])]
        groups = pa.LargeStringArray.from_buffers(len(stops), pa.py_buffer(offsets.tobytes()), written.buffers()[2])
        return groups, np.diff(upto, axis=0, prepend=0), links


def aligned_block(block: int, doc_ids: pa.Array, texts: pa.Array, align: Aligner) -> pa.RecordBatch:
    """The documents of one block under both tokenizers; see :func:`align_tokens`."""
    split = [STRETCH.split(" " + t) if t else [] for t in texts.to_pylist()]
    coded = pa.array([s for stretches in split for s in stretches], pa.string()).dictionary_encode()
    stretches, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    # White space at a text's end would join what follows, so such stretches are aligned one by one.
    ends_open = np.fromiter((s[-1].isspace() for s in stretches), bool, len(stretches))
    closed = np.flatnonzero(~ends_open)
    together = align([stretches[k] for k in closed])
    if together is None:
        unkept = align.unkept([stretches[k] for k in closed])
        closed = np.array([k for k in closed if stretches[k] not in unkept], np.int64)
        together = align([stretches[k] for k in closed])
    alone = {k: found for k in np.flatnonzero(ends_open).tolist() if (found := align([stretches[k]]))}
    groups, figures, links = zip(together, *alone.values())
    figures, links = np.concatenate(figures), np.concatenate(links)

    # A text of which one stretch has other bytes has no tokens at all.
    number = np.full(len(stretches), -1)
    number[[*closed, *alone]] = np.arange(len(figures))
    places = number[places]
    doc = np.repeat(np.arange(len(split)), sizes)
    lost = np.unique(doc[places < 0])
    places, sizes[lost] = places[~np.isin(doc, lost)], 0

    offsets = np.concatenate([[0], np.cumsum(sizes)])
    totals = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(figures[places], 0)])[offsets], axis=0)
    # The strings of an Arrow array lie one after the other, so those of a document are one slice.
    written = pa.concat_arrays(groups).take(pa.array(places))
    ends = np.frombuffer(written.buffers()[1], np.int64) if len(places) else np.zeros(1, np.int64)
    alignments = pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(ends[offsets].tobytes()), written.buffers()[2]).cast(pa.string())
    size = figures[places, 3]
    first = np.cumsum(figures[:, 3])[places] - size
    links = links[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]
    pairs, links, counts = np.unique(links, return_inverse=True, return_counts=True)

    def in_first_row(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0] + [len(values)] * len(sizes), pa.int32()), pa.array(values, pa.int64()))

    link_ends = np.concatenate([[0], np.cumsum(totals[:, 3])])
    return pa.RecordBatch.from_arrays(
        [doc_ids, *[pa.array(c, pa.int64()) for c in totals.T], alignments, pa.array([block] * len(sizes), pa.int64()),
         pa.ListArray.from_arrays(pa.array(link_ends, pa.int32()), pa.array(links, pa.int32())),
         in_first_row(pairs), in_first_row(counts)], names=[f.split()[0] for f in ALIGNED.split(", ")])


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Each document's tokens under both tokenizers, aligned.

    ``byte_file`` is a byte-level BPE file of the ``tokenizers`` library, ``piece_file``
    a ``sentencepiece`` model that puts a space before the text; the first gets it
    too. ``alignment`` lists the groups in order as ``a1,a2|b1;a3|b2,b3;``. A link is
    a token of each that share a byte: ``links`` says which of the pairs of ids that
    the first document of its ``block`` lists. Null and empty texts, and those whose
    bytes a tokenizer changes, have no tokens: zeros and an empty string. Every row of
    ``docs`` gives one, and no other column than ``doc_id`` and ``text`` is read.
    """
    @returns_memory
    def tokenise(batches):
        align = keep_one(byte_file + piece_file, lambda: Aligner(byte_file, piece_file))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_ids, texts in in_parts(batch, BLOCK_BYTES):
                yield aligned_block(block, doc_ids, texts, align)
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenise, ALIGNED)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with what they count for in the whole corpus.

    Two ids are as common a pair as there are links between them. ``count_sum`` adds
    that up over a document's links; ``n_best`` counts those whose second id has no more
    common partner. ``aligned`` is a stored result of :func:`align_tokens`; its other
    columns may have been changed. Repeated rows count as often as they occur.
    """
    kept = [c for c in aligned.columns if c not in ("block", "links", "pairs", "counts")]

    def weigh(docs: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("pair")
        links = docs.column("links").combine_chunks()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
        sums = [np.diff(np.concatenate([[0], np.cumsum(totals.column(c).to_numpy()[links.flatten().to_numpy()])])[ends])
                for c in ("best", "total")]
        return docs.select(kept).append_column("n_best", pa.array(sums[0], pa.int64())) \
                   .append_column("count_sum", pa.array(sums[1], pa.int64()))

    listed = aligned.where(F.size("pairs") > 0)
    totals = (listed.select(F.inline(F.arrays_zip("pairs", "counts"))).groupBy(F.col("pairs").alias("pair"))
              .agg(F.sum("counts").alias("total")))
    most = F.max("total").over(Window.partitionBy(F.col("pair") % SECOND_IDS))  # at most one row per first id
    totals = totals.withColumn("best", (F.col("total") == most).cast("long"))
    asked = listed.select(F.col("block").alias("asking"), F.explode("pairs").alias("pair")).join(totals, "pair")
    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return aligned.groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(weigh, schema)
