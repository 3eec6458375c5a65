"""Count the tokens that a unigram tokenizer makes of each text, without making them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character
of a word; dynamic programming keeps, per character, the best score so far and
the number of pieces on that path. Of equal scores the path whose last piece
starts first wins, as in the ``tokenizers`` library, so counts are the same.
Words are tokenised on their own, so each distinct word is counted once per task.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from searchlake.llm.words import Memo, keep_one

SPACE = "▁"
#: How much lower than the lowest piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


def ranked_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file, scored by rank as in Zipf's law: ``-log(1 + id)``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(k), -math.log(1 + k)) for k in range(model.get_piece_size())]


class PieceCounter:
    """Number of pieces of a text under a unigram vocabulary with byte fallback."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        names = {piece for piece, _ in pieces}
        self.bytes = all(f"<0x{b:02X}>" in names for b in range(256))
        self.memo = Memo(self._word)

    def _word(self, word: str) -> int:
        return sum(self._pieces(SPACE + part) for part in word.split(SPACE))

    def _pieces(self, unit: str) -> int:
        n = len(unit)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        single = [False] * n
        for end, (length, score) in self.automaton.iter(unit):
            ending[end].append((end + 1 - length, score))
            single[end] |= length == 1
        score, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(n):
            if not single[end]:
                ending[end].append((end, None))
            best = None
            for start, own in sorted(ending[end], key=lambda x: x[0]):
                total = score[start] + (self.unknown if own is None else own)
                if best is None or total > best:
                    best, begin, last = total, start, own is None
            if not last:
                pieces = 1
            elif self.bytes:
                pieces = len(unit[end].encode())
            else:
                pieces = not unknown[begin]  # neighbours that are unknown make one piece
            score[end + 1], count[end + 1], unknown[end + 1] = best, count[begin] + pieces, last
        return count[n]

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        rest = text[1:] if text[0] in (" ", SPACE) else text  # a leading space starts the first word
        return sum(map(self.memo.__getitem__, rest.split(" ")))


def piece_counter(model_file: str) -> PieceCounter:
    """The counter of a worker process, which keeps its words from task to task."""
    return keep_one(model_file, lambda: PieceCounter(ranked_pieces(model_file)))


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens)`` for each row of ``docs (doc_id, text)``; null and empty texts have 0 tokens."""
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches):
        counter = piece_counter(file)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([counter(t.as_py()) for t in batch.column(1)], pa.int64())],
                names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")
