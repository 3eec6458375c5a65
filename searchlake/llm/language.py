"""Label the language of every word of a text, and so of mixed-language spans.

A word's script leaves the languages that are written in it; character n-grams
score the word for each of those. The best labelling of all words maximises the
scores less a penalty for every switch of language (Viterbi).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlake.llm.words import returns_memory

GRAM_SIZES = (2, 3)
#: Labelled documents of each language that the model is fitted on (an expected number), and n-grams it keeps.
SAMPLE_DOCUMENTS, MODEL_GRAMS = 600, 60_000
SWITCH_PENALTY = 24.0
#: Distinct words whose scores a task keeps.
KNOWN_WORDS = 150_000
#: The most one word can count against a language.
WORST = 8.0
#: A language uses a script if this share of its letters is in it.
SCRIPT_SHARE = 0.005
UNDETERMINED = "und"

#: Unicode ranges of scripts; letters outside them count as Latin.
SCRIPT_RANGES = [
    ("Greek", 0x0370, 0x03FF), ("Cyrillic", 0x0400, 0x052F), ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF), ("Arabic", 0x0600, 0x07BF), ("Devanagari", 0x0900, 0x097F),
    ("Bengali", 0x0980, 0x09FF), ("Tamil", 0x0B80, 0x0BFF), ("Thai", 0x0E00, 0x0E7F),
    ("Georgian", 0x10A0, 0x10FF), ("Hangul", 0x1100, 0x11FF), ("Kana", 0x3040, 0x30FF),
    ("Han", 0x3400, 0x9FFF), ("Hangul", 0xAC00, 0xD7AF),
]


def script_of(word: str) -> str:
    c = ord(word[0])
    return "Latin" if c < SCRIPT_RANGES[0][1] else next((name for name, first, last in SCRIPT_RANGES if first <= c <= last), "Latin")


def fit_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                  model_grams: int = MODEL_GRAMS) -> dict:
    """Fit n-gram scores on ``labelled (text, lang)``; rows without text or language are left out.

    About ``sample_documents`` documents of each language are used, chosen by a
    hash of their text, with their whole texts.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {"languages": [], "scripts": {}, "rows": {}, "scores": np.zeros((0, 0))}
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(sample_documents / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    words = (known.where(place < share[F.col("lang")])
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
             .groupBy("lang", "word").count()
             .select("lang", "count", F.concat(F.lit(" "), "word", F.lit(" ")).alias("word")))
    grams = None
    for n in (1, *GRAM_SIZES):  # single letters tell the scripts
        cut = F.expr(f"transform(sequence(1, length(word) - {n} + 1), k -> substring(word, k, {n}))")
        part = words.where(F.length("word") >= n).select("lang", "count", F.explode(cut).alias("gram"))
        grams = part if grams is None else grams.union(part)
    languages = sorted(sizes)
    table = (grams.where("gram <> ' '").groupBy("gram").pivot("lang", languages).agg(F.sum("count")).na.fill(0)
             .withColumn("total", sum(F.coalesce(F.col(f"`{k}`"), F.lit(0)) for k in languages))
             .orderBy(F.desc("total"), "gram").limit(model_grams).drop("total").collect())
    counts = {r[0]: np.array([r[k + 1] or 0 for k in range(len(languages))], float) for r in table}
    letters: dict[str, np.ndarray] = {}
    for gram in [g for g in counts if len(g) == 1]:
        letters[script_of(gram)] = letters.get(script_of(gram), 0) + counts.pop(gram)
    all_letters = sum(letters.values())
    totals = {n: sum((c for g, c in counts.items() if len(g) == n), np.zeros(len(languages))) + 0.5 * len(counts) + 1
              for n in GRAM_SIZES}
    return {"languages": languages,
            # "scores" starts with what an n-gram outside the model counts, by size.
            "scripts": {s: n > SCRIPT_SHARE * all_letters for s, n in letters.items()},
            "rows": {g: k + len(GRAM_SIZES) for k, g in enumerate(counts)},
            "scores": np.array([np.log(0.5 / totals[n]) for n in GRAM_SIZES]
                                + [np.log((c + 0.5) / totals[len(g)]) for g, c in counts.items()])}


class LanguageLabeller:
    """Spans of one language in a text, under a model of :func:`fit_languages`."""

    WORD = re.compile(r"[^\W\d_]+")

    def __init__(self, model: dict, penalty: float = SWITCH_PENALTY):
        self.model, self.penalty, self.count = model, penalty, len(model["languages"])
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Keep the scores of ``words``, each relative to the word's best language."""
        row, rows, starts = self.model["rows"].get, [], []
        for word in words:
            padded = f" {word} "
            starts.append(len(rows))
            for rare, n in enumerate(GRAM_SIZES):
                rows += [row(padded[k:k + n], rare) for k in range(len(padded) - n + 1)]
        total = np.add.reduceat(self.model["scores"][rows], starts, axis=0)
        nowhere = np.zeros(self.count, bool)
        fits = np.array([self.model["scripts"].get(script_of(w), nowhere) for w in words])
        total = np.where(fits, total, -1e9)  # a word in a script that no language uses favours none
        scores = np.maximum(total - total.max(1, keepdims=True), -WORST).astype(np.float32)
        self.known.update(zip(words, map(bytes, scores)))

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(language number, first word, past the last word)`` in order; empty for texts without a letter."""
        words = self.WORD.findall(text.lower()) if text else []
        if not self.count or not any(c.isalpha() for w in words for c in w):
            return []
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if new := {w for w in words if w not in self.known}:
            self._learn(list(new))
        scores = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.float32).reshape(-1, self.count)
        best = int(scores.sum(0, dtype=np.float64).argmax())
        if self._uniform(scores, best):
            return [(best, 0, len(words))]
        return self._viterbi(scores)

    def _uniform(self, scores: np.ndarray, best: int) -> bool:
        """True if no stretch favours another language by half the penalty: then one language is optimal."""
        gains = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
        lowest = np.minimum.accumulate(np.vstack([np.zeros((1, self.count)), gains[:-1]]), axis=0)
        return bool((gains - lowest).max() <= self.penalty / 2)

    def _viterbi(self, scores: np.ndarray) -> list[tuple[int, int, int]]:
        n, each = len(scores), range(self.count)
        total, came = scores[0].tolist(), []
        for row in scores[1:].tolist():
            top = max(each, key=total.__getitem__)
            switched = total[top] - self.penalty
            origin = [k if total[k] >= switched else top for k in each]
            total = [max(total[k], switched) + row[k] for k in each]
            came.append(origin)
        at, spans, stop = max(each, key=total.__getitem__), [], n
        for k in range(n - 1, 0, -1):
            if (before := came[k - 1][at]) != at:
                spans.append((at, k, stop))
                at, stop = before, k
        return [(at, 0, stop), *reversed(spans)]


def label_languages(docs: DataFrame, model: dict, penalty: float = SWITCH_PENALTY,
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``(lang_pred, score, spans)`` for each row of ``docs``, which has a ``text``.

    ``spans {lang, start, stop}`` cover the words of the text, which are its runs
    of letters. ``lang_pred`` labels most words, and ``score`` is its share of them.
    Null texts, texts without a letter, and all texts under a model without
    languages are ``und`` with score 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @returns_memory
    def label(batches):
        labeller = LanguageLabeller(held.value, penalty)
        names = held.value["languages"]
        for batch in batches:
            found, shares, spans = [], [], []
            for text in batch.column("text"):
                parts = labeller.spans(text.as_py())
                words = [0] * len(names)
                for k, start, stop in parts:
                    words[k] += stop - start
                most = max(words, default=0)
                found.append(names[words.index(most)] if most else UNDETERMINED)
                shares.append(most / sum(words) if most else 0.0)
                spans.append([{"lang": names[k], "start": a, "stop": b} for k, a, b in parts])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(found, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct({"lang": pa.string(), "start": pa.int32(), "stop": pa.int32()})))],
                names=[*keep, *labels.names])

    labels = T.StructType.fromDDL("lang_pred string, score double, spans array<struct<lang:string,start:int,stop:int>>")
    read = keep if "text" in keep else (*keep, "text")
    return docs.select(*read).mapInArrow(label, T.StructType([*(docs.schema[c] for c in keep), *labels]))
