"""Readable quality rules, learned from labelled documents.

Measures of each text are plain SQL expressions. A decision list is learned by
sequential covering: a rule grows by the threshold that best separates bad from
good documents, loses the conditions that don't hold up on documents kept aside,
and takes the documents it covers out of the search for the next. The list becomes
one ordered Spark condition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Labelled documents that rules are learned from (an expected number).
SAMPLE_DOCUMENTS = 20_000
MAX_RULES, MAX_CONDITIONS, MIN_PRECISION, MIN_COVERED = 12, 3, 0.9, 5

#: Shares that rules may test, from the counts of :func:`text_measures`.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, list(FEATURES).index(self.feature)]
        return column > self.threshold if self.above else column <= self.threshold


def text_measures(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals)`` of each text.

    Null texts have none of anything. ``n_repeat_words`` counts the words inside
    windows of three words that occur at least twice in the text. Windows are told
    apart by 64 bits less those that number the text's words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("w"),
                        lines.alias("lines"))
    # Sort the windows' hashes, each with the window's place in its low bits; equal ones are then neighbours.
    counted = split.select(
        "doc_id", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(F.size("w"))).alias("bits"),
        F.expr("""sort_array(transform(slice(w, 1, greatest(size(w) - 2, 0)), (x, i) ->
                  shiftleft(xxhash64(x, w[i + 1], w[i + 2]), length(bin(size(w)))) | i))""").alias("windows"))
    repeated = counted.withColumn("starts", F.expr("""sort_array(transform(filter(windows, (x, i) ->
        shiftright(x, bits) = shiftright(get(windows, i + 1), bits)
        or shiftright(x, bits) = shiftright(get(windows, i - 1), bits)),
        x -> x & (shiftleft(1L, bits) - 1)))"""))
    covered = F.expr("""aggregate(transform(starts, (x, i) -> least(3L, coalesce(get(starts, i + 1) - x, 3L))),
                        0L, (n, x) -> n + x)""")
    return repeated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           covered.alias("n_repeat_words"), "n_lines", "n_capitals")


def with_features(measures: DataFrame) -> DataFrame:
    return measures.withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})


def learn_rules(measures: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> list[list[Condition]]:
    """Rules for bad documents, from ``labels (doc_id, quality)`` with quality 0 for bad and 1 for good.

    Documents without a label or with a null one don't count. Without both kinds there are no rules.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = sample / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = with_features(measures).join(chosen, "doc_id").select("doc_id", "quality", *FEATURES).orderBy("doc_id").collect()
    values = np.array([r[2:] for r in rows], float).reshape(-1, len(FEATURES))
    return cover(values, np.array([r["quality"] == 0 for r in rows], bool))


def cover(values: np.ndarray, bad: np.ndarray) -> list[list[Condition]]:
    """Sequential covering; every third row is kept aside for pruning."""
    rules, left = [], np.ones(len(bad), bool)
    aside = np.arange(len(bad)) % 3 == 2
    while len(rules) < MAX_RULES and (left & bad & ~aside).any():
        rule = _grow(values[left & ~aside], bad[left & ~aside])
        rule = _prune(rule, values[left & aside], bad[left & aside])
        hit = left & _all_hold(rule, values)
        if not rule or hit.sum() < MIN_COVERED or bad[hit].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _all_hold(rule: list[Condition], values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule]) if rule else np.ones(len(values), bool)


def _grow(values: np.ndarray, bad: np.ndarray) -> list[Condition]:
    """Add the condition with the highest information gain on bad rows while good ones remain."""
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS and not bad.all():
        before, best = np.log2(max(bad.mean(), 1e-9)), (0.0, None)
        for k, feature in enumerate(FEATURES):
            order = np.argsort(values[:, k], kind="stable")
            column, hits = values[order, k], np.cumsum(bad[order])
            cut = np.flatnonzero(column[1:] > column[:-1])
            for above in (False, True):
                covered = len(column) - cut - 1 if above else cut + 1
                positive = hits[-1] - hits[cut] if above else hits[cut]
                gain = positive * (np.log2(np.maximum(positive / covered, 1e-9)) - before)
                if len(gain) and gain.max() > best[0]:
                    at = cut[gain.argmax()]
                    best = (gain.max(), Condition(feature, above, float(column[at] + column[at + 1]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        kept = best[1].holds(values)
        values, bad = values[kept], bad[kept]
    return rule


def _prune(rule: list[Condition], values: np.ndarray, bad: np.ndarray) -> list[Condition]:
    """The shortest beginning of ``rule`` that does best on the rows kept aside."""
    def worth(n: int) -> float:
        hit = _all_hold(rule[:n], values)
        return (2 * bad[hit].sum() - hit.sum()) / max(1, hit.sum())

    return rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))] if rule else rule


def decision_list(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that a row of :func:`with_features` meets, from 1; null if none."""
    out = None
    for number, rule in enumerate(rules, 1):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        out = F.when(holds, number) if out is None else out.when(holds, number)
    return F.lit(None).cast("int") if out is None else out
