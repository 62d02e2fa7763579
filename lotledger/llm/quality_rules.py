"""Rejection rules whose cutoffs hold a promised limit on false rejections.

Each rule rejects a document when a share measured on its text exceeds a cutoff.  Cutoffs
come from documents labelled good or bad, apart for each stratum (language): from the
loosest cutoff on, each is tested against the claim that it rejects more good documents than
allowed, with the exact binomial distribution, and the testing stops at the first that can't
refute it.  The error level is divided by the number of rules and strata, and the allowed
share of false rejections by the number of rules, so all chosen rules together keep the limit in
every stratum with the given confidence.  Of the proven cutoffs the one that catches most
bad documents, at ten times the price for good ones, is used; a stratum with too few
labelled documents gets no rule.

Results by case: null, empty and blank texts measure 0 and no rule rejects them; long texts
count whole; null languages are a stratum; an id labelled more than once counts with its
largest label; repeated rows get equal verdicts; an empty table gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored
from .text_arrays import join_hashes, lines, running_hash, span_hashes, text_slices, words

#: What the rules measure, in percent of its whole; all from the columns of :func:`measured`.
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "50 * n_words"),
}
MEASURES = ("n_words", "n_lines", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and, as longs, for every whole text:

    n_words, n_lines (with a word), word_chars (code points in words), n_symbols (characters of ``#*$%&|<>``), n_dup_lines (lines
    with a word, equal to an earlier line) and n_repeat_words (words in three-word windows
    found at least twice in the text).
    """
    symbols = np.zeros(256, bool)
    symbols[list(b"#*$%&|<>")] = True

    def groups(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each value occurs earlier, and whether anywhere else, in the same row."""
        order = np.lexsort((np.arange(len(row)), value, row))
        same = np.append(False, (row[order[1:]] == row[order[:-1]]) & (value[order[1:]] == value[order[:-1]]))[:len(row)]
        earlier, twice = np.zeros(len(row), bool), np.zeros(len(row), bool)
        earlier[order] = same
        twice[order] = same | np.append(same[1:], False)[:len(row)]
        return earlier, twice

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column("_text")):
                n = len(offsets) - 1
                row, start, end = words(data, offsets)
                total = running_hash(data)
                points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                l_row, l_start, l_end = lines(data, offsets)
                some = np.searchsorted(start, l_end) > np.searchsorted(start, l_start)
                l_row, l_start, l_end = l_row[some], l_start[some], l_end[some]
                repeated, _ = groups(l_row, span_hashes(total, l_start, l_end))
                word = span_hashes(total, start, end)
                whole = np.flatnonzero(row[:-2] == row[2:])
                _, twice = groups(row[whole], join_hashes(word[whole], word[whole + 1], word[whole + 2]))
                covered = np.zeros(len(word), bool)
                for i in range(3):
                    covered[whole[twice] + i] = True
                count = lambda r, w=None: np.bincount(r, w, n).astype(np.int64)
                signs = np.append(0, np.cumsum(symbols[data]))
                values = (count(row), count(l_row), count(row, points[end] - points[start]), signs[offsets[1:]] - signs[offsets[:-1]],
                          count(l_row, repeated), count(row, covered))
                yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(first, n) for c in keep], *map(pa.array, values)],
                                                 [*keep, *MEASURES])

    schema = docs.select(*keep).withColumns({m: F.lit(0).cast("long") for m in MEASURES}).schema
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(measure, schema)


def at_most(k: int, n: int, share: float) -> float:
    """Probability of at most ``k`` hits in ``n`` tries that hit with probability ``share`` each."""
    i = np.arange(k + 1)
    log_choose = math.lgamma(n + 1) - np.array([math.lgamma(x + 1) + math.lgamma(n - x + 1) for x in i.tolist()])
    return float(min(1.0, np.exp(log_choose + i * math.log(share) + (n - i) * math.log1p(-share)).sum()))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, error: float) -> int | None:
    """The cutoff (0 to 99 percent) for one rule and stratum, or None.

    ``good`` and ``bad`` count the labelled documents at each percent from 0 to 100.
    """
    best, chosen, n = 0.0, None, int(good.sum())
    for cutoff in range(99, -1, -1):
        rejected = int(good[cutoff + 1:].sum())
        if n == 0 or rejected > limit * n or at_most(rejected, n, limit) > error:
            break
        gain = bad[cutoff + 1:].sum() / max(bad.sum(), 1) - 10 * rejected / n
        if gain > best:
            best, chosen = gain, cutoff
    return chosen


def _percent(rule: str) -> Column:
    part, whole = SHARES[rule]
    return F.expr(f"cast(least(100, ceil(100 * {part} / greatest({whole}, 1))) as int)")


def cutoffs(measures: DataFrame, labels: DataFrame, stratum: str, limit: float, confidence: float) -> dict:
    """(stratum, rule) -> cutoff in percent, for the rules that keep the limit.  Strata are few: one row each per rule and percent is collected."""
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _percent(r).alias("percent")) for r in SHARES]))
    rows = measures.join(known, "doc_id").select(F.col(stratum).alias("stratum"), "quality", each.alias("x")).groupBy(
        "stratum", "x.rule", "x.percent").agg(F.count_if(F.col("quality") == 1).alias("good"),
                                              F.count_if(F.col("quality") == 0).alias("bad")).collect()
    counts: dict = {}
    for r in rows:
        counts.setdefault((r["stratum"], r["rule"]), np.zeros((2, 101), np.int64))[:, r["percent"]] += (r["good"], r["bad"])
    found = {k: choose_cutoff(good, bad, limit / len(SHARES), (1 - confidence) / len(counts)) for k, (good, bad) in counts.items()}
    return {k: v for k, v in found.items() if v is not None}


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.02,
                confidence: float = 0.95) -> DataFrame:
    """doc_id, the stratum, the measures and broken_rules (names of the rules that reject the document).

    ``labels`` has doc_id and quality (1 good, 0 bad).
    """
    measures = stored(measured(docs, "doc_id", stratum))
    chosen = cutoffs(measures, labels, stratum, limit, confidence)
    rejects = [F.when(F.col(stratum).eqNullSafe(F.lit(s)) & (_percent(rule) > cutoff), F.lit(rule))
               for (s, rule), cutoff in sorted(chosen.items(), key=str)]
    return measures.withColumn("broken_rules", F.array_compact(F.array(*rejects)) if rejects else F.array().cast("array<string>"))
