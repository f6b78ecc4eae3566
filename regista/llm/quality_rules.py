"""Quality filtering by a learned decision list over statistics of each text.

Statistics come from one numpy pass over the texts. Rules are learned by sequential covering:
each rule is a conjunction of thresholds, grown on two thirds of the labelled rows and pruned on
the rest, and becomes one branch of a Spark ``CASE WHEN``, which people can read and edit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from regista.llm import words as w
from regista.llm.batches import PART_ROWS, add_columns, labelled_texts, restored, set_aside

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LEARN_ROWS = 20_000

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_digits", "n_lines"]
#: What rules may test: shares that don't depend on a text's length.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
_DIGITS = np.isin(np.arange(256), range(0x30, 0x3A))
_MARKS = np.isin(np.arange(256), list(b"!?#*$%&|<>{}[]\\/=+_~^@"))
_NOT_BREAK = np.arange(256) != 0x0A
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _statistics(texts: w.Texts) -> np.ndarray:
    """The STATS of each text, one row each."""
    data, n = texts.data, len(texts)

    def count(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked)])
        return sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]

    found = w.runs(texts, w.SPACED)
    hashes = w.span_hashes(data, found.starts, found.ends)
    inside = np.flatnonzero(w.within(found, WINDOW))
    repeated = inside[w.repeats(w.windows(hashes, WINDOW)[inside], found.text[inside])[1]]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW, -1)
    repeat_words = np.bincount(found.text[np.cumsum(cover)[:-1] > 0], minlength=n)

    lines = w.runs(texts, _NOT_BREAK)
    filled = np.concatenate([[0], np.cumsum(w.SPACED[data])])
    filled = filled[lines.ends] > filled[lines.starts]
    starts, ends, owner = lines.starts[filled], lines.ends[filled], lines.text[filled]
    dup = w.repeats(w.span_hashes(data, starts, ends), owner)[0]
    return np.stack(
        [
            found.counts,
            count(_STARTS_CHARACTER[data] & w.SPACED[data]),
            count(_SYMBOLS[data]),
            np.bincount(owner[dup], minlength=n),
            repeat_words,
            count(_UPPER[data]),
            count(_MARKS[data]),
            count(_DIGITS[data]),
            np.bincount(owner, minlength=n),
        ],
        axis=1,
    )


def text_statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a whole-text count for each of STATS.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line; ``n_repeat_words`` counts words inside any window of eight words
    that the text holds more than once. Null and empty texts have zeros; repeated rows each get
    their own. Equality is tested by 64-bit hashes.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = [_statistics(t) for t in w.slices(column)]
        table = np.concatenate(parts) if parts else np.zeros((0, len(STATS)), np.int64)
        return [pa.array(table[:, k], pa.int64()) for k in range(len(STATS))]

    return add_columns(docs, compute, [StructField(s, LongType()) for s in STATS], keep, rows=PART_ROWS)


def ratio(name: str) -> Column:
    """One of RATIOS as a column; 0 where its base is 0."""
    top, base = RATIOS[name]
    return F.coalesce(F.try_divide(F.col(top).cast("double"), F.col(base).cast("double")), F.lit(0.0))


@dataclass(frozen=True)
class Rule:
    """Rejects a text that meets all of its (ratio, "<=" or ">", threshold) tests."""

    tests: tuple[tuple[str, str, float], ...]

    def condition(self) -> Column:
        parts = [ratio(n) <= t if op == "<=" else ratio(n) > t for n, op, t in self.tests]
        return reduce(lambda a, b: a & b, parts)

    def covers(self, x: np.ndarray) -> np.ndarray:
        names = list(RATIOS)
        out = np.ones(len(x), bool)
        for n, op, t in self.tests:
            column = x[:, names.index(n)]
            out &= column <= t if op == "<=" else column > t
        return out


def _precision(rule: Rule, x: np.ndarray, bad: np.ndarray) -> float:
    hit = rule.covers(x)
    return (bad[hit].sum() + 0.5) / (hit.sum() + 1)


def _grow(x: np.ndarray, bad: np.ndarray, max_tests: int) -> Rule:
    """Add the test with the best FOIL gain until the rule covers bad texts only."""
    rule, inside = Rule(()), np.ones(len(x), bool)
    while len(rule.tests) < max_tests and not bad[inside].all():
        before = np.log2(max(bad[inside].mean(), 1e-9))
        best = (1e-9, None)
        for k, name in enumerate(RATIOS):
            values = x[inside, k]
            for cut in np.unique(np.quantile(values, np.linspace(0.01, 0.99, 50))):
                low = values <= cut
                for op, hit in (("<=", low), (">", ~low)):
                    good = bad[inside][hit].sum()
                    gain = good * (np.log2(good / hit.sum()) - before) if good else 0
                    if gain > best[0]:
                        best = (gain, (name, op, float(cut)))
        if best[1] is None:
            break
        rule = Rule((*rule.tests, best[1]))
        inside = rule.covers(x)
    return rule


def _prune(rule: Rule, x: np.ndarray, bad: np.ndarray) -> Rule:
    """Drop the last tests as long as the rule is no less precise without them."""
    while len(rule.tests) > 1 and _precision(shorter := Rule(rule.tests[:-1]), x, bad) >= _precision(rule, x, bad):
        rule = shorter
    return rule


def learn_rules(x: np.ndarray, bad: np.ndarray, max_rules: int = 12, max_tests: int = 4, min_precision: float = 0.95) -> list[Rule]:
    """An ordered decision list that rejects bad texts, by sequential covering.

    ``x`` has the RATIOS of each labelled text. A rule is kept while at least ``min_precision``
    of the unseen texts that it rejects are bad; without bad texts the list is empty.
    """
    unseen = np.arange(len(x)) % 3 == 0
    rules: list[Rule] = []
    while len(rules) < max_rules and bad[~unseen].any():
        rule = _grow(x[~unseen], bad[~unseen], max_tests)
        if not rule.tests:
            break
        rule = _prune(rule, x[unseen], bad[unseen])
        if _precision(rule, x[unseen], bad[unseen]) < min_precision:
            break
        rules.append(rule)
        left = ~rule.covers(x)
        x, bad, unseen = x[left], bad[left], unseen[left]
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> list[Rule]:
    """Rules learned from about ``rows`` documents whose ``quality`` label is 0 or 1."""
    texts = labelled_texts(docs, labels, "quality", rows)
    table = text_statistics(texts, ["label"]).select("label", *[ratio(r).alias(r) for r in RATIOS])
    table = table.toPandas().sort_values(["label", *RATIOS], ignore_index=True)
    table = table.sample(frac=1, random_state=1)
    return learn_rules(table[list(RATIOS)].to_numpy(float), table["label"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated windows.
    ``rule`` is the number of the first rule that rejects the text, else null. ``kept`` is false
    if either rejects it. Null and empty texts fail the base test.
    """
    table = text_statistics(docs, keep)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    branches = [F.when(r.condition(), F.lit(k)) for k, r in enumerate(rules)]
    first = F.coalesce(*branches, F.lit(None).cast("int"))
    return table.withColumns({"base_failed": failed, "rule": first}).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def without_low_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, unchanged."""
    return restored(judge(set_aside(docs), rules).where("kept"), docs.columns)
