"""Quality rules as a ledger: measure every text once, keep one failure bit per rule, decide later.

``measure`` reads each text once and adds its measurements. ``add_failures`` evaluates every rule on
them and stores the outcome as one bit mask. A policy is a named, versioned set of rules, so applying
it, comparing versions or asking what each rule costs (``ablation``) is integer arithmetic over the
stored masks and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cabflow.llm import textblocks as tb
from cabflow.llm import toxicity

SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """A text fails the rule where ``fails`` is true; null counts as not failed."""

    name: str
    fails: Column


@dataclass(frozen=True)
class Policy:
    """A version of the decision: a text is kept if it fails none of these rules."""

    version: str
    rules: tuple[str, ...]


def default_rules() -> tuple[Rule, ...]:
    """Rules in the order of their bits. Append new ones at the end: stored masks stay valid."""
    words = F.col("n_words")
    return (
        Rule("few_words", words < 50),
        Rule("repeated_phrases", 100 * F.col("n_repeat_words") > 50 * words),
        Rule("symbols", 10 * F.col("n_symbols") > 3 * words),
        Rule("word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("capitals", 2 * F.col("n_capitals") > F.col("word_chars")),
        Rule("toxic", F.col("toxicity") > 0),
    )


BASE = ("few_words", "repeated_phrases")
POLICIES = (
    Policy("base", BASE),
    Policy("v1", (*BASE, "symbols", "word_length", "repeated_lines", "capitals")),
    Policy("v2", (*BASE, "symbols", "word_length", "repeated_lines", "capitals", "toxic")),
)


def _counts(rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, minlength=n).astype(np.int64)


def _repeated(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does it occur more than once in its row, and does it repeat an earlier one there?"""
    order = np.lexsort((values, rows))  # stable: equal values stay in text order
    v, r = values[order], rows[order]
    again = np.zeros(len(v), bool)
    again[1:] = (v[1:] == v[:-1]) & (r[1:] == r[:-1])
    more = again.copy()
    more[:-1] |= again[1:]
    out = np.empty((2, len(v)), bool)
    out[0, order], out[1, order] = more, again
    return out[0], out[1]


def _measure_block(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> list[np.ndarray]:
    n = len(offsets) - 1
    row_of = lambda at: np.searchsorted(offsets, at, side="right") - 1
    inside = tb.NOT_SPACE[data]
    starts, ends = tb.runs(inside, offsets)
    rows = row_of(starts)
    n_words = _counts(rows, n)
    sums = tb.prefix_sums(data)
    per_row = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))[offsets])

    words = tb.slice_hashes(sums, starts, ends)
    word_offsets = np.concatenate(([0], np.cumsum(n_words)))
    windows, window_rows = tb.shingle_hashes(words, word_offsets, 3)
    full = n_words[window_rows] >= 3
    windows, window_rows = windows[full], window_rows[full]
    # The k-th full window of a row begins at the row's k-th word.
    made = np.maximum(n_words - 2, 0)
    first = np.arange(len(windows)) - np.repeat(np.cumsum(made) - made, made) + word_offsets[window_rows]
    more, _ = _repeated(windows, window_rows)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[first[more] + k] = True

    # Lines end at a line feed or at the end of the row; only those with a word count.
    line_starts, line_ends = tb.runs(data != 0x0A, offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_rows = row_of(line_starts)
    _, again = _repeated(tb.slice_hashes(sums, line_starts, line_ends), line_rows)

    return [
        n_words,
        per_row(inside & ((data & 0xC0) != 0x80)),
        per_row(symbols[data]),
        _counts(line_rows[again], n),
        _counts(rows[covered], n),
        _counts(line_rows, n),
        per_row((data >= 0x41) & (data <= 0x5A)),
    ]


def measure(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), wording: toxicity.Model | None = None) -> DataFrame:
    """``keep`` columns and the measurements of each row's whole text.

    A word is a run of characters other than ASCII white space. ``word_chars`` counts the characters
    in words, ``n_dup_lines`` the lines with a word that equal an earlier line, ``n_repeat_words`` the
    words in three-word windows that occur twice or more in the text. A null or blank text counts
    zero throughout. ``toxicity`` is the score by ``wording``, toxic above zero, and null without a model. Each row is measured by itself, so repeated rows repeat their result; a table
    without rows gives none. ``keep`` may name any columns but the measurements.
    """
    symbols = tb.members(*((ord(c), ord(c)) for c in SYMBOLS))
    kept = docs.select(*keep, F.col(text).alias("__text"))
    schema = StructType([*kept.schema.fields[:-1], *(StructField(c, LongType()) for c in COUNTS), StructField("toxicity", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, scores = [], []
            for _, _, data, offsets in tb.blocks(batch.column(len(keep))):
                parts.append(_measure_block(data, offsets, symbols))
                scores.append(toxicity.scores(wording, data, offsets) if wording else np.full(len(offsets) - 1, np.nan))
            if parts:
                found = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts, strict=True)]
                found.append(pa.array(np.concatenate(scores), pa.float64(), from_pandas=True))  # NaN becomes null
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*keep, *COUNTS, "toxicity"])

    return kept.mapInArrow(run, schema)


def add_failures(measured: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failures``: bit i is set where rule i fails. At most 63 rules fit one ledger."""
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    bits = [F.when(rule.fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules)]
    total = F.lit(0).cast("long")
    for bit in bits:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failures", total)


def mask(names: Sequence[str], rules: Sequence[Rule]) -> int:
    """The bits of the named rules. An unknown name is an error, so that no policy loses a rule unseen."""
    place = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << place[name] for name in set(names))


def passes(policy: Policy, rules: Sequence[Rule]) -> Column:
    """True where the ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy.rules, rules)).cast("long")) == 0


def ablation(ledger: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule]) -> DataFrame:
    """What each rule does in each policy: texts that fail it, and texts that only it rejects.

    The ledger is first counted by mask, so the comparison reads at most one row per combination of
    failures that occurs.
    """
    terms = [
        (policy.version, rule, mask(policy.rules, rules), mask([rule], rules)) for policy in policies for rule in policy.rules
    ]
    table = ledger.sparkSession.createDataFrame(terms, "policy string, rule string, policy_bits long, rule_bit long")
    masks = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    failed = F.col("failures").bitwiseAND(F.col("policy_bits"))
    return (
        masks.join(F.broadcast(table))
        .groupBy("policy", "rule")
        .agg(
            F.sum(F.when(failed.bitwiseAND(F.col("rule_bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(failed == F.col("rule_bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
        )
    )


def keep_passing(
    docs: DataFrame, policy: Policy, *, rules: Sequence[Rule] | None = None, text: str = "text", wording: toxicity.Model | None = None
) -> DataFrame:
    """The documents that pass the policy, with all their columns. Without ``wording`` none counts as toxic."""
    rules = rules or default_rules()
    packed = docs.select(F.struct("*").alias("__row"), F.col(text).alias("text"))
    return add_failures(measure(packed, keep=["__row"], wording=wording), rules).where(passes(policy, rules)).select("__row.*")
