"""Text quality rules, evaluated as a cascade that short-circuits at the first failed rule.

Each rule is first profiled on a sample to measure its cost and which texts it rejects. The cascade starts with the
rule that rejects the most texts per second, and each rule only evaluates texts that passed the earlier ones. Rule
order affects the runtime and which failure is reported, never whether a text is kept.

Null and empty texts have no words, so the standard rules reject them. Texts are never truncated, and duplicate rows
get the same result. Only the ``text`` column is read. Empty input produces empty output.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import (
    WORD_PATTERN,
    Words,
    combine_hashes,
    coverage_mask,
    mark_duplicates,
    slice_ranges,
    slice_batches,
    use_small_batches,
)

SAMPLE_ROWS = 2000
"""Approximate number of texts sampled to profile and rank the rules."""


class TextBatch:
    """A batch of texts with their tokenized words and lazily computed, cached metrics."""

    def __init__(
        self,
        texts: pa.Array,
        words: Words | None = None,
        cache: Mapping[str, np.ndarray] | None = None,
    ):
        self.texts = texts.fill_null("")
        self.words = Words.of(texts) if words is None else words
        self._known = dict(cache or {})

    def __getitem__(self, measure: str) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = np.asarray(MEASURES[measure](self), np.int64)
        return self._known[measure]

    def of_rows(self, mask: np.ndarray) -> TextBatch:
        cache = {measure: values[mask] for measure, values in self._known.items()}
        return TextBatch(self.texts.filter(mask), self.words.of_rows(mask), cache)


def _get_nonblank_lines(texts: TextBatch) -> Words:
    parts = pc.split_pattern(texts.texts, "\n")
    lines = Words(parts.flatten(), parts.value_lengths().to_numpy())
    return lines.where(np.asarray(pc.match_substring_regex(lines.flat, WORD_PATTERN)))


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    lines = _get_nonblank_lines(texts)
    _, keep_mask = mark_duplicates(
        lines.rows() * len(lines.flat)
        + lines.flat.dictionary_encode().indices.to_numpy()
    )
    return lines.totals(~keep_mask)


def _count_repeated_words(texts: TextBatch, width: int = 3) -> np.ndarray:
    words = texts.words
    rows, positions, fingerprints = words.windows(width)
    is_repeated, _ = mark_duplicates(combine_hashes([rows, fingerprints]))
    return words.totals(
        coverage_mask(
            len(words.flat), (words.bounds[rows] + positions)[is_repeated], width
        )
    )


MEASURES: dict[str, Callable[[TextBatch], np.ndarray | pa.Array]] = {
    "n_words": lambda texts: texts.words.counts,
    "word_chars": lambda texts: texts.words.totals(pc.utf8_length(texts.words.flat)),
    "n_symbols": lambda texts: pc.count_substring_regex(texts.texts, "[#*$%&|<>]"),
    "n_capital_words": lambda texts: texts.words.totals(
        pc.ascii_is_upper(texts.words.flat)
    ),
    "n_letter_words": lambda texts: texts.words.totals(
        pc.match_substring_regex(texts.words.flat, r"\pL")
    ),
    "n_lines": lambda texts: _get_nonblank_lines(texts).counts,
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}
"""Metrics available to rules. Only lines containing a word are counted, and a line is a duplicate if it equals an
earlier one. Repeated words are those covered by a word trigram that occurs more than once in the text."""


@dataclass(frozen=True)
class Rule:
    """Thresholds for a metric or, if ``per_100`` is set, for its value as a percentage of that second metric."""

    name: str
    measure: str
    per_100: str | None = None
    at_least: int = 0
    at_most: int | None = None

    def rejects(self, texts: TextBatch) -> np.ndarray:
        value, scale = (
            (100 * texts[self.measure], texts[self.per_100])
            if self.per_100
            else (texts[self.measure], 1)
        )
        below_min = value < self.at_least * scale
        return (
            below_min
            if self.at_most is None
            else below_min | (value > self.at_most * scale)
        )


STANDARD_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per_100="n_words", at_most=50),
    Rule("repeated_lines", "n_dup_lines", per_100="n_lines", at_most=60),
    Rule("symbols", "n_symbols", per_100="n_words", at_most=20),
    Rule("shouting", "n_capital_words", per_100="n_words", at_most=50),
    Rule("few_letters", "n_letter_words", per_100="n_words", at_least=70),
    Rule("word_length", "word_chars", per_100="n_words", at_least=200, at_most=1500),
)


def order_by_rejection_per_cost(
    costs: Sequence[float], failure_counts: Mapping[tuple[int, ...], int]
) -> list[int]:
    """Greedily rank rules, given their costs in seconds and the text count for each combination of failed rules.

    A rule's gain counts only texts that no earlier rule rejects. Rules with no gain come last, cheapest first.
    """
    order: list[int] = []
    while len(order) < len(costs):
        gains: Counter[int] = Counter()
        for failed_rules, count in failure_counts.items():
            if not any(rule in order for rule in failed_rules):
                gains.update(dict.fromkeys(failed_rules, count))
        candidates = (rule for rule in range(len(costs)) if rule not in order)
        order.append(
            max(
                candidates,
                key=lambda rule: (gains[rule] / max(costs[rule], 1e-9), -costs[rule]),
            )
        )
    return order


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Order the rules to minimize expected runtime, by profiling them on about ``sample_rows`` rows of ``docs``."""

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, seconds, rejected = Words.of(batch["text"]), [], []
            for rule in rules:
                start_time = time.thread_time()
                rejected.append(rule.rejects(TextBatch(batch["text"], words)))
                seconds.append((time.thread_time() - start_time) / len(batch))
            failed_rules = pa.array(
                [np.flatnonzero(flags) for flags in np.transpose(rejected)],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {"broken": failed_rules, "seconds": [seconds] * len(batch)}
            )

    use_small_batches(docs.sparkSession)
    if len(rules) < 2:
        return list(rules)
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    # Use few partitions: timing a handful of texts in each of many tasks would measure only overhead.
    profiles = sample.repartition(2).mapInArrow(
        profile_rules, "broken array<long>, seconds array<double>"
    )
    costs = F.array(*(F.sum(F.col("seconds")[index]) for index in range(len(rules))))
    groups = (
        profiles.groupBy("broken")
        .agg(F.count("*").alias("texts"), costs.alias("seconds"))
        .collect()
    )
    seconds = [
        sum(group.seconds[index] for group in groups) for index in range(len(rules))
    ]
    order = order_by_rejection_per_cost(
        seconds, {tuple(group.broken): group.texts for group in groups}
    )
    return [rules[index] for index in order]


def find_first_failed_rule(texts: TextBatch, cascade: Sequence[Rule]) -> pa.Array:
    """Return the name of the first failed rule for each text, or null if all pass. Rejected texts skip later rules."""
    failed_rules = np.full(len(texts.texts), None, object)
    remaining = np.arange(len(failed_rules))
    for rule in cascade:
        rejected = rule.rejects(texts)
        if rejected.any():
            failed_rules[remaining[rejected]] = rule.name
            texts = texts.of_rows(~rejected)
            remaining = remaining[~rejected]
    return pa.array(failed_rules, pa.string())


def evaluate_rules(
    text: Column | str, cascade: Sequence[Rule], measures: Sequence[str] = ()
) -> Column:
    """Return a struct of ``broken_rule`` and the requested ``measures``, which are computed even for rejected texts."""

    def evaluate_slice(texts: TextBatch) -> pa.Array:
        values = [texts[measure] for measure in measures]
        return pa.StructArray.from_arrays(
            [find_first_failed_rule(texts, cascade), *values],
            ["broken_rule", *measures],
        )

    @F.arrow_udf(
        ", ".join(["broken_rule string", *(f"{measure} long" for measure in measures)])
    )
    def evaluate_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [evaluate_slice(TextBatch(texts[rows])) for rows in slice_ranges(texts)]
        )

    return evaluate_udf(text)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows whose text passes every rule, preserving all columns."""
    return docs.where(
        evaluate_rules("text", plan_cascade(docs, rules))["broken_rule"].isNull()
    )
