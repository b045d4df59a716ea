import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import make_documents_df, random_words
from vitalake.llm import quality
from vitalake.llm.quality import (
    STANDARD_RULES,
    Rule,
    TextBatch,
    find_first_failed_rule,
    order_by_rejection_per_cost,
)

CLEAN_WORDS = random_words(1, 60)


def test_text_metrics_match_hand_computed_values():
    batch = TextBatch(
        pa.array(["a b c\n\n \na b c\nÉ #*\u00a0X\x0b12", None, "", " \t", "a a a a"])
    )
    assert {metric: batch[metric].tolist() for metric in quality.MEASURES} == {
        "n_words": [9, 0, 0, 0, 4],
        "word_chars": [13, 0, 0, 0, 4],
        "n_symbols": [2, 0, 0, 0, 0],
        "n_capital_words": [1, 0, 0, 0, 0],
        "n_letter_words": [8, 0, 0, 0, 4],
        "n_lines": [3, 0, 0, 0, 1],
        "n_dup_lines": [1, 0, 0, 0, 0],
        "n_repeat_words": [6, 0, 0, 0, 4],
    }


@pytest.mark.parametrize(
    ("words", "broken"),
    [
        (CLEAN_WORDS[:50], None),
        (CLEAN_WORDS[:49], "too_short"),
        (CLEAN_WORDS[:45] + CLEAN_WORDS[:15], None),
        (CLEAN_WORDS[:44] + CLEAN_WORDS[:15], "repeated_phrases"),
        (CLEAN_WORDS + ["\nmenu\n"] * 5, "repeated_lines"),
        ([f"{word}###" for word in CLEAN_WORDS], "symbols"),
        ([word.upper() for word in CLEAN_WORDS], "shouting"),
        (CLEAN_WORDS + [str(number) for number in range(100, 140)], "few_letters"),
        ([word * 5 for word in CLEAN_WORDS], "word_length"),
    ],
)
def test_reports_expected_failed_rule(words, broken):
    assert find_first_failed_rule(
        TextBatch(pa.array([" ".join(words)])), STANDARD_RULES
    ).to_pylist() == [broken]


def test_later_rules_skip_already_rejected_texts(monkeypatch):
    evaluated_texts = []

    def record_evaluated_texts(batch: TextBatch) -> np.ndarray:
        evaluated_texts.extend(batch.texts.to_pylist())
        return np.zeros(len(batch.texts))

    monkeypatch.setitem(quality.MEASURES, "costly", record_evaluated_texts)
    cascade = [Rule("short", "n_words", at_least=2), Rule("other", "costly")]
    assert find_first_failed_rule(
        TextBatch(pa.array(["a", "a b", None])), cascade
    ).to_pylist() == ["short", None, "short"]
    assert evaluated_texts == ["a b"]


def test_orders_rules_by_marginal_rejections_per_second():
    # Rule 1 rejects the most but is slow, rule 2 is redundant with rule 0, and rule 4 never fires.
    outcomes = {(0, 2): 30, (1,): 50, (3,): 10, (): 100}
    assert order_by_rejection_per_cost([1.0, 10.0, 1.5, 1.0, 0.1], outcomes) == [
        0,
        3,
        1,
        4,
        2,
    ]


def test_cascade_starts_with_only_rejecting_rule(spark):
    docs = make_documents_df(
        spark,
        [(doc_id, " ".join(random_words(doc_id, 60)).upper()) for doc_id in range(20)],
    )
    cascade = quality.plan_cascade(docs)
    assert cascade[0].name == "shouting"
    assert set(cascade) == set(STANDARD_RULES)


def test_filters_edge_case_rows_and_preserves_columns(spark):
    long_doc_words = random_words(2, 700_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(CLEAN_WORDS)),
        (3, " ".join(CLEAN_WORDS)),
        (None, " ".join(CLEAN_WORDS)),
    ]
    rows += [
        (4, " ".join(long_doc_words)),
        (5, " ".join(long_doc_words[:50_000] + ["spam"] * 50_001)),
    ]
    docs = make_documents_df(spark, rows)
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(
        (row.doc_id or 0) for row in filtered_df.select("doc_id").collect()
    ) == [0, 3, 3, 4]
    assert quality.filter_by_quality(make_documents_df(spark, [])).collect() == []
