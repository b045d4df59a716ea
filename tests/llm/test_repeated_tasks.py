"""Test corpus operators when tasks fail partway and are retried, as happens after executor loss."""

import pytest

from tests.comparison import assert_same_rows
from tests.llm.made_up import make_documents_df, random_words
from tests.test_repeated_tasks import fail_first_attempt
from vitalake.llm.substrings import remove_repeated_spans


@pytest.mark.parametrize("operator", [remove_repeated_spans])
def test_task_retries_produce_same_rows(spark, operator):
    texts = (
        " ".join(random_words(seed, 30) + random_words(seed % 5, 40))
        for seed in range(40)
    )
    docs = make_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    assert_same_rows(operator(fail_first_attempt(docs)), operator(docs))
