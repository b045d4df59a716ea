from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.made_up import random_words, table
from vitalake.session import get_shared_dir

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Fake credential for testing.
CREDENTIAL = "password=made-up-123"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {
        1: " ".join(random_words(1, 200)),
        2: " ".join(random_words(1, 195)),
        3: " ".join(random_words(1, 200)),
        4: " ".join([*random_words(4, 80), CREDENTIAL]),
        5: " ".join(random_words(5, 30_000)),
        6: "junk " * 100,
        7: "",
        8: None,
    }


def test_empty_corpus_produces_no_sequences_and_cleans_up_intermediates(
    spark, tmp_path
):
    table(spark, [], DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
    assert len(set(shared_dir.iterdir()) - paths_before) <= 3
