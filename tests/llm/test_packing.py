import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import table
from vitalake.llm.packing import (
    SequenceLimits,
    split_examples,
    pack_sequences,
    place_pieces,
)
from vitalake.llm.tokens import Encoder, ids_to_bytes, get_tokenizer_path


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    texts = [
        None,
        "",
        " \n",
        "It's  ΣΑΣ\u00a0İ \u0301e\u0301\x1c😀 12,5\r\n",
        "a<|endoftext|>b",
        "it's a b it's",
    ]
    fragments = [*"aAJéÉßİΣ中1²'.,!<|> \n", "'s", "'LL", "\u030c", "\u00a0", "\u0958"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=30)) for seed in range(2000)
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    expected = [
        ids_to_bytes(*tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]
    assert (
        encoder(pa.array(texts)).to_pylist()
        == encoder(pa.array(texts)).to_pylist()
        == expected
    )


def test_packs_complementary_pieces_into_same_sequence():
    # Longest-first packing would pair the two pieces with few loss tokens and need three sequences.
    lengths = np.array([50, 50, 45, 45])
    loss_tokens = np.array([5, 5, 45, 45])
    sequences = pack_sequences(
        lengths, loss_tokens, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert [sorted(loss_tokens[sequence]) for sequence in sequences] == [
        [5, 45],
        [5, 45],
    ]


def test_rejects_piece_exceeding_sequence_limits():
    with pytest.raises(ValueError, match="exceeds"):
        pack_sequences(
            np.array([9]), np.array([9]), SequenceLimits(tokens=10, loss_tokens=8)
        )


def test_packing_windows_within_task_get_distinct_sequence_ids(spark, as_if_large):
    pieces_df = spark.range(20_000).selectExpr(
        "id % 97 + 1 AS length", "0L AS loss_tokens"
    )
    sequences_df = (
        place_pieces(pieces_df, SequenceLimits(tokens=256), expected_pieces=5000)
        .groupBy("sequence_id")
        .sum("length")
    )
    sizes = [size for _, size in sequences_df.collect()]
    assert max(sizes) == 256
    assert (
        sum(sizes) == sum(i % 97 + 1 for i in range(20_000)) > 0.99 * 256 * len(sizes)
    )


def test_split_examples_handles_missing_token_ids_and_loss_spans(spark):
    schema = "doc_id long, ids binary, loss_spans array<struct<start: long, end: long>>"
    examples_df = table(
        spark, [(1, None, None), (2, b"", []), (3, ids_to_bytes(5, 6), None)], schema
    )
    assert split_examples(examples_df, SequenceLimits()).select(
        "doc_id", "length", "loss_tokens"
    ).collect() == [(3, 2, 0)]
