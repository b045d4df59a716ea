"""Split texts into sentences of normalized words, undoing simple word obfuscation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalake.llm.words import Words, positions_within_groups, run_starts

MAX_WORD_LENGTH = 24
"""Maximum characters per word. Longer runs without whitespace are split into multiple words."""

MAX_SENTENCE_LENGTH = 32
"""Maximum words per sentence. Longer runs without terminal punctuation are split into multiple sentences."""

_MIN_SPELLED_OUT_LENGTH = 3


class Sentences(NamedTuple):
    """The distinct words of each sentence, stored as (sentence index, ``vocabulary`` index) pairs."""

    vocabulary: list[str]
    sentence_of: np.ndarray
    word_of: np.ndarray
    rows: np.ndarray
    """Row index of each sentence's source text, in ascending order."""

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary entry, over each sentence."""
        return np.bincount(
            self.sentence_of, word_values[self.word_of], minlength=len(self.rows)
        )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences, lowercasing words, stripping non-letters and rejoining s p e l l e d out words."""
    words = Words.of(
        pc.replace_substring_regex(texts, rf"\S{{{MAX_WORD_LENGTH}}}", r"\0 ")
    )
    tokens = words.flat.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"\PL+", ""
    ).dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    rows = words.rows()
    vocabulary = np.asarray(normalized.dictionary).tolist()
    word_ids = normalized.indices.to_numpy()[token_ids]

    is_single_letter = (pc.utf8_length(normalized.dictionary).to_numpy() == 1)[word_ids]
    starts, lengths = _split_runs(run_starts(rows, is_single_letter), MAX_WORD_LENGTH)
    is_spelled_out = is_single_letter[starts] & (lengths >= _MIN_SPELLED_OUT_LENGTH)
    for start, length in zip(
        starts[is_spelled_out].tolist(), lengths[is_spelled_out].tolist(), strict=True
    ):
        vocabulary.append(
            "".join(
                vocabulary[word] for word in word_ids[start : start + length].tolist()
            )
        )
        word_ids[start] = len(vocabulary) - 1

    is_sentence_end = np.asarray(
        pc.match_substring_regex(tokens.dictionary, r"[.!?]\PL*$")
    )[token_ids]
    starts, lengths = _split_runs(
        run_starts(rows) | np.roll(is_sentence_end, 1), MAX_SENTENCE_LENGTH
    )
    pairs = np.sort(np.repeat(np.arange(len(starts)) << 32, lengths) | word_ids)
    pairs = pairs[run_starts(pairs)]
    return Sentences(
        vocabulary, (pairs >> 32).astype(np.int32), pairs.astype(np.int32), rows[starts]
    )


def _split_runs(is_start: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of runs, splitting those longer than ``max_length``."""
    lengths = np.diff(np.flatnonzero(is_start), append=len(is_start))
    starts = np.flatnonzero(positions_within_groups(lengths) % max_length == 0)
    return starts, np.diff(starts, append=len(is_start))
