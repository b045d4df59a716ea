"""Tokenize texts into training examples.

Token ids are stored as ``binary``, four little-endian bytes each, so Spark can slice and concatenate them without
decoding. Read them with ``numpy.frombuffer(ids, "<u4")``.
"""

import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalake.llm.words import Words, slice_batches, string_hashes, use_small_batches

ID_BYTES = 4

WORD_CACHE_SIZE = 1_500_000
"""Number of words above which a worker resets its token id cache."""

_WORDS_PER_CALL = 200

# Latin letters, which remain letters under any normalization, optionally followed by ASCII punctuation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"

_PROBE_TEXT = " It's\t1.\n\n(Two)\r\x0b\x0cWörds,  APART?! dogs' "


def ids_to_bytes(*ids: int) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return np.array(ids, "<u4").tobytes()


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


class Encoder:
    """Encodes texts without special tokens.

    Some tokenizers use an end-of-word suffix, ignore case and whitespace, and split punctuation from letters. For
    these, a text's ids are the concatenation of its words' ids, so each distinct word is encoded only once, which is
    several times faster. A probe text checks for this property; all other tokenizers encode full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._memory = _WordCache()
        self._by_word = bool(suffix) and self._word_by_word(
            pa.array([_PROBE_TEXT])
        ) == self._whole([_PROBE_TEXT])

    def __call__(self, texts: pa.Array) -> pa.Array:
        return (
            self._word_by_word(texts)
            if self._by_word
            else self._whole(texts.fill_null("").to_pylist())
        )

    def _whole(self, texts: list[str]) -> pa.Array:
        return pa.array([self._ids(text).tobytes() for text in texts], pa.binary())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        dict_encoded = words.flat.dictionary_encode()
        parts = _split_trailing_punctuation(dict_encoded.dictionary).dictionary_encode()
        if len(self._memory.words) > WORD_CACHE_SIZE:
            self._memory = _WordCache()
        ids_per_part = self._memory.look_up(parts.dictionary, self._encode_parts).take(
            parts.indices
        )
        ids_per_word = _concatenate(ids_per_part, np.arange(0, len(parts) + 1, 2))
        return _concatenate(ids_per_word.take(dict_encoded.indices), words.bounds)

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        is_alpha = np.asarray(pc.utf8_is_alpha(parts))
        words = np.asarray(parts.filter(is_alpha)).tolist()
        encoded = [self._whole(parts.filter(~is_alpha).to_pylist())]
        encoded += [
            self._together(words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _together(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words in a single tokenizer call.

        Each word yields at least one end-of-word token, so a count mismatch means that some word yielded several. In
        that case, fall back to encoding each word separately.
        """
        ids = self._ids(" ".join(words))
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            _split_buffer(pa.py_buffer(ids), np.append(0, ends) * ID_BYTES)
            if len(ends) == len(words)
            else self._whole(words)
        )


class _WordCache:
    """Cache of token ids by word. Backed by arrays, which are much faster and smaller than a dict."""

    def __init__(self) -> None:
        self.words = pa.array([""])
        self._ids = pa.array([b""])
        self._sorted_hashes = string_hashes(self.words)
        self._rows = np.zeros(1, int)

    def look_up(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of ``words``, which must be distinct, calling ``encode_fn`` for cache misses."""
        hashes = string_hashes(words)
        positions = np.searchsorted(self._sorted_hashes, hashes)
        rows = self._rows.take(positions, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self.words.take(rows), words))
        misses = misses[np.argsort(hashes[misses])]
        rows[misses] = len(self.words) + np.arange(len(misses))
        self._sorted_hashes = np.insert(
            self._sorted_hashes, positions[misses], hashes[misses]
        )
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, encode_fn(words.take(misses))])
        return self._ids.take(rows)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two consecutive elements.

    A word matching ``_PLAIN_WORD_PATTERN`` yields its ASCII-lowercased letters and its trailing punctuation. Any other
    word yields itself and an empty string.
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    words = pc.if_else(is_plain, pc.ascii_lower(words), words)
    stem_lengths = pc.binary_length(
        pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), words)
    ).to_numpy()
    part_lengths = np.column_stack(
        [stem_lengths, pc.binary_length(words).to_numpy() - stem_lengths]
    )
    [concatenated] = _concatenate(words.cast(pa.binary()), np.array([0, len(words)]))
    return _split_buffer(
        concatenated.as_buffer(), np.append(0, np.cumsum(part_lengths))
    ).cast(pa.string())


def _split_buffer(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )


def _concatenate(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), pa.scalar(b""))


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_id: int, prompt_col: str | None = None
) -> DataFrame:
    """Return one example per row: ``doc_id``, the ``ids`` of its ``text`` followed by ``eos_id``, and ``loss_spans``.

    For instruction data, the ids of ``prompt_col`` are prepended and excluded from the loss. Nulls are treated as
    empty texts, so every example contains at least the EOS token. The tokenizer is read on the driver and broadcast.
    """
    use_small_batches(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        for batch in slice_batches(batches):
            ids = {column: encoder(batch[column]) for column in ("prompt", "text")}
            yield pa.record_batch({"doc_id": batch["doc_id"], **ids})

    prompts = F.col(prompt_col) if prompt_col else F.lit("")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), prompts.alias("prompt"), "text"
    )
    encoded = texts.mapInArrow(
        encode_batches, "doc_id long, prompt binary, text binary"
    )
    start, length = (
        F.expr(f"length({column}) DIV {ID_BYTES}") for column in ("prompt", "text")
    )
    return encoded.select(
        "doc_id",
        F.concat("prompt", "text", F.lit(ids_to_bytes(eos_id))).alias("ids"),
        F.array(
            F.struct(start.alias("start"), (start + length + 1).alias("end"))
        ).alias("loss_spans"),
    )
