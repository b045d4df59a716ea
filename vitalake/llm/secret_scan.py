"""Detect and redact credentials, including those inside nested encodings.

The scan is a breadth-first search starting from the original text. Each layer is scanned, and anything decoded from it
(URL and Unicode escapes, base64, compressed streams) is queued, until no new layers remain. Layers already seen at the
same span are skipped to prevent cycles. Findings are mapped back to code point offsets in the original text.

Null and empty texts have no secrets and are left unchanged. Texts are never truncated. Rows are scanned independently
without a shuffle, so duplicate rows get the same result and empty input produces empty output. No other column is read.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.decoding import ANY_ENCODING, Layer, decode_layer
from vitalake.llm.words import use_small_batches


class Detector(NamedTuple):
    """A regex for one kind of secret. Its only capture group is the secret, of at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", 16),
    Detector("hex", r"([0-9a-f]{32,})", 32),
)

OPAQUE = "opaque"
"""The kind reported for a span too large to scan once decoded, such as a decompression bomb. Treated as a secret."""

KINDS = (*(detector.kind for detector in DETECTORS), OPAQUE)

EXPANSION_ALLOWANCE = 16 << 20
EXPANSION_FACTOR = 16
"""Character budget across a text's layers: a base plus a multiple of its length. Layers over budget are ``OPAQUE``."""

PLACEHOLDER = "[SECRET]"

_PREFILTER_PATTERN = "|".join(
    [*(detector.pattern for detector in DETECTORS), ANY_ENCODING]
)


class Secret(NamedTuple):
    """A detected secret's span in code points (end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def scan(text: str, full_match: bool = False) -> list[Secret]:
    """Return the secrets in a text, sorted by start offset and then in ``KINDS`` order.

    The span of an assignment covers only its value; with ``full_match`` it starts at the key name.
    """
    budget = EXPANSION_ALLOWANCE + EXPANSION_FACTOR * len(text)
    findings: dict[tuple[str, int, int], list[str]] = {}
    queue, seen = deque([Layer(text)]), set()
    while queue:
        layer = queue.popleft()
        for kind, pattern, min_length in DETECTORS:
            for match in re.finditer(pattern, layer.text, re.ASCII):
                if len(match[1]) >= min_length:
                    span, encodings = layer.trace(*match.span(0 if full_match else 1))
                    findings.setdefault((kind, *span), encodings)
        for decoded in decode_layer(layer, budget):
            span, encodings = decoded.trace(0, len(decoded.text))
            if not decoded.text or (span, decoded.text) in seen:
                continue
            if len(decoded.text) > budget:
                findings.setdefault((OPAQUE, *span), encodings)
            else:
                budget -= len(decoded.text)
                seen.add((span, decoded.text))
                queue.append(decoded)
    secrets = (Secret(*key, encodings) for key, encodings in findings.items())
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def redact(text: str, placeholder: str = PLACEHOLDER) -> str:
    """Replace each secret, or group of overlapping secrets, with a single placeholder."""
    parts, last_end = [], 0
    for secret in scan(text):
        if secret.start >= last_end:
            parts += [text[last_end : secret.start], placeholder]
        last_end = max(last_end, secret.end)
    return "".join([*parts, text[last_end:]])


def detect_secrets(text: Column | str, full_match: bool = False) -> Column:
    """Apply ``scan`` to a text column and return the findings as an array of structs."""

    @F.arrow_udf(
        "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
    )
    def scan_udf(texts: pa.Array) -> pa.Array:
        fields = {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
        }
        findings = {
            row: scan(text, full_match) for row, text in _prefilter_texts(texts)
        }
        return pa.array(
            [findings.get(row, []) for row in range(len(texts))],
            pa.list_(pa.struct(fields)),
        )

    return scan_udf(text)


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Redact secrets in the ``text`` column, preserving all rows and columns of ``docs``."""

    @F.arrow_udf("string")
    def redact_candidates_udf(texts: pa.Array) -> pa.Array:
        redacted = {
            row: redact(text, placeholder) for row, text in _prefilter_texts(texts)
        }
        return pa.array([redacted.get(row) for row in range(len(texts))], pa.string())

    use_small_batches(docs.sparkSession)
    return docs.withColumn("text", F.coalesce(redact_candidates_udf("text"), "text"))


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield candidate (row, text) pairs. One vectorized pass skips the many texts with nothing to detect or decode."""
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    ).tolist():
        yield row, texts[row].as_py()
