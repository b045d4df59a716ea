"""Decoding text one layer at a time, mapping each decoded character back to its source offset.

Decoded bytes are stored as Latin-1 text, one character per byte, so every layer can be searched the same way.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

Span = tuple[int, int]

URL_ESCAPE = r"%[0-9A-Fa-f]{2}"

# Backslash escapes, numeric character references, full-width forms of ASCII, and invisible characters.
# Inside a decoded layer the last two kinds are still UTF-8 bytes.
UNICODE_ESCAPE = (
    r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[xX][0-9A-Fa-f]{1,5};|&#[0-9]{1,6};"
    r"|\xc2\xad|[\xe2\xef][\x80-\xbf]{2}"
    "|[\uff01-\uff5e\\x00\u00ad\u200b-\u200d\u2060\ufeff]"
)

# Standard or URL-safe base64, on one line or wrapped as in MIME and PEM.
BASE64_RUN = r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]*|[A-Za-z0-9+/_-]{16,}"

ANY_ENCODING = f"{URL_ESCAPE}|{UNICODE_ESCAPE}|{BASE64_RUN}"

# Magic bytes of each compression format.
_COMPRESSION_SIGNATURES = rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"

_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS + 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
}

_INPUT_CHUNK_BYTES = 256

# Line-wrapped base64 counts as one word.
_WORD = r"(?:\S{60,}+\r?\n)++\S*|\S+"

_CONTEXT_WORDS = 2
"""Words of context on each side of an escape, since a secret's name, separator and value may be separate words."""


class Layer(NamedTuple):
    """Decoded text, the encoding it was decoded from, and a mapping from its spans to the outer layer's."""

    text: str
    encoding: str = ""
    outer: Layer | None = None
    outer_span: Callable[[int, int], Span] | None = None

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Map a span back to the original text and return it with the chain of encodings, outermost first."""
        layer, encodings = self, []
        while layer.outer is not None:
            start, end = layer.outer_span(start, end)
            encodings.append(layer.encoding)
            layer = layer.outer
        return (start, end), encodings[::-1]


def decode_layer(layer: Layer, max_length: int) -> Iterator[Layer]:
    """Yield every layer produced by one decoding step. Decompression stops once output exceeds ``max_length``."""
    for start, end in _find_escaped_spans(layer.text):
        span_text = layer.text[start:end]
        for encoding, pattern in (("url", URL_ESCAPE), ("unicode", UNICODE_ESCAPE)):
            if re.search(pattern, span_text):
                text, outer_span = _substitute(span_text, pattern, _unescape, start)
                yield Layer(text, encoding, layer, outer_span)
    for match in re.finditer(BASE64_RUN, layer.text):
        yield from _decode_base64_layers(layer, match)
    data = layer.text.encode("latin-1", "replace")
    for signature in re.finditer(_COMPRESSION_SIGNATURES, data):
        content, end = _decompress(
            signature.lastgroup, data, signature.start(), max_length
        )
        if content:
            stream_span = (signature.start(), end)
            yield Layer(
                content.decode("latin-1"),
                signature.lastgroup,
                layer,
                lambda *_, span=stream_span: span,
            )


def _find_escaped_spans(text: str) -> list[Span]:
    """Find spans of words with escapes, plus context. Decoding only these keeps deep nesting in a long text cheap."""
    escape_offsets = [
        match.start()
        for match in re.finditer(
            rf"(?:{URL_ESCAPE}|{UNICODE_ESCAPE})\S*", text, re.ASCII
        )
    ]
    word_spans = (
        [word.span() for word in re.finditer(_WORD, text, re.ASCII)]
        if escape_offsets
        else []
    )
    spans: list[Span] = []
    for position in escape_offsets:
        word_index = bisect_right(word_spans, (position, len(text))) - 1
        context = word_spans[
            max(word_index - _CONTEXT_WORDS, 0) : word_index + _CONTEXT_WORDS + 1
        ]
        start, end = context[0][0], context[-1][1]
        if spans and start < spans[-1][1]:
            start, _ = spans.pop()
        spans.append((start, end))
    return spans


def _unescape(escape: str) -> str:
    if len(escape) == 1:
        return chr(ord(escape) - 0xFEE0) if "\uff01" <= escape <= "\uff5e" else ""
    if not escape.isascii():
        return escape.encode("latin-1").decode()
    is_decimal = escape.startswith("&#") and escape[2].isdigit()
    return chr(int(escape.strip("%\\&#uxX;"), 10 if is_decimal else 16))


def _substitute(
    text: str, pattern: str, replace: Callable[[str], str], offset: int
) -> tuple[str, Callable[[int, int], Span]]:
    """Replace each match with at most one character, and map spans to the layer containing ``text`` at ``offset``."""
    starts, ends, removed_counts = [], [], [0]

    def replace_and_track(match: re.Match) -> str:
        replacement = replace(match[0])
        starts.append(match.start() - removed_counts[-1])
        ends.append(starts[-1] + len(replacement))
        removed_counts.append(removed_counts[-1] + len(match[0]) - len(replacement))
        return replacement

    def outer_span(start: int, end: int) -> Span:
        return (
            offset + start + removed_counts[bisect_right(ends, start)],
            offset + end + removed_counts[bisect_left(starts, end)],
        )

    return re.sub(pattern, replace_and_track, text), outer_span


def _decode_base64_layers(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """Decode a base64 match at all four alignments, since it may start with characters outside the encoded value."""
    encoded, wrapped_span = _substitute(match[0], r"\r?\n", lambda _: "", match.start())
    for offset in range(4):
        aligned = encoded[offset:]
        content = base64.urlsafe_b64decode(aligned + "A" * (-len(aligned) % 4))[
            : len(aligned) * 3 // 4
        ]

        def outer_span(start: int, end: int, offset: int = offset) -> Span:
            return wrapped_span(offset + start * 4 // 3, offset + (end * 4 + 2) // 3)

        yield Layer(content.decode("latin-1"), "base64", layer, outer_span)


def _decompress(
    codec: str, data: bytes, start: int, max_length: int
) -> tuple[bytearray, int]:
    """Decompress until EOF, an error or output exceeds ``max_length``; return the output and input end offset."""
    decompressor = _DECOMPRESSORS[codec]()
    content = bytearray()
    for position in range(start, len(data), _INPUT_CHUNK_BYTES):
        chunk = data[position : position + _INPUT_CHUNK_BYTES]
        try:
            content += decompressor.decompress(chunk, max_length + 1 - len(content))
        except (zlib.error, lzma.LZMAError, OSError):
            return content, position + len(chunk)
        if decompressor.eof:
            return content, position + len(chunk) - len(decompressor.unused_data)
        if len(content) > max_length:
            break
    return content, len(data)
