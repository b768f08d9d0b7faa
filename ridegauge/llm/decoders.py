"""Decode one layer of each encoded segment in a byte string, mapping decoded bytes back to their source offsets."""

import base64
import bz2
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import zstandard

Span = tuple[int, int]

_URL_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}")
# Form encoding writes spaces as "+". This matters only next to an assignment operator; elsewhere "+" may be base64.
_FORM_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}|\+")
_SPACED_FORM_SIGN = re.compile(rb"%3[ADad](?:\+|(?<=\+...))")
# Named escape sequences and entities used in JSON, string literals and XML.
_NAMED_CHARACTERS = {
    rb"\\": b"\\",
    rb"\"": b'"',
    rb"\'": b"'",
    rb"\/": b"/",
    rb"\n": b"\n",
    rb"\r": b"\r",
    b"&amp;": b"&",
    b"&quot;": b'"',
    b"&apos;": b"'",
}
_NUMBERED_CHARACTER = (
    rb"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}"
    rb"|&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};"
)
_FULL_WIDTH_ASCII_PATTERN = rb"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
# Non-printing characters: null bytes in UTF-16 text, the soft hyphen, and zero-width spaces and joiners.
_INVISIBLE_CHARACTERS = "\x00\xad\u200b\u200c\u200d\u2060\ufeff"
_INVISIBLE_RUNS = [
    b"%s(?:%s)*+" % (character, character)
    for character in map(str.encode, _INVISIBLE_CHARACTERS)
]
_UNICODE_OBFUSCATION = re.compile(
    b"|".join(
        [
            *map(re.escape, _NAMED_CHARACTERS),
            _NUMBERED_CHARACTER,
            _FULL_WIDTH_ASCII_PATTERN,
            *_INVISIBLE_RUNS,
        ]
    )
)

# 22 characters encode 16 bytes, the minimum secret length. Matches standard, URL-safe and line-wrapped base64.
_BASE64_RUN = re.compile(rb"[A-Za-z0-9+/_-]{22,}(?:\r?\n[A-Za-z0-9+/_-]+)*+")

# Magic numbers of the supported compression formats, and their codecs keyed by the first magic byte.
_COMPRESSION_MAGIC = re.compile(
    rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00|\x28\xb5\x2f\xfd"
)
_CODECS = {
    0x1F: ("gzip", lambda: zlib.decompressobj(31)),
    0x78: ("zlib", lambda: zlib.decompressobj()),
    0x42: ("bzip2", lambda: bz2.BZ2Decompressor()),
    0xFD: ("xz", lambda: lzma.LZMADecompressor(memlimit=128 << 20)),
    0x28: ("zstd", lambda: zstandard.ZstdDecompressor().decompressobj()),
}
# Decompress in small chunks to bound the output of each call and recover the data before a corrupt section.
_DECOMPRESS_CHUNK_BYTES = 32


class DecodedSegment(NamedTuple):
    """The decoded content of a segment. `origin` maps a span of `data` to its span in the encoded source."""

    codec: str
    data: bytes
    origin: Callable[[Span], Span]


@dataclass
class DecodeBudget:
    """The remaining decoding budget for one text, in bytes."""

    left: int


def decode_once(data: bytes, budget: DecodeBudget) -> Iterator[DecodedSegment]:
    """Yield every segment produced by applying a single decoder to part of `data`."""
    yield from _unescape_lines(data, "url", _URL_ESCAPE, _unescape_byte)
    if _SPACED_FORM_SIGN.search(data):
        yield from _unescape_lines(data, "form", _FORM_ESCAPE, _unescape_byte)
    yield from _unescape_lines(
        data, "unicode", _UNICODE_OBFUSCATION, _deobfuscate_character
    )
    yield from _decode_base64_runs(data)
    yield from _decompress_streams(data, budget)


def _unescape_lines(
    data: bytes, codec: str, escape: re.Pattern, unescape_fn: Callable[[bytes], bytes]
) -> Iterator[DecodedSegment]:
    """Unescape each matching line and yield it in full, since a secret's name may be outside the escaped part."""
    line_end = 0
    while first_match := escape.search(data, line_end):
        cursor = data.rfind(b"\n", 0, first_match.start()) + 1
        line_end = data.find(b"\n", first_match.end()) % (len(data) + 1)
        line = bytearray()
        edges = array("q", [0])
        source_edges = array("q", [cursor])
        for match in escape.finditer(data, cursor, line_end):
            replacement = unescape_fn(match[0])
            line += data[cursor : match.start()] + replacement
            edges.extend([len(line) - len(replacement), len(line)])
            source_edges.extend(match.span())
            cursor = match.end()
        yield DecodedSegment(
            codec,
            bytes(line + data[cursor:line_end]),
            partial(_escaped_span, edges, source_edges),
        )


def _escaped_span(edges: array, source_edges: array, span: Span) -> Span:
    """Map a span of unescaped text back to its source span.

    The edges delimit alternating literal and replaced segments. A replacement byte maps to its whole escape sequence.
    """

    def get_source_span(offset: int) -> Span:
        segment_index = bisect_right(edges, offset) - 1
        source_offset = source_edges[segment_index] + offset - edges[segment_index]
        return (
            tuple(source_edges[segment_index : segment_index + 2])
            if segment_index % 2
            else (source_offset, source_offset + 1)
        )

    return get_source_span(span[0])[0], get_source_span(span[1] - 1)[1]


def _unescape_byte(escape: bytes) -> bytes:
    return b" " if escape == b"+" else bytes.fromhex(escape[1:].decode())


def _deobfuscate_character(disguise: bytes) -> bytes:
    if disguise in _NAMED_CHARACTERS:
        return _NAMED_CHARACTERS[disguise]
    character = disguise.decode()
    if character[0] in "\\%&":
        is_decimal = character.startswith("&#") and character[2].isdigit()
        code_point = int(character[2:].strip("xX{};"), 10 if is_decimal else 16)
        character = chr(code_point) if code_point <= 0x10FFFF else "?"
    return (
        b""
        if character[0] in _INVISIBLE_CHARACTERS
        else unicodedata.normalize("NFKC", character).encode(errors="replace")
    )


def _decode_base64_runs(data: bytes) -> Iterator[DecodedSegment]:
    """Decode each base64 run at all four alignments, since it may be prefixed with unrelated text."""
    for match in _BASE64_RUN.finditer(data):
        symbols = match[0].translate(bytes.maketrans(b"-_", b"+/"), b"\r\n")
        source_offsets = match.start() + np.flatnonzero(
            np.frombuffer(match[0], np.uint8) > ord(" ")
        )
        for alignment in range(4):
            end = len(symbols) - ((len(symbols) - alignment) % 4 == 1)
            decoded = base64.b64decode(symbols[alignment:end] + b"==")
            yield DecodedSegment(
                "base64", decoded, partial(_base64_span, source_offsets[alignment:])
            )


def _base64_span(places: np.ndarray, span: Span) -> Span:
    first_bit, last_bit = 8 * span[0], 8 * span[1] - 1
    return int(places[first_bit // 6]), int(places[last_bit // 6]) + 1


def _decompress_streams(data: bytes, budget: DecodeBudget) -> Iterator[DecodedSegment]:
    """Decompress embedded streams within `budget`. Every output span maps to its entire source stream."""
    search_start = 0
    while magic_match := _COMPRESSION_MAGIC.search(data, search_start):
        start = end = magic_match.start()
        codec, create_decompressor = _CODECS[data[start]]
        decompressor = create_decompressor()
        decompressed = bytearray()
        with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            while end < len(data) and not decompressor.eof and budget.left >= 0:
                input_chunk = data[end : end + _DECOMPRESS_CHUNK_BYTES]
                end += len(input_chunk)
                decompressed += (output_chunk := decompressor.decompress(input_chunk))
                budget.left -= len(input_chunk) + len(output_chunk)
        if budget.left < 0:
            yield DecodedSegment(
                codec, data[start:], _constant_span_mapper((start, len(data)))
            )
            return
        end -= len(decompressor.unused_data)
        search_start = end if decompressor.eof else start + 1
        yield DecodedSegment(
            codec, bytes(decompressed), _constant_span_mapper((start, end))
        )


def _constant_span_mapper(span: Span) -> Callable[[Span], Span]:
    return lambda _: span
