"""Find and redact credentials, including those under nested URL, Unicode, base64 and compression layers."""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.decoders import DecodeBudget, DecodedSegment, Span, decode_once
from ridegauge.llm.texts import map_text_batches

SECRET_KINDS = ("assign", "access", "hex", "opaque")

_ASSIGNMENT_PATTERN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 12
_SECRET_PATTERNS = {
    "access": re.compile(rb"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(rb"[0-9a-f]{16,}"),
}

# Decode budget per text: a fixed byte count plus a multiple of its size. Only decompression bombs come close.
_FIXED_ALLOWANCE = 16 << 20
_ALLOWANCE_PER_BYTE = 128
# Overhead charged per layer on top of its bytes, and per enclosing layer that its spans are mapped through.
_COST_OF_A_LAYER, _COST_OF_DEPTH = 256, 16
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "layers": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A secret's span in the original text and the codecs it was encoded with, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add `secrets`: each finding's `kind`, `start`, exclusive `end` (in code points) and `layers`, sorted by start.

    - `assign`: password, passwd, secret, token or api key (case-insensitive), with a value of 12 or more characters
      assigned to it. The span runs from the name to the end of the value.
    - `access`: an access key id, `AKIA` followed by 14 or more upper-case letters and digits.
    - `hex`: 16 or more lower-case hexadecimal digits.
    - `opaque`: an encoded segment that could not be fully decoded, because the text expands beyond 16 MB plus
      128 times its size. Decompression bombs are therefore reported rather than silently passed.

    A plaintext secret has no layers; an encoded one has the span of the characters that encode it. Findings may
    overlap. Null or empty texts have no findings, long texts are scanned in full, and duplicate rows get the same
    findings. Other columns pass through unless named `secrets`, and an empty input yields an empty result.
    """
    findings = map_text_batches(
        lambda texts: pa.array(
            [_to_code_point_offsets(text, scan_text(text)) for text in texts],
            _FINDINGS_TYPE,
        ),
        "array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>",
    )
    return documents.withColumn("secrets", findings)


def redact_secrets(documents: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace each finding, or group of overlapping findings, in `text` with `marker`. Nulls are preserved."""
    redacted = map_text_batches(
        lambda texts: pa.array(
            [_redact_text(text, marker) for text in texts], pa.string()
        ),
        "string",
    )
    return documents.withColumn("text", F.coalesce(redacted, "text"))


def scan_text(text: bytes) -> list[Finding]:
    """Return all findings in one text, with spans as byte offsets.

    A worklist holds the layers still to be scanned, each as the chain of decodings that produced it. Every layer is
    scanned and then decoded further, until no decoder yields anything new. Layers are deduplicated by content and
    source span, which breaks cycles and merges decodings that commute.
    """
    findings: dict[tuple[str, Span], Finding] = {}
    worklist: deque[tuple[DecodedSegment, ...]] = deque([()])
    seen = {(text, (0, len(text)))}
    budget = DecodeBudget(_FIXED_ALLOWANCE + _ALLOWANCE_PER_BYTE * len(text))

    def add_finding(kind: str, span: Span, chain: tuple[DecodedSegment, ...]) -> None:
        findings.setdefault(
            (kind, span), Finding(kind, *span, tuple(layer.codec for layer in chain))
        )

    while worklist:
        chain = worklist.popleft()
        data = chain[-1].data if chain else text
        for kind, span in _find_plaintext_secrets(data):
            add_finding(kind, _original_span(span, chain), chain)
        for layer in decode_once(data, budget):
            if not layer.data:
                continue
            extended_chain = (*chain, layer)
            source_span = _original_span((0, len(layer.data)), extended_chain)
            budget.left -= (
                len(layer.data) + _COST_OF_A_LAYER + _COST_OF_DEPTH * len(chain)
            )
            if (layer.data, source_span) in seen:
                continue
            if budget.left < 0:
                add_finding("opaque", source_span, extended_chain)
            else:
                seen.add((layer.data, source_span))
                worklist.append(extended_chain)
    return sorted(
        findings.values(),
        key=lambda finding: (
            finding.start,
            SECRET_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def _find_plaintext_secrets(data: bytes) -> Iterator[tuple[str, Span]]:
    for match in _ASSIGNMENT_PATTERN.finditer(data.lower()):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", match.span()
    for kind, pattern in _SECRET_PATTERNS.items():
        for match in pattern.finditer(data):
            yield kind, match.span()


def _original_span(span: Span, chain: tuple[DecodedSegment, ...]) -> Span:
    for layer in reversed(chain):
        span = layer.origin(span)
    return span


def _to_code_point_offsets(text: bytes, findings: list[Finding]) -> list[Finding]:
    if not findings or text.isascii():
        return findings
    cumulative_chars = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return [
        finding._replace(
            start=cumulative_chars[finding.start] - 1,
            end=cumulative_chars[finding.end - 1],
        )
        for finding in findings
    ]


def _redact_text(text: bytes, marker: str) -> str | None:
    """Return the redacted text, or None if it has no findings, to avoid sending unchanged text back to the JVM."""
    clean_parts, cursor = [], 0
    for finding in scan_text(text):
        if finding.start >= cursor:
            clean_parts.append(text[cursor : finding.start])
        cursor = max(cursor, finding.end)
    return (
        marker.join(
            part.decode(errors="replace") for part in [*clean_parts, text[cursor:]]
        )
        if clean_parts
        else None
    )
