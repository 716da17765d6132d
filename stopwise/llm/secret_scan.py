"""Detect and mask secrets using regex matching and structural validation.

The regexes report anything that looks like a credential. Structural findings are reported only after
the base64 or hex has been decoded and parsed as a private key or signed token, so images, digests,
certificates and truncated keys produce no additional findings.
"""

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stopwise.llm.batches import make_text_udf
from stopwise.llm.key_formats import decode_base64, is_signed_token, detect_private_key

Span = tuple[str, int, int]

# Maps each secret kind to (regex, minimum length of its last capture group). Spans cover the full match.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
_COMPILED_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
}

# Every finding contains a match of this prefilter. Arrow evaluates it in linear time, and it rules out most texts.
_PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{24}|[A-Za-z0-9+/_-]{40}"""

_BASE64_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_LINE_BREAK = r"(?:\s|\\[nr])+"
_BASE64_LINE = re.compile(
    rf"(?:\\[nr]|(?<!{_BASE64_CHAR_CLASS}))({_BASE64_CHAR_CLASS}{{40,}})"
)
_BASE64_BLOCK = re.compile(
    rf"(?:{_BASE64_CHAR_CLASS}{{40,}}+{_LINE_BREAK})*+{_BASE64_CHAR_CLASS}*"
)
_WRAPPED_BASE64 = re.compile(
    rf"(?:(?:{_BASE64_CHAR_CLASS}{{76}}|{_BASE64_CHAR_CLASS}{{64}})\r?\n *)*+{_BASE64_CHAR_CLASS}*=*"
)
_BASE64_DIGIT = re.compile(rf"\\[nr]|({_BASE64_CHAR_CLASS})=*")
_HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){30,}+")
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=((e[wy][\w-]{10,}+)\.[\w-]*+\.([\w-]{40,}+)))", re.ASCII
)
_ARMOUR_BEFORE = re.compile(rf"-----BEGIN [A-Z0-9 ]+-----{_LINE_BREAK}\Z")
_ARMOUR_AFTER = re.compile(rf"(?:{_LINE_BREAK})?-----END [A-Z0-9 ]+-----")
_ARMOUR_CHARS = 120

# In base64, a DER sequence starts with M followed by A-I, and an OpenSSH key starts with its magic string.
_KEY_START = re.compile("M[A-I]|b3BlbnNzaC1r")
_MAX_DECODE_DEPTH = 2
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in _COMPILED_PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        )


def _base64_key_at(text: str, start: int) -> Span | None:
    """Return the span of a possibly multiline base64 key at `start`, including any PEM header and footer, or None."""
    key = _KEY_START.match(text, start) and detect_private_key(
        decode_base64(_BASE64_BLOCK.match(text, start)[0])
    )
    if not key:
        return None
    kind, size = key
    digits = (digit for digit in _BASE64_DIGIT.finditer(text, start) if digit[1])
    end = next(islice(digits, (4 * size - 1) // 3, None)).end()
    header = _ARMOUR_BEFORE.search(text, max(0, start - _ARMOUR_CHARS), start)
    footer = _ARMOUR_AFTER.match(text, end)
    return kind, header.start() if header else start, footer.end() if footer else end


def _find_validated_spans(text: str, depth: int = 0) -> Iterator[Span]:
    for token in _JWT_PATTERN.finditer(text):
        if is_signed_token(token[2], token[3]):
            yield "signed_token", *token.span(1)
    for hex_match in _HEX_BYTES.finditer(text):
        if key := detect_private_key(bytes.fromhex(hex_match[0])):
            yield key[0], hex_match.start(), hex_match.start() + 2 * key[1]
    key_end = block_end = 0
    for line in _BASE64_LINE.finditer(text):
        start = line.start(1)
        if start < key_end:
            continue
        if span := _base64_key_at(text, start):
            key_end = span[2]
            yield span
        elif start >= block_end and depth < _MAX_DECODE_DEPTH:
            # Config files often wrap an entire key file or token in an extra layer of base64.
            block = _WRAPPED_BASE64.match(text, start)
            block_end = block.end()
            if nested_span := next(
                _find_validated_spans(
                    decode_base64(block[0]).decode("latin-1"), depth + 1
                ),
                None,
            ):
                yield nested_span[0], start, block_end


def find_secret_spans(text: str) -> list[Span]:
    """Return all findings as (kind, start, end), sorted by start with regex findings first on ties.

    Offsets are in code points, and `end` is exclusive.
    """
    return sorted(
        [*_find_pattern_spans(text), *_find_validated_spans(text)],
        key=lambda span: span[1],
    )


def _prefilter_texts(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _scan(texts: pa.Array) -> pa.Array:
    spans = [
        find_secret_spans(texts[row].as_py()) if is_candidate else []
        for row, is_candidate in enumerate(_prefilter_texts(texts))
    ]
    return pa.array(spans, pa.list_(_SPAN_TYPE))


def _mask_text(text: str, mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in find_secret_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` column by running `find_secret_spans` on each full text. Null and empty texts have no findings.

    Findings of different kinds may overlap. Rows are scanned independently, so no shuffle is needed.
    """
    return docs.withColumn(
        "secrets",
        make_text_udf(_scan, "array<struct<kind: string, start: long, end: long>>")(
            "text"
        ),
    )


def mask_secrets(docs: DataFrame, mask: str = "<REDACTED>") -> DataFrame:
    """Replace each finding in `text` with `mask`, merging overlapping findings. All rows and nulls are preserved."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        is_candidate = pa.array(_prefilter_texts(texts))
        masked_texts = [
            _mask_text(text, mask) for text in texts.filter(is_candidate).to_pylist()
        ]
        return pc.replace_with_mask(
            texts, is_candidate, pa.array(masked_texts, texts.type)
        )

    return docs.withColumn("text", make_text_udf(mask_batch, "string")("text"))
