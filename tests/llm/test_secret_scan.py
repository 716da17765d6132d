"""Tests for secret scanning. All keys, tokens and passwords are fake: valid formats filled with dummy bytes."""

import base64
import hashlib
import random
import re
import textwrap

import pytest

from stopwise.llm.jobs import secret_findings
from stopwise.llm.secret_scan import (
    PATTERNS,
    mask_secrets,
    find_secret_spans,
    with_secrets,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def random_bytes(size: int) -> bytes:
    return random.Random(size).randbytes(size)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length_bytes = len(content).to_bytes(1 if len(content) < 256 else 2)
    return (
        bytes([tag])
        + (
            length_bytes
            if len(content) < 128
            else bytes([0x80 + len(length_bytes)]) + length_bytes
        )
        + content
    )


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, label: str = "PRIVATE KEY", line_break: str = "\n") -> str:
    return line_break.join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(b64(data), 64),
            f"-----END {label}-----",
        ]
    )


def token(header: bytes, signature_size: int) -> str:
    parts = header, b'{"sub":"nobody"}', random_bytes(signature_size)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def strings(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


ALGORITHM = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        *(encode_der(0x02, random_bytes(size)) for size in range(130, 138)),
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        *(encode_der(0x02, random_bytes(size)) for size in range(60, 65)),
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(0x02, b"\1"),
        encode_der(0x04, random_bytes(32)),
        encode_der(0xA0, encode_der(0x06, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        ALGORITHM,
        encode_der(0x04, encode_der(0x04, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(0x04, random_bytes(300)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + strings(random_bytes(51), random_bytes(136)),
}
RSA = KEYS["rsa_key"]
TOKEN = token(b'{"alg":"HS256","typ":"JWT"}', 32)


@pytest.mark.parametrize("kind", KEYS)
def test_detects_exact_key_span_in_every_encoding(kind):
    key = KEYS[kind]
    pems = [
        encode_pem(key, line_break=line_break)
        for line_break in ("\n", "\r\n    ", "\\n", " ")
    ]
    for encoded_key in [
        b64(key),
        key.hex().upper(),
        *pems,
        b64(encode_pem(key).encode()),
    ]:
        validated_spans = [
            span
            for span in find_secret_spans(f"🙂 see {encoded_key} and more words")
            if span[0] not in PATTERNS
        ]
        assert validated_spans == [(kind, 6, 6 + len(encoded_key))]


def test_detects_signed_tokens():
    assert find_secret_spans(f"Bearer {TOKEN}.") == [
        ("signed_token", 7, 7 + len(TOKEN))
    ]
    assert [
        span[0] for span in find_secret_spans(token(b'{ "alg": "RS256" }', 256))
    ] == ["signed_token"]


@pytest.mark.parametrize(
    "lookalike",
    [
        b64(random_bytes(900)),
        encode_pem(RSA[:-40]),
        encode_pem(RSA[:8] + b"\x7f" + RSA[9:]),
        encode_pem(KEYS["openssh_key"][:-9]),
        encode_pem(
            encode_der(0x30, ALGORITHM, encode_der(0x03, random_bytes(33))),
            "PUBLIC KEY",
        ),
        encode_pem(
            encode_der(
                0x30,
                encode_der(0x30, encode_der(0x02, random_bytes(9))),
                ALGORITHM,
                encode_der(0x03, random_bytes(65)),
            ),
            "CERTIFICATE",
        ),
        "30" + random_bytes(60).hex().upper(),
        token(b'{"alg":"HS256"}', 40),
        token(b'{"alg":["HS256"]}', 32),
        token(b'{"alg":"HS256"', 32),
        token(b'{"a":' + b"[" * 100_000, 32),
    ],
    ids=range(11),
)
def test_ignores_candidates_that_do_not_parse_as_secrets(lookalike):
    assert find_secret_spans(f"see {lookalike} here") == []


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    def find_reference_spans(text: str) -> list[tuple]:
        assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        matches = [
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ]
        matches += [
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ]
        matches += [
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ]
        return sorted(matches, key=lambda span: span[1])

    parts = [
        "Token",
        "API_KEY",
        "paſſwd",
        "secret",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCD1234",
        "0123456789ab",
    ]
    parts += ["🙂", "\n"]
    rng = random.Random(0)
    texts = [None, "", *("".join(rng.choices(parts, k=40)) for _ in range(300))]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text in enumerate(texts):
        spans = find_reference_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert (
        sorted(map(tuple, secret_findings(spark, str(tmp_path)).collect())) == expected
    )


def test_masking_redacts_overlapping_findings_and_preserves_other_text(spark):
    expected_by_input = {
        f'é token = "{random_bytes(20).hex()}" and {TOKEN} end': 'é <REDACTED>" and <REDACTED> end',
        f"key:\n{encode_pem(RSA)}\ndone": "key:\n<REDACTED>\ndone",
        "token: short": "token: short",
    }
    masked = mask_secrets(
        documents(spark, list(enumerate(expected_by_input)))
    ).collect()
    assert [row.text for row in masked] == list(expected_by_input.values())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    actual = with_secrets(
        mask_secrets(corpus.with_conflicting_columns(documents(spark, rows)))
    ).collect()
    corpus.assert_rows_pass_through(actual, rows, {"secrets"})
    assert all(row.secrets == [] for row in actual)
