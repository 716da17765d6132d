"""Structural validation of decoded private key and signed token candidates."""

import base64
import binascii
import json
import re

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING = 16

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_ENCRYPTION_SCHEMES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex(
    "2a864886f70d010c"
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each JWT signing algorithm.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}

_NOT_BASE64 = re.compile(r"\\[nr]|[^A-Za-z0-9+/_-]")


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, ignoring padding and literal or escaped line breaks."""
    encoded = _NOT_BASE64.sub("", text)
    encoded = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return base64.urlsafe_b64decode(encoded + "==")


def _parse_der_element(data: bytes, start: int) -> tuple[int, bytes, int]:
    """Parse the DER element at `start` and return its tag, content and end offset."""
    if start + 2 > len(data):
        raise ValueError("The element is cut off.")
    tag = data[start]
    length = data[start + 1]
    start = start + 2
    if length >= 0x80:
        num_length_bytes = length - 0x80
        length = int.from_bytes(data[start : start + num_length_bytes])
        start = start + num_length_bytes
        if not 1 <= num_length_bytes <= 4 or length < 0x80:
            raise ValueError("The length is not in DER form.")
    if start + length > len(data):
        raise ValueError("The element is longer than what holds it.")
    return tag, data[start : start + length], start + length


def _parse_der_children(content: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse all of `content` as DER elements, recursively validating the lengths of nested elements."""
    if depth > _MAX_NESTING:
        raise ValueError("No key is nested so deeply.")
    children, offset = [], 0
    while offset < len(content):
        tag, child_content, offset = _parse_der_element(content, offset)
        if tag & _CONSTRUCTED:
            _parse_der_children(child_content, depth + 1)
        children.append((tag, child_content))
    return children


def _der_key_kind(content: bytes) -> str | None:
    fields = _parse_der_children(content)
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        tag, scheme, _ = _parse_der_element(values[0], 0)
        return (
            "encrypted_key"
            if tag == _OBJECT_ID and scheme.startswith(_ENCRYPTION_SCHEMES)
            else None
        )
    if tags[:1] != [_INTEGER] or values[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if tags == [_INTEGER] * 6:
        return "dsa_key"
    if (
        tags[1:3] == [_SEQUENCE, _OCTETS]
        and _parse_der_element(values[1], 0)[0] == _OBJECT_ID
        and _parse_der_children(values[2])
    ):
        return "pkcs8_key"
    return (
        "ec_key"
        if tags[1:2] == [_OCTETS] and values[0] == b"\1" and len(values[1]) >= 20
        else None
    )


def _openssh_length(data: bytes) -> int:
    """Return an OpenSSH key's length by scanning its cipher, KDF, KDF options, key count, public keys and private part."""

    def skip_string(offset: int) -> int:
        end = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if end > len(data):
            raise ValueError("The field is longer than the key.")
        return end

    offset = skip_string(skip_string(skip_string(len(_OPENSSH_MAGIC))))
    num_keys, offset = int.from_bytes(data[offset : offset + 4]), offset + 4
    for _ in range(num_keys + 1):
        offset = skip_string(offset)
    return offset


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the kind and length of a leading private key, or None. Public keys and certificates don't match."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _openssh_length(data)
        tag, content, end = _parse_der_element(data, 0)
        kind = _der_key_kind(content) if tag == _SEQUENCE else None
    except ValueError:
        return None
    return (kind, end) if kind else None


def is_signed_token(header: str, signature: str) -> bool:
    """Check whether the header decodes to a JSON object and the signature length is valid for its `alg`."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, binascii.Error, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(
        decode_base64(signature)
    ) in _SIGNATURE_BYTES.get(algorithm, ())
