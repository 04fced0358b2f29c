"""Detect private keys and signed tokens by validating their structure.

Public keys and certificates are not secrets, so they are not matched even when well formed.
"""

import base64
import binascii
import json

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 16
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes, in bytes, for each JSON Web Signature algorithm.
_SIGNATURE_SIZES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{padding}S{bits}": range(128, 1025)
        for padding in "RP"
        for bits in (256, 384, 512)
    },
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid base64."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
        )
    except binascii.Error:
        return b""


def is_signed_jwt(token: str) -> bool:
    """Return whether `header.payload.signature` has a JSON header whose algorithm matches the signature size."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        algorithm = json.loads(header)["alg"]
        return bool(payload) and len(signature) in _SIGNATURE_SIZES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if `data` encodes a private key with no extra bytes, otherwise None."""
    try:
        return (
            _detect_openssh_key_type(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key_type(data)
        )
    except ValueError:
        return None


def _detect_der_key_type(data: bytes) -> str | None:
    [(tag, body)] = _parse_der_fields(data)
    if tag != _SEQUENCE:
        return None
    tags, values = zip(*_parse_der_fields(body))
    if tags == (_INTEGER,) * 9:
        version, modulus, _, _, first_prime, second_prime = map(
            int.from_bytes, values[:6]
        )
        return (
            "rsa_private_key"
            if version == 0 and 1 < modulus == first_prime * second_prime
            else None
        )
    if (
        tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS)
        and values[0] in (b"\0", b"\1")
        and _parse_algorithm_oid(values[1])
    ):
        return "wrapped_private_key" if len(_parse_der_fields(values[2])) == 1 else None
    if (
        tags[:2] == (_INTEGER, _OCTETS)
        and values[0] == b"\1"
        and 20 <= len(values[1]) <= 72
    ):
        return "ec_private_key"
    if tags == (_SEQUENCE, _OCTETS) and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_private_key"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    (tag, oid), *_ = _parse_der_fields(identifier)
    return oid if tag == _OBJECT_ID else b""


def _parse_der_fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse consecutive DER values into (tag, content) pairs. Raise ValueError if nested lengths are inconsistent."""
    fields, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
        if offset + length > len(data) or depth > _MAX_NESTING_DEPTH:
            raise ValueError("a value does not fit into the one around it")
        content = data[offset : offset + length]
        offset = offset + length
        if tag & _CONSTRUCTED:
            _parse_der_fields(content, depth + 1)
        fields.append((tag, content))
    return fields


def _detect_openssh_key_type(data: bytes) -> str | None:
    cipher, rest = _read_length_prefixed(data[len(_OPENSSH_MAGIC) :])
    _kdf_name, rest = _read_length_prefixed(rest)
    _kdf_options, rest = _read_length_prefixed(rest)
    key_count = int.from_bytes(rest[:4])
    rest = rest[4:]
    _public_key, rest = _read_length_prefixed(rest)
    private_section, rest = _read_length_prefixed(rest)
    # An unencrypted private section starts with two identical check integers.
    is_valid = len(private_section) > 8 and (
        cipher != b"none" or private_section[:4] == private_section[4:8]
    )
    return "openssh_private_key" if key_count == 1 and is_valid and not rest else None


def _read_length_prefixed(data: bytes) -> tuple[bytes, bytes]:
    """Read a value with a four-byte length prefix and return it with the remaining bytes."""
    end = 4 + int.from_bytes(data[:4])
    if end > len(data):
        raise ValueError("a value is cut off")
    return data[4:end], data[end:]
