"""Validate candidate private keys and signed tokens by parsing them, to rule out false positives.

Each detector returns the name of the format it recognized, or None. Public keys and certificates
are not secrets, so they are not reported.
"""

import base64
import json
import re

PEM_BLOCK_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----([A-Za-z0-9+/=\s\\]+)-----END \1-----", re.ASCII
)

# Patterns over the hex DER tags of each key format's members: 02 is an integer, 04 an octet string,
# 30 a sequence, and a0, a1 and 81 are optional fields.
DER_LAYOUTS = {
    "pkcs1_rsa": "(02){9}(30)?",
    "dsa": "(02){6}",
    "sec1_ec": "0204(a0)?(a1)?",
    "pkcs8": "023004(a0)?(81|a1)?",
    "pkcs8_encrypted": "3004",
}
INTEGER = 0x02
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20

# Password-based encryption OIDs start with the PKCS #5 or PKCS #12 arc.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes for each JSON Web Signature algorithm.
SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
} | dict.fromkeys(
    ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 2049)
)


def detect_pem_key(block: str) -> str | None:
    """Return the format of the private key in a PEM block. Line breaks may be JSON-escaped."""
    match = PEM_BLOCK_PATTERN.search(block)
    return match and _detect_binary_key(
        _decode_base64(re.sub(r"\\[nr]|[\s\\]", "", match[2]))
    )


def detect_encoded_key(encoded: str) -> str | None:
    """Return the format of a hex- or base64-encoded private key, which may be a whole PEM block."""
    is_hex = len(encoded) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", encoded)
    data = bytes.fromhex(encoded) if is_hex else _decode_base64(encoded)
    return _detect_binary_key(data) or detect_pem_key(data.decode("latin-1"))


def detect_jws_algorithm(token: str) -> str | None:
    """Return the algorithm of a JSON Web Signature if the signature size is valid for it."""
    header, _, signature = token.split(".")
    try:
        algorithm = json.loads(_decode_base64(header))["alg"]
        valid_sizes = SIGNATURE_SIZES[algorithm]
    except (ValueError, TypeError, KeyError, RecursionError):
        return None
    return algorithm if len(_decode_base64(signature)) in valid_sizes else None


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def _detect_binary_key(data: bytes) -> str | None:
    try:
        return (
            _detect_openssh_key(data)
            if data.startswith(OPENSSH_MAGIC)
            else _detect_der_key(data)
        )
    except (ValueError, RecursionError):
        return None


def _detect_der_key(data: bytes) -> str | None:
    [(tag, members)] = _parse_der(memoryview(data))
    if tag != SEQUENCE:
        return None
    tags = bytes(tag for tag, _ in members).hex()
    key_format = next(
        (name for name, layout in DER_LAYOUTS.items() if re.fullmatch(layout, tags)),
        None,
    )
    if key_format is None:
        return None
    (first_tag, first_value), (_, second_value), *_ = members
    if first_tag == INTEGER and first_value not in (b"\0", b"\1"):
        return None
    if key_format.startswith("pkcs8"):
        (tag, oid), *_ = second_value if key_format == "pkcs8" else first_value
        if (
            tag != OBJECT_ID
            or key_format != "pkcs8"
            and not bytes(oid).startswith(PBE_OID_PREFIXES)
        ):
            return None
    return key_format


def _parse_der(data: memoryview) -> list[tuple[int, memoryview | list]]:
    """Recursively parse DER into (tag, value) pairs, which must consume the input exactly."""
    elements = []
    while data:
        (tag, length), start = data[:2], 2
        if length >= 0x80:
            start += length - 0x80
            length = int.from_bytes(data[2:start])
        if start + length > len(data):
            raise ValueError("a length runs past its parent")
        value = data[start : start + length]
        data = data[start + length :]
        elements.append((tag, _parse_der(value) if tag & CONSTRUCTED else value))
    return elements


def _detect_openssh_key(data: bytes) -> str | None:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count (1), public and private key."""
    offset = len(OPENSSH_MAGIC)
    for field in ("cipher", "derivation", "options", "count", "public", "private"):
        value = int.from_bytes(data[offset : offset + 4])
        if field == "count" and value != 1:
            return None
        offset += 4 if field == "count" else 4 + value
    return "openssh" if offset == len(data) else None
