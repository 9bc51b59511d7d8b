"""Tests for secret scanning. All keys, tokens and passwords are fake and grant no access."""

import base64
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    preserves_extra_columns,
)
from tillhouse.llm import key_formats
from tillhouse.llm.secret_scan import (
    PATTERN_ONLY_EVIDENCE,
    build_exposure_report,
    find_secrets,
    redact,
    scan_secrets,
)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_base64(content: bytes) -> str:
    return base64.b64encode(content).decode()


def encode_pem(content: bytes, label: str = "PRIVATE KEY") -> str:
    return f"-----BEGIN {label}-----\n{base64.encodebytes(content).decode()}-----END {label}-----"


def make_jwt(header, signature_size: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        b"\xfb" * signature_size,
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


DUMMY_KEY_BYTES = b"made up for a test, not a secret"
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA_KEY = encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, DUMMY_KEY_BYTES)] * 8)
KEYS = {
    "pkcs1_rsa": RSA_KEY,
    "sec1_ec": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, DUMMY_KEY_BYTES),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\4\0\x0a")),
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, DUMMY_KEY_BYTES)),
    ),
    "pkcs8_encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, DUMMY_KEY_BYTES),
    ),
    "openssh": key_formats.OPENSSH_MAGIC
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(DUMMY_KEY_BYTES, DUMMY_KEY_BYTES),
}


def get_findings(text: str) -> list[tuple]:
    return [
        tuple(finding.values())[:4]
        for finding in find_secrets(pa.array([text]))[0].as_py()
    ]


def get_confirmed_secrets(text: str) -> list[tuple]:
    return [
        (text[start:end], evidence)
        for _, start, end, evidence in get_findings(text)
        if evidence != PATTERN_ONLY_EVIDENCE
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_confirms_private_key_in_each_encoding(kind):
    key, pem = KEYS[kind], encode_pem(KEYS[kind])
    for encoded in (
        pem,
        json.dumps(pem)[1:-1],
        encode_base64(key),
        key.hex(),
        encode_base64(pem.encode()),
    ):
        assert (encoded, kind) in get_confirmed_secrets(f"🌿 é: {encoded} ...")


@pytest.mark.parametrize(
    "content",
    [
        RSA_KEY[:-1],
        RSA_KEY + b"\0",
        RSA_KEY[:8] + b"\x21" + RSA_KEY[9:],
        encode_der(0x30, encode_der(2, b"\5"), *[encode_der(2, DUMMY_KEY_BYTES)] * 8),
        encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, DUMMY_KEY_BYTES)),
        encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(4, DUMMY_KEY_BYTES)),
        KEYS["openssh"][:-1],
        DUMMY_KEY_BYTES * 3,
    ],
    ids="cut overlong inner_length version public_key digest cut_openssh text".split(),
)
def test_does_not_confirm_malformed_keys_or_non_secret_data(content):
    assert (
        get_confirmed_secrets(
            f"{encode_pem(content)} {encode_base64(content)} {content.hex()}"
        )
        == []
    )


def test_jwt_requires_known_algorithm_and_matching_signature_length():
    token = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)
    assert get_confirmed_secrets(f"Bearer {token}. Next") == [(token, "HS256")]
    assert get_confirmed_secrets(f"eyes_on_this_long_name.{token}") == [
        (token, "HS256")
    ]
    for header, size in [
        ({"alg": "HS256"}, 33),
        ({"alg": "none"}, 32),
        ({"alg": ["HS256"]}, 32),
    ]:
        assert get_confirmed_secrets(make_jwt(header, size)) == []


@settings(max_examples=500, deadline=None, database=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 24), st.binary(max_size=3))
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    corrupted = key[:offset] + replacement + key[offset + len(replacement) :]
    assert key_formats.detect_encoded_key(encode_base64(corrupted)) in (None, *KEYS)


def test_pattern_only_matches_require_min_length_and_may_overlap():
    assert get_findings(f"é🌿 API_key' : \"{'a' * 16}") == [
        ("assign", 3, 31, PATTERN_ONLY_EVIDENCE),
        ("hex", 15, 31, PATTERN_ONLY_EVIDENCE),
    ]
    assert get_findings("AKIA" + "X" * 14) == [("access", 0, 18, PATTERN_ONLY_EVIDENCE)]
    assert (
        get_findings(f"token={'x' * 11} AKIA{'X' * 13} {'a' * 15} toKen={'x' * 12}")
        == []
    )
    # A match below the minimum length still consumes its input, so "secret" is not rescanned.
    assert get_findings(f"token=secret: {'x' * 12}") == []


def test_redacts_and_reports_secrets_and_preserves_edge_case_rows(spark):
    rows = [(2, f"é token={'a' * 20} and {'b' * 16}."), (1, "b" * 16)]
    scanned_df = scan_secrets(make_documents_df(spark, rows + EDGE_CASE_ROWS))
    redacted_rows = [(2, "é [SECRET] and [SECRET]."), (1, "[SECRET]")]

    assert values(redact(scanned_df), "doc_id", "text") == sort_rows(
        redacted_rows + EDGE_CASE_ROWS
    )
    assert preserves_extra_columns(scanned_df)
    report = values(
        build_exposure_report(scanned_df), "kind", "occurrences", "first_doc_id"
    )
    assert report == [("assign", 1, 2), ("hex", 1, 2), ("hex", 2, 1)]
    assert values(scan_secrets(make_documents_df(spark, []))) == []
