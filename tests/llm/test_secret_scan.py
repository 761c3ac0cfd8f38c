"""Test the secret scanner against reference regular expressions. All credentials are fake."""

import base64
import hashlib
import re
import zlib
from string import ascii_lowercase, ascii_uppercase, digits

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.tables import collect_sorted_rows

BASIC_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
FRAGMENTS = [
    *"token PassWord passwd SECRET api_key ApiKey AKIA akia ſecret".split(),
    *" :='\"\né😀-a1",
    *"ABCDEFGH 0123abcd 89ABCDEF 0123456789ab".split(),
]
scan = SecretScanner().scan


def find_basic_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, meets_min_length) in BASIC_RULES.items()
        for match in re.finditer(pattern, text)
        if meets_min_length(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


def make_fake_secrets():
    base62 = digits + ascii_uppercase + ascii_lowercase
    body = "MadeUpForTheTest".ljust(30, "x")
    payload = bytes.fromhex("0488ade4") + bytes(9) + b"made up for the test".ljust(65)
    checksummed = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    return {
        "checked_token": f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), base62, 6)}",
        "wallet_key": encode_base_n(
            int.from_bytes(checksummed), re.sub("[0OIl]", "", base62), 111
        ),
        # Example key from the age format specification (32 bytes of 0x42).
        "bech32_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
        "card": "Card no. 4111 1111 1111 1111",
        "iban": "IBAN: GB82 WEST 1234 5698 7654 32",
    }


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
@settings(max_examples=1000, deadline=None)
def test_prefilter_preserves_all_matches(text):
    assert [
        span[:3] for span in scan(text) if span.kind in BASIC_RULES
    ] == find_basic_secret_spans(text)


def test_match_below_min_length_still_consumes_input():
    assert scan("secret: token: abcdef") == []
    assert scan("😀 token: abcdef") == [("assign", 2, 15, 9)]


@pytest.mark.parametrize(("kind", "secret"), make_fake_secrets().items())
def test_requires_valid_checksum(kind, secret):
    assert [span[:3] for span in scan(f"é {secret}, and on")] == [
        (kind, 2, 2 + len(secret))
    ]
    assert scan(f"é {secret[:-1]}{'8' if secret[-1] == '7' else '7'}, and on") == []


@pytest.mark.parametrize("end", ["\n-----END RSA PRIVATE KEY-----", ""])
def test_detects_private_key_block_even_if_truncated(end):
    block = (
        "-----BEGIN RSA PRIVATE KEY-----" + "\nMadeUpForTheTest+MadeUp/Xy=" * 3 + end
    )
    assert [span[:3] for span in scan(block + "\nand on")] == [
        ("private_key", 0, len(block))
    ]


def web_token(header):
    parts = header, b'{"sub":"made up"}', b"made up for the test"
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


@pytest.mark.parametrize(
    ("around", "secret"),
    [
        ('password = "{}" # made up', "p@ss'w0rd!"),
        ("{{'secret': '{}'}}", "MadeUp!and#more"),
        ("postgres://admin:{}@db.example/x", "made%20up"),
        ("Authorization: Bearer {}.", web_token(b'{"alg":"HS256"}')),
        ("key {} here", "sk_live_" + "MadeUp" * 4),
        (
            "{}.",
            "-----BEGIN {0}-----\nMadeUp\n-----END {0}-----".format(
                "PGP PRIVATE KEY BLOCK"
            ),
        ),
    ],
)
def test_redacts_entire_secret(around, secret):
    redacted = SecretScanner().redact(around.format(secret), "[REDACTED]")
    assert redacted == around.format("[REDACTED]")
    assert scan(redacted) == []


@pytest.mark.parametrize(
    "text",
    [
        'password = "${DB_PASSWORD}", token: "<your-token>", secret="********"',
        "https://example.org:8080/a@b and ftp://user:$PASSWORD@example.org",
        'The secret: "never tell anyone"',
        "task_live_" + "x" * 30,
        web_token(b'{"name":"value"}'),
    ],
)
def test_ignores_placeholders_and_near_misses(text):
    assert scan(text) == []


@pytest.mark.parametrize("keyword", ["eyJ", "://x:", "token", "nsec1", "-----BEGIN "])
def test_repeated_keywords_produce_no_matches(keyword):
    assert scan(keyword * 100_000) == []


def test_redacts_secrets_and_leaves_edge_case_rows_unchanged(spark):
    long_text = generate_text(1, 60_000)
    secret_rows = [
        (200, f'{long_text} token = "{"ab12" * 10}" é'),
        (201, f"AKIA{'Q' * 16}passwd=qwerty"),
    ]
    docs_df = documents(spark, make_edge_case_rows() + secret_rows)
    counts = collect_sorted_rows(
        find_secrets(docs_df).selectExpr("size(spans) AS n", "doc_id")
    )
    assert counts[len(make_edge_case_rows()) - 1 :] == [(0, 102), (2, 200), (2, 201)]

    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected_redacted = [
        (200, f'{long_text} token = "[REDACTED]" é'),
        (201, "[REDACTED]passwd=[REDACTED]"),
    ]
    actual = collect_sorted_rows(redacted_df.select("doc_id", "text"))
    assert sorted(actual, key=str) == sorted(
        make_edge_case_rows() + expected_redacted, key=str
    )
    assert find_secrets(redacted_df).filter("size(spans) > 0").isEmpty()


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(redact_secrets(documents(spark, []))).isEmpty()
