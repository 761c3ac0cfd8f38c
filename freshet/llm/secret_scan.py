"""Detect and redact credentials.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex runs only at its keyword
matches, and secrets that include a checksum are reported only if the checksum is valid.
"""

import base64
import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.batches import Batches, select_id_and_text, slice_batches

# Alphabets for Base62 (as used in access tokens) and Base58Check.
_BASE62 = digits + ascii_uppercase + ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
# Bech32 alphabet and checksum generator (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Variable names that indicate a secret, and patterns for assignments and unquoted values.
_SECRET_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGNMENT_PATTERN = rf"""(?i:{"|".join(_SECRET_KEYWORDS)})["']? *[:=] *"""
_PLAIN_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]+"
# Placeholders used in documentation and templates: $NAME, ${NAME}, <name>, [name] or asterisks.
_PLACEHOLDER_PATTERN = r"\$[A-Z_]+|\$?[\[({<].*[\])}>]|\*+"

# Lowercase and map hex digits to 0 for keyword matching, so one keyword matches any hex run.
_NORMALISATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)


def _decode_base_n(text: str, alphabet: str) -> int:
    return sum(
        alphabet.index(c) * len(alphabet) ** power for power, c in enumerate(text[::-1])
    )


def _has_crc32_checksum(token: str) -> bool:
    return zlib.crc32(token[4:-6].encode()) == _decode_base_n(token[-6:], _BASE62)


def _has_base58_checksum(key: str) -> bool:
    raw = _decode_base_n(key, _BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _has_luhn_checksum(card: str) -> bool:
    values = [int(c) for c in reversed(card) if c.isdigit()]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])
    ) % 10 == 0


def _has_iban_checksum(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _has_bech32_checksum(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    values = [*(ord(c) >> 5 for c in prefix), 0, *(ord(c) & 31 for c in prefix)]
    remainder = 1
    for value in [*values, *map(_BECH32.index, data)]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _is_signed_jwt(token: str) -> bool:
    header, *rest = token.split(".")
    decoded_header = base64.urlsafe_b64decode(header[: len(header) // 4 * 4])
    return len(rest) == 2 and len(rest[1]) >= 16 and b'"alg"' in decoded_header


class SecretRule(NamedTuple):
    """A detection rule. Matches start at a keyword and their ``value`` must pass ``is_valid``."""

    name: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool] = bool


SECRET_RULES = (
    SecretRule(
        "assign",
        _SECRET_KEYWORDS,
        rf"""{_ASSIGNMENT_PATTERN}["']?(?P<value>{_PLAIN_VALUE_PATTERN})""",
        lambda value: len(value) >= 6,
    ),
    SecretRule("access", ("AKIA",), r"(?P<value>AKIA[A-Z0-9]{16,})"),
    SecretRule("hex", ("0" * 24,), r"(?P<value>[0-9a-f]{24,})"),
    SecretRule(
        "checked_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?P<value>(?:gh[pousr]|npm)_[A-Za-z0-9]{36})",
        _has_crc32_checksum,
    ),
    SecretRule(
        "wallet_key",
        ("xprv",),
        rf"(?P<value>xprv[{_BASE58}]{{107}})",
        _has_base58_checksum,
    ),
    SecretRule(
        "card",
        ("card",),
        r"(?i:card)\D{0,20}(?P<value>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
        _has_luhn_checksum,
    ),
    SecretRule(
        "iban",
        ("iban",),
        r"(?i:iban)\W{0,5}(?P<value>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _has_iban_checksum,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"(?P<value>-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"|(?:\s+[\w+/=]{16,})++))",
    ),
    SecretRule(
        "bech32_key",
        ("AGE-SECRET-KEY-1", "nsec1"),
        rf"(?P<value>AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}|nsec1[{_BECH32}]{{58}})",
        _has_bech32_checksum,
    ),
    SecretRule(
        "web_token", ("eyJ",), r"(?P<value>eyJ[\w-]*(?:\.[\w-]+){0,2})", _is_signed_jwt
    ),
    SecretRule(
        "service_key",
        ("AIza", "glpat-", "rk_live_", "sk_live_", "xoxb-", "xoxp-"),
        r"\b(?P<value>AIza[\w-]{35}|(?:glpat-|[rs]k_live_|xox[bp]-)[\w-]{20,})",
    ),
    SecretRule(
        "quoted",
        _SECRET_KEYWORDS,
        rf"""{_ASSIGNMENT_PATTERN}(["'])(?P<value>(?:(?!\1)\S)*+)(?=\1)""",
        lambda value: len(value) >= 6
        and not re.fullmatch(f"{_PLAIN_VALUE_PATTERN}|{_PLACEHOLDER_PATTERN}", value),
    ),
    SecretRule(
        "url_password",
        ("://",),
        r"""://[\w.%+-]*+:(?P<value>[^\s/?#@"']++)(?=@)""",
        lambda value: not re.fullmatch(_PLACEHOLDER_PATTERN, value),
    ),
)


class Span(NamedTuple):
    """Code point offsets of a match, end exclusive. The secret itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


_SPANS_SQL_TYPE = (
    "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, value_start BIGINT>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), *((name, pa.int64()) for name in Span._fields[1:])]
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start, then ``SECRET_RULES``.

    A rule's matches are leftmost and non-overlapping, and a match that fails validation still
    consumes its text. Null and empty texts have no spans. Duplicate rows and null ids are retained.
    """
    return select_id_and_text(docs).mapInArrow(
        _scan_batches, f"doc_id BIGINT, spans {_SPANS_SQL_TYPE}"
    )


def redact_secrets(docs: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in ``text`` with ``replacement``, preserving all rows and columns.

    Overlapping secrets get a single replacement. Nulls and texts without secrets are unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redact = SecretScanner().redact
        py_texts = (text.as_py() for text in texts)
        return pa.array(
            (text and redact(text, replacement) for text in py_texts), pa.string()
        )

    return docs.withColumn("text", redact_texts(F.make_valid_utf8("text")))


class SecretScanner:
    """Scans text with an Aho-Corasick keyword prefilter and one compiled regex per rule."""

    def __init__(self):
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(SECRET_RULES):
            for keyword in rule.keywords:
                rule_ids_by_keyword[
                    keyword.encode().translate(_NORMALISATION_TABLE).decode()
                ].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_ids))
        self._keywords.make_automaton()
        self._match = [
            re.compile(rule.pattern, re.ASCII).match for rule in SECRET_RULES
        ]

    def scan(self, text: str) -> list[Span]:
        """Return the spans of all secrets in ``text``."""
        # Encode one byte per code point so that offsets match the original text.
        normalised = (
            text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode()
        )
        resume_at = [0] * len(SECRET_RULES)
        matches = []
        for last_index, (length, rule_ids) in self._keywords.iter(normalised):
            start = last_index + 1 - length
            for rule_id in rule_ids:
                if start >= resume_at[rule_id] and (
                    match := self._match[rule_id](text, start)
                ):
                    resume_at[rule_id] = match.end()
                    if SECRET_RULES[rule_id].is_valid(match["value"]):
                        matches.append(
                            (start, rule_id, match.end(), match.start("value"))
                        )
        return [
            Span(SECRET_RULES[rule_id].name, start, *rest)
            for start, rule_id, *rest in sorted(matches)
        ]

    def redact(self, text: str, replacement: str) -> str:
        """Replace each secret in ``text`` with ``replacement``."""
        segments, position = [], 0
        for start, end in sorted(
            (span.value_start, span.end) for span in self.scan(text)
        ):
            if start >= position:
                segments.append(text[position:start])
            position = max(position, end)
        return replacement.join([*segments, text[position:]])


def _scan_batches(batches: Batches) -> Batches:
    scan = SecretScanner().scan
    for batch in slice_batches(batches):
        spans = pa.array(
            [scan(text) for text in batch["text"].to_pylist()],
            pa.list_(_SPAN_ARROW_TYPE),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})
