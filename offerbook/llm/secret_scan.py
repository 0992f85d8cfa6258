"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex is tried only where one
of its keywords starts. Each match must then pass the rule's validator, which verifies the checksum
for formats that embed one. No shuffle is required.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerbook.llm.arrays import apply_text_udf

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(digit for digit in _BASE62 if digit not in "0IOl")
_HEX_TO_ZERO = bytes.maketrans(b"0123456789abcdef", b"0" * 16)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Valid ``pattern`` matches must start with a keyword.

    Keywords are case-insensitive, and a hex digit in a keyword matches any hex digit.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def _passes_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], _BASE62)


def _passes_base58check(match: re.Match) -> bool:
    data = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _passes_luhn(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Secrets that can be detected only by pattern and length.
HEURISTIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    Rule("hex", ("0" * 16,), r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
)

_CHECKSUM_TOKEN_PATTERN = r"_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})\b"

# Published formats of tokens, keys and payment cards.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        rf"\bgh[pousr]{_CHECKSUM_TOKEN_PATTERN}",
        _passes_crc32,
    ),
    Rule("npm", ("npm_",), rf"\bnpm{_CHECKSUM_TOKEN_PATTERN}", _passes_crc32),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"\b[xyzt]prv[{_BASE58}]{{107}}\b",
        _passes_base58check,
    ),
    Rule(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"\b(3[47]\d{13}|[2-6]\d{3}([ -]?)\d{4}\2\d{4}\2\d{4})\b",
        _passes_luhn,
    ),
    Rule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(?:[^-]|-(?!-))++-----END \1-----",
    ),
)

RULES = HEURISTIC_RULES + FORMAT_RULES


def with_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` in code points, end exclusive.

    Each rule's matches are leftmost and non-overlapping. A match that fails validation is dropped
    but still consumes its text. Spans from different rules may overlap. Spans are sorted by start
    offset, then by rule order. Null or empty text yields an empty array.
    """
    return docs.withColumn(
        "secrets", apply_text_udf(docs, _SPANS_TYPE, lambda: _SecretScanner(rules).scan)
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping spans and preserving nulls."""
    redacted = apply_text_udf(
        docs, "string", lambda: partial(_SecretScanner(rules).redact, mask)
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


class _SecretScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalize_for_keywords(keyword)].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_ids))
        self._keywords.make_automaton()

    def scan(self, texts: list[str]) -> pa.Array:
        return pa.array(map(self._spans, texts), _ARROW_SPANS_TYPE)

    def redact(self, mask: str, texts: list[str]) -> pa.Array:
        return pa.array([mask.join(self._remains(text)) for text in texts])

    def _spans(self, text: str) -> list[tuple[str, int, int]]:
        spans, match_ends = [], [0] * len(self._rules)
        for last_index, (length, rule_ids) in self._keywords.iter(
            _normalize_for_keywords(text)
        ):
            start = last_index + 1 - length
            for rule_id in rule_ids:
                match = start >= match_ends[rule_id] and self._patterns[rule_id].match(
                    text, start
                )
                if match:
                    match_ends[rule_id] = match.end()
                    if self._rules[rule_id].is_valid(match):
                        spans.append((start, rule_id, match.end()))
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(spans)
        ]

    def _remains(self, text: str) -> Iterator[str]:
        """Yield the substrings before, between and after the secrets in ``text``."""
        position = 0
        for _, start, end in self._spans(text):
            if start >= position:
                yield text[position:start]
            position = max(position, end)
        yield text[position:]


def _normalize_for_keywords(text: str) -> str:
    """Convert to lowercase ASCII and map hex digits to 0, preserving character offsets."""
    return text.encode("ascii", "replace").lower().translate(_HEX_TO_ZERO).decode()
