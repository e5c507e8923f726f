"""Find credentials in text: keyword automaton, anchored patterns, checksums.

An Aho-Corasick automaton finds the words that announce a secret in one pass.
Only where one stands is its pattern tried, anchored at that place. Token kinds
with an embedded checksum count only if the checksum is right, which removes
look-alikes. Runs of hexadecimal digits have no keyword and are found by length.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import map_rows, table, text_bytes

BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CHECKED_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
WEB_TOKEN = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
DIGITS_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_62(body: str) -> str:
    """The CRC-32 of a token's body in six base-62 digits, as issued tokens carry it at their end."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS_62[digit] + digits
    return digits


def _is_web_token(header: str) -> bool:
    """Whether the first part of a signed web token names its algorithm."""
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (binascii.Error, ValueError, RecursionError, TypeError):
        return False


#: Kind: keywords in lower case, pattern anchored at the keyword, test of the match.
KEYWORD_KINDS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"), ASSIGN, lambda m: len(m[2]) >= 12),
    "access": (("akia",), ACCESS, lambda m: len(m[0]) >= 18),
    "checked_token": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), CHECKED_TOKEN, lambda m: checksum_62(m[1]) == m[2]),
    "web_token": (("eyj",), WEB_TOKEN, lambda m: _is_web_token(m[1])),
}
KIND_ORDER = {kind: i for i, kind in enumerate((*BASE_KINDS, "checked_token", "web_token"))}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (words, _, _) in KEYWORD_KINDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """All (start, end, kind) in code points, by start, then kind.

    Per kind, matches are leftmost and do not overlap; those that fail their test are dropped afterwards.
    """
    plain = text.encode("latin-1", "replace").lower().decode("latin-1")  # one character each, only A-Z lowered
    found, ends = [], dict.fromkeys(KEYWORD_KINDS, 0)
    for last, (kind, size) in automaton.iter(plain):
        start = last - size + 1
        if start >= ends[kind]:
            _, pattern, valid = KEYWORD_KINDS[kind]
            if match := pattern.match(text, start):
                ends[kind] = match.end()
                if valid(match):
                    found.append((start, match.end(), kind))
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KIND_ORDER[x[2]]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and the arrays ``kinds``, ``starts`` and ``ends`` of its secrets.

    Positions count code points, ends are exclusive. Null and empty texts have none.
    """

    def start():
        automaton = keyword_automaton()

        def one(doc_id, text):
            spans = secret_spans(text.decode(), automaton) if text else []
            yield doc_id, [s[2] for s in spans], [s[0] for s in spans], [s[1] for s in spans]

        return one

    return map_rows(text_bytes(docs), "doc_id long, kinds array<string>, starts array<long>, ends array<long>", start)


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the pattern-based kinds, a digest of their spans, and all spans as ``kind:start:end`` text."""
    named = F.expr("transform(kinds, (k, i) -> concat(k, ':', starts[i], ':', ends[i]))")
    base = F.expr("filter(spans, s -> split_part(s, ':', 1) in ('assign', 'access', 'hex'))")

    def count(kind: str):
        return F.expr(f"cast(size(filter(kinds, k -> k = '{kind}')) as bigint)").alias(f"n_{kind}")

    return (
        find_secrets(docs)
        .withColumn("spans", named)
        .select(
            "doc_id",
            *(count(kind) for kind in BASE_KINDS),
            F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
            F.array_join("spans", ",").alias("spans"),
        )
    )


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(table(spark, folder, "documents"))
