"""Secrets in documents: known forms, and strings that no dictionary explains.

Known forms are found by their patterns.  Any other long token near a sensitive
word is judged by novelty: a zstandard compressor primed with common identifiers
compresses the text around the token with and without it, and the difference is
what the token adds.  Identifiers and words add little; random keys add as much
as other random characters of their alphabet would.  Copies of the token itself
do not count as text around it.  In NAME=value the value is the token.

Spans are (start, end) in code points, end exclusive.  Defined cases: a null
text counts as empty; a failing match is skipped whole.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ASSIGN_HINT = re.compile(r"[:=]")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(r"(?:key|secret|token|passw|pwd|credential|auth|bearer|private|signature)", re.IGNORECASE)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
NAMED = re.compile(r"[A-Za-z0-9_/+-]+=[A-Za-z0-9+/_=-]{16,}")
ALPHABETS = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
IDENTIFIERS = """access account address admin application array authorization boolean bucket buffer
callback certificate character client client_id column config configuration connection constructor
content context controller counter created database default delete description destination device
document element enabled encoding encrypted endpoint environment exception expires export factory
filename function getElementById handler header hostname identifier implementation import index
instance integer interface internal iterator language length listener localhost location manager
maximum message metadata method minimum module namespace number object option package parameter
parent password path pattern permission platform port position private process production profile
project property protected provider public publickey query queue reference region register release
repository request resource response result return schema secret security select sequence server
service session setting signature source standard static status storage string structure system
table template temporary test thread timestamp token transaction transform undefined update upload
user username validate value variable version virtual visible window 0123456789 abcdefghijklmnopqrstuvwxyz
ABCDEFGHIJKLMNOPQRSTUVWXYZ"""
CONTEXT_CHARS = 60
AROUND_CHARS = 400
NOVEL_SHARE = 0.85


PRIMER = zstandard.ZstdCompressionDict(IDENTIFIERS.encode("utf-8"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def marginal_bytes(candidate: str, around: str) -> int:
    """Compressed bytes that a string adds to the text around it, after common identifiers."""
    squeeze = zstandard.ZstdCompressor(level=19, dict_data=PRIMER)
    alone, both = around.encode("utf-8"), (around + candidate).encode("utf-8")
    return len(squeeze.compress(both)) - len(squeeze.compress(alone))


def random_like(candidate: str) -> str:
    """A random string with the marks of another one, and letters and digits of the same kinds."""
    used = "".join(a for a in ALPHABETS if not set(a).isdisjoint(candidate))
    draw = random.Random(candidate)
    return "".join(draw.choice(used) if c in string.ascii_letters + string.digits else c for c in candidate)


def is_novel(candidate: str, before: str, after: str) -> bool:
    """Whether a string adds about as many bytes to the text around it as random characters do."""
    around = before.replace(candidate, "")[-AROUND_CHARS:] + after.replace(candidate, "")[:AROUND_CHARS]
    added = marginal_bytes(candidate, around)
    return added >= NOVEL_SHARE * len(candidate) or (
        added >= NOVEL_SHARE * marginal_bytes(random_like(candidate), around))


def _novel(text: str, taken: list[tuple[int, str, int]]) -> Iterator[tuple[int, int]]:
    """Tokens near a sensitive word, outside known spans, that stay incompressible."""
    if not SENSITIVE.search(text):
        return
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if NAMED.fullmatch(m[0]):
            start += m[0].index("=") + 1
        if not SENSITIVE.search(text, max(0, start - CONTEXT_CHARS), start) or any(
                a < end and start < b for a, _, b in taken):
            continue
        reach = AROUND_CHARS + end - start
        if is_novel(text[start:end], text[max(0, start - reach):start], text[end:end + reach]):
            yield start, end


def secret_spans(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then by kind as listed in ``KINDS``."""
    text = text or ""
    spans = [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    if ASSIGN_HINT.search(text):
        spans += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(a, "novel", b) for a, b in _novel(text, spans)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the secrets of every document, an empty list where there are none."""

    @F.pandas_udf("array<struct<start:long,kind:string,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "kind": k, "end": b} for a, k, b in secret_spans(t)] for t in texts],
                         dtype="object")

    return docs.select("doc_id", scan("text").alias("spans"))
