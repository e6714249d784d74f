"""Personal data in documents: patterns propose, checksums confirm, context adjusts.

Each kind has a regular expression.  What it proposes must pass the kind's
check (Luhn for cards, mod 97 for account numbers, digit counts, ranges); then
words shortly before the span raise or leave its score.  Spans are (start, end)
in code points, end exclusive.

The expressions match what their plain forms match, but start only where a run
of their characters starts and never give characters back, so they take linear
time on any text.

Defined cases: a null text counts as empty; a failing match is skipped whole.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """The Luhn checksum of a digit string: every second digit from the right counts double."""
    return F.aggregate(
        F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("i"), F.lit(0).alias("sum")),
        lambda acc, c: F.struct(
            (acc["i"] + 1).alias("i"),
            (acc["sum"] + F.when(acc["i"] % 2 == 0, F.coalesce(c.try_cast("int"), F.lit(0))).otherwise(
                F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                             F.coalesce(c.try_cast("int"), F.lit(0)) + 1))).alias("sum")),
        lambda acc: acc["sum"] % 10 == 0)


def mod97_valid(account: Column) -> Column:
    """The mod-97 checksum of an account number: letters count as 10 to 35, the head moves last."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    return F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda acc, c: F.when(c == "", acc).when(c >= "A", (acc * 100 + F.ascii(c) - 55) % 97)
        .otherwise((acc * 10 + F.ascii(c) - 48) % 97)) == 1


#: Characters of an account number by country; where blanks divide it, they tell where it ends.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
DIVIDED_ACCOUNT = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                           for length, countries in ACCOUNT_LENGTHS.items())


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda span: F.length(_digits(span)).between(low, high)


def _octets(span: Column) -> Column:
    parts = F.split(span, r"\.")
    return F.forall(parts, lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        parts, lambda p: F.coalesce(F.right(p, F.lit(9)).try_cast("int"), F.lit(0)) <= 255)


class Kind(NamedTuple):
    """A kind of personal data; ``near`` are words before a span that make it likelier."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    near: str
    hint: str  # a cheap test that every text with a match passes


KINDS = [
    Kind("email",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda s: F.lit(True), 0.8, "mail|contact|write to|reach", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         _octets, 0.5, "ip|host|address|server|client", r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda s: _digit_count(12, 19)(s) & luhn_valid(_digits(s)), 0.7,
         "card|visa|credit|debit|payment", r"[0-9][\x20-]?[0-9]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(9, 15), 0.7,
         "phone|call|tel|mobile|fax", r"\+[0-9]"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}}|{DIVIDED_ACCOUNT})(?![A-Za-z0-9])",
         lambda s: mod97_valid(F.replace(s, F.lit(" "), F.lit(""))), 0.8, "iban|account|bank|transfer",
         r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11}"),
]
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Confirmed (start, order, end, kind, score) of one kind, by start.

    Cutting the text at the matches gives what lies between them, so a span
    starts after all earlier pieces and matches.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        before = F.lower(F.substring(text, F.greatest(start - CONTEXT_CHARS + 1, F.lit(1)),
                                     F.least(start, F.lit(CONTEXT_CHARS))))
        score = kind.score + F.when(before.rlike(rf"\b(?:{kind.near})"), 1 - kind.score).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))
        return F.struct(end.alias("at"), F.when(
            kind.valid(pair["match"]), F.concat(acc["spans"], F.array(span))
        ).otherwise(acc["spans"]).alias("spans"))

    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)),
                       lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step,
                        lambda acc: acc["spans"])
    return F.when(text.rlike(kind.hint), found).otherwise(empty)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): every confirmed span, by start and then by kind as listed in ``KINDS``."""
    text = F.col("text")
    full = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kinds = full.select("doc_id", *[_spans(text, i, k).alias(k.name) for i, k in enumerate(KINDS)])
    return kinds.select("doc_id", F.array_sort(F.concat(*[k.name for k in KINDS])).alias("spans"))
