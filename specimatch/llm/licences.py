"""Licences in documents, by a positional index of rare licence words.

Every template has a key phrase that must stand in full.  How rare its words are
is counted over all documents, and the two rarest become its postings: a word
and how far it stands from the phrase's start.  A document looks up those of its
words that have postings.  Each posting gives a place where the phrase would
start; where both rare words name the same place, the phrase is compared there.
Further key phrases of a longer template must stand around that place, with
room for words that somebody added or left out.

The index grows with the templates and not with the documents, so it is part of
the query, and each document is dealt with where it is read.

Defined cases: a null text counts as empty and gives zero words and no label;
repeated rows and rows without an id are each reported.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimatch.llm.licence_texts import NAMES, TEMPLATES, Template

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ENTRIES = ("array<struct<label: string, phrase: array<string>, others: array<string>, before: int, length: int, "
           "weights: array<struct<word: string, weight: double>>>>")
POSTINGS = "map<string, array<bigint>>"


def licence_words(text: Column | str) -> Column:
    """The words of a text, a null text having none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(f"({WORD})"))


def _split(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def word_rarity(docs: DataFrame, templates: list[Template]) -> dict[str, float]:
    """Inverse document frequency of every template word, over all documents."""
    vocabulary = sorted({w for t in templates for w in _split(t.text)})
    counted = docs.select(F.explode(F.array_intersect(licence_words("text"), F.lit(vocabulary))).alias("word"))
    # One row for each word of the templates at most.
    seen = {r["word"]: r["count"] for r in counted.groupBy("word").count().collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (seen.get(w, 0) + 1)) + 1 for w in vocabulary}


class LicenceIndex:
    """Templates with the postings of their rarest key words.

    A place is one number, ``start * len(templates) + template``, so that places
    named by different postings can be intersected as plain numbers.
    """

    def __init__(self, templates: list[Template], rarity: dict[str, float]):
        self.size = len(templates)
        self.entries: list[dict] = []
        self.first: dict[str, list[int]] = {}
        self.second: dict[str, list[int]] = {}
        for number, template in enumerate(templates):
            wording = _split(template.text)
            phrase, *others = [_split(k) for k in template.keys or (template.text,)]
            rare = sorted(range(len(phrase)), key=lambda i: (-rarity[phrase[i]], -len(phrase[i]), i))
            for postings, offset in ((self.first, rare[0]), (self.second, rare[:2][-1])):
                postings.setdefault(phrase[offset], []).append(number - offset * self.size)
            room = 0 if phrase == wording else len(wording) // 4
            before = next(i for i in range(len(wording)) if wording[i:i + len(phrase)] == phrase)
            total = sum(rarity[w] for w in set(wording))
            self.entries.append({
                "label": template.label, "phrase": phrase, "others": [f" {' '.join(k)} " for k in others],
                "before": before + room, "length": len(wording) + 2 * room,
                "weights": [{"word": w, "weight": rarity[w] / total} for w in sorted(set(wording))]})

    def hits(self, words: Column) -> Column:
        """(word, at) of the words that have postings."""
        known = sorted(self.first.keys() | self.second.keys())
        return F.array_compact(F.transform(words, lambda w, i: F.when(
            w.isin(known), F.struct(w.alias("word"), i.cast("long").alias("at")))))

    def places(self, hits: Column) -> Column:
        """The places that both rare words of a key phrase name."""

        def named_by(postings: dict[str, list[int]]) -> Column:
            table, none = F.from_json(F.lit(json.dumps(postings)), POSTINGS), F.lit([]).cast("array<bigint>")
            return F.flatten(F.transform(hits, lambda h: F.transform(
                F.coalesce(F.try_element_at(table, h["word"]), none), lambda shift: h["at"] * self.size + shift)))

        return F.filter(F.array_intersect(named_by(self.first), named_by(self.second)), lambda place: place >= 0)

    def matches(self, words: Column, places: Column) -> Column:
        """(template, label, start, share) where all key phrases stand.

        ``share`` is how much of the template's wording is found around the
        place, each word weighted by its rarity.
        """
        entries = F.from_json(F.lit(json.dumps(self.entries)), ENTRIES)

        def at(place: Column) -> Column:
            number = F.pmod(place, F.lit(self.size)).cast("int")
            return F.struct(number.alias("template"), F.floor(place / self.size).cast("int").alias("start"),
                            F.get(entries, number).alias("entry"))

        def phrase_stands(m: Column) -> Column:
            phrase = m["entry"]["phrase"]
            return F.slice(words, m["start"] + 1, F.size(phrase)) == phrase

        def with_window(m: Column) -> Column:
            begin = m["start"] - m["entry"]["before"]
            length = m["entry"]["length"] + F.least(begin, F.lit(0))
            return F.struct(m["template"].alias("template"), m["start"].alias("start"), m["entry"].alias("entry"),
                            F.slice(words, F.greatest(begin, F.lit(0)) + 1, length).alias("window"))

        def others_stand(m: Column) -> Column:
            text = F.concat(F.lit(" "), F.array_join(m["window"], " "), F.lit(" "))
            return F.forall(m["entry"]["others"], lambda key: F.contains(text, key))

        def described(m: Column) -> Column:
            share = F.aggregate(m["entry"]["weights"], F.lit(0.0), lambda total, w: total + F.when(
                F.array_contains(m["window"], w["word"]), w["weight"]).otherwise(0.0))
            return F.struct(m["template"].alias("template"), m["entry"]["label"].alias("label"),
                            m["start"].cast("long").alias("start"), F.least(share, F.lit(1.0)).alias("share"))

        verified = F.filter(F.transform(places, at), phrase_stands)
        return F.transform(F.filter(F.transform(verified, with_window), others_stand), described)


def scan_licences(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """The documents' ids with their word count, named licences and best template match.

    ``named`` lists (label, start) of each place where a licence's short name
    stands; ``worded`` lists the labels of the ``templates`` found; ``score`` is
    the largest share of a name's or template's wording that was found.
    """
    searched = NAMES + templates
    index = LicenceIndex(searched, word_rarity(docs, searched))
    found = docs.select("doc_id", licence_words("text").alias("words")).select(
        "doc_id", "words", index.hits(F.col("words")).alias("hits")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        index.matches(F.col("words"), index.places(F.col("hits"))).alias("matches"))
    named = F.filter("matches", lambda m: m["template"] < len(NAMES))
    worded = F.filter("matches", lambda m: m["template"] >= len(NAMES))
    return found.select(
        "doc_id", "n_words",
        F.transform(named, lambda m: F.struct(m["label"].alias("label"), m["start"].alias("start"))).alias("named"),
        F.array_sort(F.array_distinct(F.transform(worded, lambda m: m["label"]))).alias("worded"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))
