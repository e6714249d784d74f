"""Licence texts in whole, edited and near-miss form, and all places against a plain search."""

import random
import re

from specimatch.llm.licence_texts import NAMES, TEMPLATES, Template
from specimatch.llm.licences import WORD, scan_licences

TEXTS = {t.label: t.text for t in TEMPLATES}


def scan(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r for _, r in sorted((r["doc_id"], r) for r in scan_licences(docs, **options).collect())]


def test_every_template_is_found_in_its_own_text(spark):
    found = scan(spark, [f"int main() {{}} /* {t.text} */ return 0;" for t in TEMPLATES])
    for template, row in zip(TEMPLATES, found):
        assert template.label in row["worded"] and row["score"] > 0.999


def test_edited_texts_are_found_with_a_lower_score(spark):
    edited = TEXTS["mit"].replace("sublicense", "").replace("to deal in", "to freely and gladly deal in").replace(
        "MERCHANTABILITY", "sale")
    whole, changed, opening = scan(spark, [TEXTS["mit"], edited, " ".join(TEXTS["mit"].split()[:14])])
    assert whole["worded"] == changed["worded"] == opening["worded"] == ["mit"]
    assert opening["score"] < 0.5 < 0.8 < changed["score"] < whole["score"]


def test_all_key_phrases_must_stand_close_together(spark):
    first, second = "Redistribution and use in source and binary forms", "used to endorse or promote products derived from"
    near, far, alone = scan(spark, [f"{first} {'x ' * 90} {second}", f"{first} {'x ' * 900} {second}", second])
    assert near["worded"] == ["bsd", "bsd-3-clause"] and far["worded"] == ["bsd"] and alone["worded"] == []
    affero = TEXTS["gpl"].replace("GNU General", "GNU Affero General")
    assert scan(spark, [affero])[0]["worded"] == ["agpl"]


def test_own_templates(spark):
    own = [Template("house", "You may read this but not print it", ("not print it",)), Template("one", "Copyleft")]
    found = scan(spark, ["you may read this, but NOT print it", "copyleft copyleft", "print it not"], templates=own)
    assert [r["worded"] for r in found] == [["house"], ["one"], []]


def test_name_places_equal_a_plain_search(spark):
    pieces = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "MIT License", "CC-BY",
              "GNU General Public License", "apache  license", "é", "7"]
    texts = [" ".join(random.Random(seed).choices(pieces, k=seed * 3)) for seed in range(60)] + [None, "", "by cc"]
    for text, row in zip(texts, scan(spark, texts)):
        words = re.findall(WORD, (text or "").lower())
        expected = {(n.label, i) for n in NAMES for i in range(len(words))
                    if words[i:i + len(n.text.split())] == n.text.lower().split()}
        assert row["n_words"] == len(words)
        assert sorted(map(tuple, row["named"])) == sorted(expected)
