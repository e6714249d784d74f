"""Spelling variants against a comparison of all words with all."""

import random

import pytest

from specimatch.llm.spelling import last_forms, near_words, spelling_variants

SCHEMA = "doc_id long, text string, n string, word string"


def distance_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def edited(rng, word):
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("abcé") + word[i:], word[:i] + rng.choice("abcé") + word[i + 1:]])


@pytest.mark.parametrize("min_letters", [2, 6])
def test_near_words_are_those_at_distance_one(spark, min_letters):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randrange(min_letters, 11))) for _ in range(120)}
    words |= {w for w in (edited(rng, w) for w in list(words)) if len(w) >= min_letters}
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), min_letters).collect()
    pairs = [frozenset((r["a"], r["b"])) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset((a, b)) for a in words for b in words if distance_one(a, b)}


def test_forms_roots_and_ties(spark):
    texts = ["Library " * 200, "librery " * 30, "librory " * 30, "LIBRERI " * 5, "libraryx " * 4, "short word", None, "", "Étudiant " * 5,
             "étudiant " * 5]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert set(got) == {"library", "librery", "librory", "libreri", "Étudiant", "étudiant"}  # only A-Z is lower-cased
    assert (got["libreri"]["form"], got["libreri"]["root"], got["libreri"]["n_near"]) == ("librery", "library", 1)
    assert (got["librery"]["form"], got["librery"]["form_n"], got["librery"]["n_near"]) == ("library", 200, 3)
    assert (got["library"]["form"], got["library"]["root"]) == (None, "library")
    assert "libraryx" not in got and got["étudiant"]["n"] == 5


def test_long_chains_of_forms(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(20)], "word string, form string")
    assert {r["root"] for r in last_forms(forms).collect()} == {"w20"}


def test_no_documents(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
