"""Spelling variants: frequent words that differ by one letter, and the form they stand for.

Two words are near when one code point inserted, deleted or replaced turns one
into the other.  Near words are found without comparing all of them: the
shorter word gives its two halves, which are disjoint chunks, and the other
word all its positional grams of a half's length.  One edit leaves at least one
half whole and moves it by one place at most, so every near pair meets in an
equi-join on the chunk's text within shift one; then the distance is verified.

A word's form is its near word that occurs most, if it occurs often enough to
be the intended one.  Forms have forms of their own; the last one is the root.

Defined cases: a null or empty text has no words; repeated documents count each
time; ties between forms go to the smallest word in code-point order; extra
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "a-zÀ-ÿ"


def word_counts(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): runs of letters with A-Z lower-cased, and how often they occur in all texts."""
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame, min_letters: int = 6) -> DataFrame:
    """(a, a_n, b, b_n): each pair of words at distance one, once, the shorter word first."""
    if min_letters < 2:
        raise ValueError("a word needs two letters to have two halves")
    sized = words.withColumn("size", F.length("word"))
    chunks = sized.selectExpr("word AS a", "n AS a_n", "size", """inline(array(
        struct(0 AS place, left(word, size div 2) AS chunk),
        struct(size - size div 2 AS place, right(word, size div 2) AS chunk)))""")
    # The grams of a word as a partner of words of its own size and of one letter less,
    # without those that lie more than one place away from both halves.
    grams = sized.selectExpr("word", "n", "size AS own", "explode(array(size, size - 1)) AS size").where(
        F.col("size") >= min_letters).selectExpr("word", "n", "size", """explode(filter(
            sequence(0, own - size div 2), p -> p <= 1 OR p >= size - size div 2 - 1)) AS at""").selectExpr(
        "word AS b", "n AS b_n", "size", "at", "substring(word, at + 1, size div 2) AS chunk")
    return chunks.join(grams, ["size", "chunk"]).where(
        "abs(at - place) <= 1 AND (length(b) > size OR a < b) AND levenshtein(a, b, 1) = 1"
    ).select("a", "a_n", "b", "b_n").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of (word, form) ends when forms are followed to the last.

    Every pass doubles the steps taken.  A form occurs more often than its word,
    so there are no circles.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, form_ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word that occurs ``min_count`` times.

    ``form`` is the near word of largest count, if that is at least ``form_ratio`` times the word's.
    """
    words = word_counts(docs, min_letters, min_count).checkpoint()
    near = near_words(words, min_letters).selectExpr(
        """inline(array(
        struct(a AS word, a_n AS n, b AS other, b_n AS other_n),
        struct(b AS word, b_n AS n, a AS other, a_n AS other_n)))""")
    best = F.min(F.when(F.col("other_n") >= form_ratio * F.col("n"),
                        F.struct((-F.col("other_n")).alias("less"), "other")))
    found = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form IS NOT NULL"))
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n",
        F.coalesce("root", "word").alias("root"))
