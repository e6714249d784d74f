"""Benchmark passages in documents, also with other numbers, names and units.

Texts are brought to templates: numbers, names inside a sentence and units after
numbers become typed placeholders, all else lower-case words.  Windows of
template words are hashed, and the documents' windows are joined with the
benchmark's, and so are hashes of the values themselves, which do not depend on
how names are written.  Each match lays the item along the document,
where both are compared word by word.  It counts as a leak when enough words in
a row agree, most of them unchanged, and every placeholder stands for one value
throughout: the same number in the question must be the same number in the
document.

The benchmark's windows are broadcast in blocks of bounded size, so documents
are never shuffled; only matches are.

Defined cases: null and empty texts match nothing; an item shorter than a window
is one window of its own length, so a very short one is found wherever its words
stand; the first word of an item can be a name or not; a passage where no window
has enough words is found with its own values only; repeated items are reported
under each of their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimatch.llm.common import broadcast_if_small

NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
NAME_MARK, NUMBER_MARK, UNIT_MARK = SLOTS = "\x01", "\x02", "\x03"
UNITS = """km m cm mm miles mile feet foot inches inch yards kg g mg pounds pound ounces tons l ml litres
liters gallons s seconds minutes hours days weeks months years percent dollars euros cents degrees
kmh mph watts volts""".split()


def _marked(text: Column) -> Column:
    """Names inside a sentence get a mark before them."""
    clean = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{NAME_MARK}{NUMBER_MARK}{UNIT_MARK}]", " ")
    clean = F.replace(clean, F.lit("\u0130"), F.lit("I"))  # the one letter that is two characters in lower case
    return F.regexp_replace(clean, r"\x20(?<=[\p{L}\p{N},;]\x20)(?=\p{Lu}\p{Ll})", f" {NAME_MARK}")


def plain_tokens(text: Column) -> Column:
    """The lower-case words and numbers of a text, one for each template token."""
    # Marks never stand inside a word or number, so the text needs none here.
    clean = F.replace(F.coalesce(text, F.lit("")), F.lit("\u0130"), F.lit("I"))
    return F.regexp_extract_all(F.lower(clean), F.lit(rf"({NUMBER}|\p{{L}}+)"))


def template_tokens(text: Column) -> Column:
    """The template of a text: lower-case words and typed placeholders."""
    out = F.regexp_replace(_marked(text), rf"{NAME_MARK}\p{{L}}+", NAME_MARK)
    out = F.regexp_replace(out, NUMBER, NUMBER_MARK)
    out = F.regexp_replace(F.lower(out), rf"{NUMBER_MARK}(\x20?)(?:{'|'.join(UNITS)})(?!\p{{L}})",
                           f"{NUMBER_MARK}$1{UNIT_MARK}")
    return F.regexp_extract_all(out, F.lit(rf"([{NAME_MARK}{NUMBER_MARK}{UNIT_MARK}]|\p{{L}}+)"))


def _hashes(length: Column, window: int) -> Column:
    """Two hashes for each token of ``t``, over the ``length`` tokens from there; null where fewer are left.

    The first half of the array hashes the values in ``p``, so copies in other
    letter case meet.  The second half hashes the templates of windows that have
    placeholders, and more than half a window of plain words besides.
    """
    size = F.size("t")
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))

    def values(i: Column) -> Column:
        return F.when(i <= size - length + 1, F.xxhash64(F.lit("values"), F.slice("p", i, length)))

    def template(i: Column) -> Column:
        plain = F.size(F.filter(F.slice("t", i, length), lambda w: w > UNIT_MARK))
        return F.when((i <= size - length + 1) & (plain < length) & (plain * 2 > window), F.xxhash64(F.slice("t", i, length)))

    return F.concat(F.transform(places, values), F.transform(places, template))


def _is_slot(token: Column) -> Column:
    return token.isin(*SLOTS)


def benchmark_tokens(items: DataFrame) -> DataFrame:
    """(item_id, item, t, p): templates and values of the items; ``item`` is the same for equal texts.

    An item whose first word could be a name has a second row, where it is one.
    """
    tokens = items.where(F.col("text").isNotNull()).select(
        "item_id", F.xxhash64("text").alias("item"), template_tokens(F.col("text")).alias("t"),
        plain_tokens(F.col("text")).alias("p"), F.col("text").rlike(r"^[^\p{L}\p{N}]*\p{Lu}\p{Ll}").alias("named"))
    as_name = F.concat(F.array(F.lit(NAME_MARK)), F.slice("t", F.lit(2), F.size("t")))
    return tokens.where(F.size("t") > 0).select("item_id", "item", "p", F.explode(
        F.when(F.col("named"), F.array("t", as_name)).otherwise(F.array("t"))).alias("t")).distinct()


def benchmark_windows(tokens: DataFrame, window: int) -> DataFrame:
    """(hash, item, at, item_words, length, before): the items' windows, each with the hash of the one before."""
    length = F.least(F.size("t"), F.lit(window))
    hashes = tokens.select(
        "item", F.size("t").alias("item_words"), length.alias("length"), _hashes(length, window).alias("hashes"))
    return hashes.select("item", "item_words", "length", "hashes", F.posexplode("hashes").alias("at", "hash")).where(
        F.col("hash").isNotNull()).select(
        "hash", "item", (F.col("at") % F.col("item_words")).alias("at"), "item_words", "length",
        F.get("hashes", F.col("at") - 1).alias("before")).distinct()


def _with_matched_words(passages: DataFrame) -> DataFrame:
    """Add ``matched_words``, the most words in a row that agree between ``t``, ``p`` and ``doc_t``, ``doc_p``.

    Words agree when they are equal or placeholders of one type.  In a row most
    words must be unchanged, and equal values must stand for equal values.
    """
    def agree(w: Column) -> Column:
        return (w["p"] == w["doc_p"]) | (_is_slot(w["t"]) & (w["t"] == w["doc_t"]))

    def fits(row: Column) -> Column:
        values = F.array_distinct(F.transform(F.filter(row, lambda w: _is_slot(w["t"])), lambda w: F.struct(
            w["p"].alias("item"), w["doc_p"].alias("doc"))))
        return (F.size(F.filter(row, lambda w: w["p"] != w["doc_p"])) * 2 < F.size(row)) & (
            F.size(values) == F.size(F.array_distinct(F.transform(values, lambda v: v["item"]))))

    words = passages.withColumn("words", F.arrays_zip("t", "p", "doc_t", "doc_p"))
    ends = words.withColumn("ends", F.concat(
        F.array(F.lit(0)), F.array_compact(F.transform("words", lambda w, i: F.when(~agree(w), i + 1))),
        F.array(F.size("words") + 1)))
    rows = F.transform("ends", lambda end, i: F.slice(
        "words", end + 1, F.coalesce(F.get("ends", i + 1) - end - 1, F.lit(0))))
    return ends.withColumn("matched_words", F.array_max(F.transform(F.filter(rows, fits), F.size)).cast("long"))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 8, min_words: int = 13,
               block_windows: int = 500_000, min_item_words: int = 1) -> DataFrame:
    """(doc_id, item_id, matched_words, item_words): documents that hold a benchmark passage.

    A passage must cover ``min_words`` consecutive words, or the whole item if
    that is shorter.  Items below ``min_item_words`` words are left out: a word or
    two stand in many documents that know nothing of the benchmark.
    """
    tokens = benchmark_tokens(items).where(F.size("t") >= min_item_words).checkpoint()
    known = benchmark_windows(tokens, window).checkpoint()
    blocks = max(1, -(-known.count() // block_windows))
    lengths = {window} | {r["length"] for r in known.select("length").distinct().collect()}
    spread = docs.select("doc_id", template_tokens(F.col("text")).alias("t"), plain_tokens(F.col("text")).alias("p"))
    spread = spread.select("doc_id", "t", "p", F.concat(
        *[_hashes(F.lit(n), window) for n in sorted(lengths)]).alias("hashes"))
    # The outer form: for the inner one the planner would test the hashes before making them,
    # and work out the tokens anew for every window.
    spread = spread.select("doc_id", "t", "p", "hashes", F.posexplode_outer("hashes").alias("place", "hash"))
    shift = F.col("place") % F.size("t") - F.col("at")
    skipped = F.greatest(-shift, F.lit(0))
    found = None
    for i in range(blocks):
        block = F.broadcast(known.where(F.pmod("hash", F.lit(blocks)) == i))
        # Of windows that match one after the other, the first is enough.
        part = spread.join(block, "hash").where(
            (F.col("at") == 0) | ~F.get("hashes", F.col("place") - 1).eqNullSafe(F.col("before"))
        ).select("doc_id", "item", skipped.alias("skipped"), *[
            F.slice(c, F.greatest(shift, F.lit(0)) + 1, F.col("item_words") - skipped).alias(f"doc_{c}")
            for c in ("t", "p")])
        found = part if found is None else found.unionByName(part)
    passages = found.distinct().join(broadcast_if_small(tokens, 20_000), "item")
    compared = _with_matched_words(passages.select(
        "doc_id", "item_id", F.size("t").cast("long").alias("item_words"), "doc_t", "doc_p",
        *[F.slice(c, F.col("skipped") + 1, F.size("doc_t")).alias(c) for c in ("t", "p")]))
    return (
        compared.where(F.col("matched_words") >= F.least(F.lit(min_words), "item_words"))
        .groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words"),
                                          F.max("item_words").alias("item_words"))
    )
