"""Near-duplicate documents by SimHash and multi-index hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles.  Documents are linked when their fingerprints differ in at most
``max_bits`` bits, and a group is everything reachable over links.

Finding the links never compares all fingerprints.  The bits are cut into
segments; two linked fingerprints agree within ``max_bits // segments`` bits in
at least one of them.  So each fingerprint looks up the small Hamming ball
around each of its segments in the table of all segments, and the full distance
is checked on what it finds.  A ball holds only values with bits cleared or
swapped downwards, which finds every pair from one side at least.

Defined cases: a null text counts as empty; empty texts have fingerprint 0 and
are linked like any other; exact copies share a fingerprint and cost one lookup
together; repeated ids keep one row each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimatch.llm.common import row_id
from specimatch.operators.components import connected_components


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """Bitwise majority of the XXH64 of a text's word shingles, as an unsigned number."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII blanks count
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(shingle_words, len(words)):]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], seed)
                          for a, b in zip(starts, ends)), np.uint64, len(ends))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i:i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint): the fingerprint as a signed long with the same bits."""

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words, seed) for t in batch],
                                     np.uint64).view(np.int64))

    return docs.select("doc_id", prints("text").alias("fingerprint"))


def _segments(segments: int) -> list[tuple[int, int]]:
    """(first bit, bits) of each segment; the widths differ by one at most."""
    ends = [64 * i // segments for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _ball(value: Column, width: int, radius: int) -> Column:
    """The segment values within ``radius`` bits of a value and not above it."""
    flips = [sum(1 << b for b in bits) for r in range(1, radius + 1)
             for bits in combinations(range(width), r)]
    near = F.transform(F.array(*[F.lit(m) for m in flips]), lambda m: value.bitwiseXOR(m))
    return F.concat(F.array(value), F.filter(near, lambda v: v < value))


def _labelled(segment: Column) -> Callable[[Column], Column]:
    return lambda value: F.struct(segment, value.alias("value"))


def links(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """(src, dst) fingerprints among distinct ones that differ in 1 to ``max_bits`` bits."""
    radius = max_bits // segments
    table, probes = [], []
    for first, width in _segments(segments):
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1)
        place = F.lit(first).alias("segment")
        table.append(F.struct(place, value.alias("value")))
        probes.append(F.transform(_ball(value, width, radius), _labelled(place)))
    stored = prints.select(F.col("fingerprint").alias("dst"), F.inline(F.array(*table)))
    asked = prints.select(F.col("fingerprint").alias("src"), F.inline(F.concat(*probes)))
    return asked.join(stored, ["segment", "value"]).where(
        (F.col("src") != F.col("dst"))
        & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    ).select("src", "dst")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                   segments: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document and the smallest id of its group."""
    prints = with_fingerprints(docs, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(links(first, max_bits, segments))
    named = first.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Rows that repeat both id and text are reduced to one of them.  Documents
    without an id are told apart by their texts.
    """
    groups = simhash_groups(docs.select(row_id().alias("doc_id"), "text"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("component_id").alias("__kept")).distinct()
    return docs.join(kept, row_id() == kept["__kept"], "left_semi").dropDuplicates(["doc_id", "text"])
