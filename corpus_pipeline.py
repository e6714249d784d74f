"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame that is
stored as Parquet and read again as the next stage's documents.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.llm.common import read, row_id, unused_name
from specimatch.llm.decontamination import find_leaks
from specimatch.llm.mixing import mix_sources, repeated
from specimatch.llm.quality import score_quality, train_quality
from specimatch.llm.queries import GOOD_QUALITY, new_token_folder, tokenised
from specimatch.llm.simhash import drop_near_copies
from specimatch.session import Scratch

MIN_ITEM_WORDS = 5
# Workers still hold what earlier stages left in memory, so they remember fewer words than in a job of their own.
CACHED_PIECES = 100_000


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality(docs, read(spark, tables_dir, "labels"))
    score = unused_name(docs, "quality_score")
    return score_quality(docs, model, score).where(F.col(score) >= GOOD_QUALITY).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages; shorter items stand in many innocent texts."""
    texts = docs.select(row_id().alias("doc_id"), "text")
    found = find_leaks(texts, read(spark, tables_dir, "benchmark"), min_item_words=MIN_ITEM_WORDS)
    leaks = found.select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaks, row_id() == leaks["__leak"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    column = unused_name(docs, "mix")
    return repeated(mix_sources(docs, column=column), column)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return where each document stands in them."""
    return tokenised(docs, new_token_folder(spark), cached_pieces=CACHED_PIECES)


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_copies),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result is the index of the token files."""
    scratch = Scratch(spark)
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, tables_dir))
    return docs
