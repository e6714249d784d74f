"""The operators applied to whole tables: each job takes (spark, tables folder)."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.llm.common import held_out, read
from specimatch.llm.decontamination import find_leaks
from specimatch.llm.exact_topk import exact_top_k
from specimatch.llm.licences import scan_licences
from specimatch.llm.mixing import mix_sources
from specimatch.llm.personal_data import BASE_KINDS, find_personal_data
from specimatch.llm.quality import score_quality, train_quality
from specimatch.llm.secret_scan import find_secrets
from specimatch.llm.simhash import simhash_groups
from specimatch.llm.token_files import CACHED_PIECES, full_path, shard_documents, write_token_files
from specimatch.llm.toxicity import score_toxicity, train_toxicity
from specimatch.llm.url_rules import judge_urls, site_rules
from specimatch.session import job_dir

GOOD_QUALITY = 0.7
END_OF_DOCUMENT = 2
TOKENIZER = "word_bpe_49k.json"
SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/")]


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the places where licences are named, and all licence labels."""
    found = scan_licences(read(spark, tables_dir, "documents"))
    starts = F.transform("named", lambda n: n["start"])
    base = F.array_sort(F.array_distinct(F.transform("named", lambda n: n["label"])))
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "worded")), ",").alias("labels"), "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, learnt from the labels of other documents."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read(spark, tables_dir, "labels"), folds=5, fold=0)
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_id) pairs where a document holds a passage of a benchmark item."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def new_token_folder(spark: SparkSession) -> str:
    """A fresh folder for token files in the shared work folder."""
    return full_path(spark, job_dir(spark, "token_files", uuid.uuid4().hex))


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def tokenised(docs: DataFrame, folder: str, end_id: int = END_OF_DOCUMENT,
              cached_pieces: int = CACHED_PIECES) -> DataFrame:
    """Write the documents' token files, read them back and describe every document in them."""
    shards = write_token_files(docs, folder, tokenizer_path(), end_id, cached_pieces)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, width, base in zip(batch["shard"], batch["width"], batch["base"]):
                yield pd.DataFrame(
                    [(doc, start, len(ids), crc32(ids.astype("<u4"))) for doc, start, ids in
                     shard_documents(folder, shard, width, base)],
                    columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.repartition(max(1, shards.count()), "shard").mapInPandas(
        describe, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: where its token ids stand in the written files, and their checksum."""
    return tokenised(read(spark, tables_dir, "documents"), new_token_folder(spark))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best other vectors of every hundredth vector, by integer inner product."""
    return exact_top_k(read(spark, tables_dir, "embeddings"), lambda vec_id: vec_id % 100 == 0, k=10)


def _span_digest(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _span_columns(found: DataFrame, base_kinds: tuple[str, ...], *more: Column) -> DataFrame:
    base = F.filter("spans", lambda s: s["kind"].isin(*base_kinds))
    return found.select("doc_id", *[_kind_count(kind) for kind in base_kinds],
                        F.sha2(_span_digest(base), 256).alias("base_sha256"),
                        _span_digest(F.col("spans")).alias("spans"), *more)


def _kind_count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the secrets in it, by kind and place."""
    return _span_columns(find_secrets(read(spark, tables_dir, "documents")), ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the personal data in it by kind and place, and how sure each span is given the words before it."""
    found = find_personal_data(read(spark, tables_dir, "documents"))
    return _span_columns(found, BASE_KINDS, F.transform("spans", lambda s: s["score"]).alias("scores"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely it is good, learnt from the labels of other documents."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    model = train_quality(docs, read(spark, tables_dir, "labels"), folds=4, fold=2)
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words the mix of all sources takes."""
    mixed = mix_sources(read(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", F.col("mix.words").alias("size"), F.col("mix.source_words").alias("source_size"),
                        F.col("mix.target_words").alias("target"),
                        (F.col("mix.words") * F.col("mix.copies")).alias("taken"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id of its group of near copies."""
    return simhash_groups(read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its host and path, the site rule that fits, and whether the page is allowed."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, site_rules(spark, SITE_RULES)).withColumnRenamed("url", "judged_url")
    return pages.join(judged, F.col("url").eqNullSafe(F.col("judged_url"))).select(
        "page_id", "host", "path", "rule", "verdict")
