"""Tokenised documents as flat binary files that training jobs memory-map.

Layout of a folder, one set of files per shard, shards and documents in
ascending doc_id order:

* ``shard-N.tokens``: token ids as little-endian unsigned integers of 16 bits, or of 32 bits
  for a vocabulary beyond 65,536;
* ``shard-N.offsets``: unsigned 64-bit offsets of the documents in that file, and its length;
* ``shard-N.docs``: the signed 64-bit document ids;
* ``shards``: a table of (shard, width, base, docs, tokens), where width is the bytes of an id
  and base the number of tokens in all shards before, a prefix sum over the shards.

A task writes its files under a name of its own and then renames them, so
repeated and concurrent attempts leave whole files.  The folder may lie in any
store that Arrow can write.

Defined cases: a null text counts as empty and becomes the end id alone;
documents with the same id are written once each, next to each other; a document
without an id is filed under a hash of its text.
"""

from __future__ import annotations

import functools
import os
import sys
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from specimatch.llm.common import row_id

CACHED_PIECES = 400_000
# Marks that may stand around a word without changing how it is split.
MARKS = ".,;:!?()[]\"«»"


class Encoder:
    """Token ids of whole texts, encoding each distinct piece between blanks once.

    It serves tokenizers that lower-case, drop blanks and split letters from other
    signs, and never join what these separate.  So a text's ids are those of its
    pieces in a row, and a word's are the same with and without marks around it.
    Where all signs of a text are Latin-1, lower-casing first changes no id, and
    plain words need neither the tokenizer's normaliser nor its splitting.

    Two generations of pieces are kept: when the young one is full it becomes
    the old one, and what is used again moves back, so frequent pieces stay and
    memory is bounded.
    """

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES):
        self.cached_pieces = cached_pieces
        self.tokenizer = Tokenizer.from_file(path)
        self.words = Tokenizer.from_file(path)
        self.words.normalizer = normalizers.Sequence([])
        self.words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.young: dict[str, bytes] = {"": b""}
        self.old: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        """The ids as flat unsigned integers."""
        text = text or ""
        try:
            text.encode("latin-1")
            text, plain = text.lower(), True
        except UnicodeEncodeError:
            plain = False
        pieces = text.replace("\n", " ").split(" ")
        if len(self.young) > self.cached_pieces:
            self.young, self.old = {"": b""}, self.young
        self.learn(set(pieces).difference(self.young), plain)
        return b"".join(map(self.young.__getitem__, pieces))

    def learn(self, pieces: set[str], plain: bool) -> None:
        """Put the ids of pieces into the young generation; ``plain`` ones are lower-case Latin-1."""
        words, others, marked = set(), set(), []
        for piece in pieces:
            if piece in self.old:
                self.young[piece] = self.old[piece]
            elif plain and piece.isalpha():
                words.add(piece)
            elif plain and (word := piece.strip(MARKS)).isalpha():
                parts = piece.partition(word)
                marked.append((piece, parts))
                words.add(word)
                others.update((parts[0], parts[2]))
            else:
                others.add(piece)
        for tokenizer, wanted in ((self.words, words), (self.tokenizer, others)):
            new = list(wanted.difference(self.young))
            for piece, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.young[piece] = self.flat(found.ids)
        for piece, parts in marked:
            self.young[piece] = b"".join(map(self.young.__getitem__, parts))

    def flat(self, ids: list[int]) -> bytes:
        """Ids as little-endian integers of the vocabulary's width."""
        out = array(self.code, ids)
        if sys.byteorder == "big":
            out.byteswap()
        return out.tobytes()


@functools.lru_cache(maxsize=1)
def encoder(path: str, cached_pieces: int) -> Encoder:
    """One encoder per worker process, on one thread: Spark runs a worker for each core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path, cached_pieces)


def full_path(spark: SparkSession, folder: str) -> str:
    """``folder`` with its store: one without a scheme lies in Spark's default store, not on a task's own disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path of a folder; Spark writes local ones as file:/path."""
    local = folder.removeprefix("file:") if folder.startswith("file:/") else folder
    return fs.FileSystem.from_uri(local if "://" in local else f"file://{os.path.abspath(local)}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      cached_pieces: int = CACHED_PIECES) -> DataFrame:
    """Write every document's ids and ``end_id`` below ``folder``; return the shard table.

    A worker remembers the ids of up to twice ``cached_pieces`` words, 100,000 of which take about 13 MB.
    """
    folder = full_path(docs.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, shard = encoder(tokenizer_path, cached_pieces), TaskContext.get().partitionId()
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        name, own = f"{base}/shard-{shard:06d}", f"{base}/attempt-{uuid.uuid4().hex}"
        end = encode.flat([end_id])
        at, docs_written = 0, 0
        with store.open_output_stream(f"{own}.tokens") as tokens, \
                store.open_output_stream(f"{own}.offsets") as offsets, \
                store.open_output_stream(f"{own}.docs") as ids:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    found = encode(text)
                    tokens.write(found + end)
                    offsets.write(at.to_bytes(8, "little"))
                    ids.write(int(doc_id).to_bytes(8, "little", signed=True))
                    at += len(found) // len(end) + 1
                    docs_written += 1
            offsets.write(at.to_bytes(8, "little"))
        for part in ("tokens", "offsets", "docs"):
            store.move(f"{own}.{part}", f"{name}.{part}")
        yield pd.DataFrame({"shard": [shard], "width": [len(end)], "docs": [docs_written], "tokens": [at]})

    ordered = docs.select(row_id().alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInPandas(write, "shard long, width long, docs long, tokens long").checkpoint()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    table = shards.where("docs > 0").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    table.select("shard", "width", "base", "docs", "tokens").write.parquet(f"{folder}/shards")
    return read_shards(docs.sparkSession, folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard table of a folder of token files."""
    return spark.read.schema("shard long, width long, base long, docs long, tokens long").parquet(f"{folder}/shards")


def open_flat(folder: str, name: str, kind: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the store is a file system, else read."""
    store, base = _store(folder)
    path = f"{base}/{name}"
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """Read (doc_id, start, ids) of every document in order, for use outside Spark."""
    folder = full_path(spark, folder)
    for row in read_shards(spark, folder).orderBy("shard").toLocalIterator():
        yield from shard_documents(folder, row["shard"], row["width"], row["base"])


def shard_documents(folder: str, shard: int, width: int, base: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, start, ids) of the documents of one shard; start counts all tokens before."""
    name = f"shard-{shard:06d}"
    tokens = open_flat(folder, f"{name}.tokens", f"<u{width}")
    offsets, ids = open_flat(folder, f"{name}.offsets", "<u8"), open_flat(folder, f"{name}.docs", "<i8")
    for doc_id, a, b in zip(ids.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        yield doc_id, base + a, tokens[a:b]
