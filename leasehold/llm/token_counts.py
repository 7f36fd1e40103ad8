"""Token counts with a cache keyed by content and tokenizer.

A text's digest and the tokenizer's digest are looked up in a stored table of
counts. Only distinct texts that are missing there are encoded, once each, and
their counts are appended, so the next run over a grown corpus encodes only
what is new. Within a task, words already encoded are not encoded again where
the vocabulary lets no token span two words.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.llm.rows import packed, unpacked
from leasehold.session import scratch_path

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
SPACE = "▁"
KNOWN_WORDS = 500_000
MOST_COMMON = 1_000


class Counter:
    """Counts the tokens of texts with one SentencePiece model."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in vocabulary) and self._begins_with_space()
        self.known: dict[str, int] = {}

    def _begins_with_space(self) -> bool:
        """Whether a text's first word is encoded like one that follows a space."""
        return len(self.pieces.encode("a a")) == 2 * len(self.pieces.encode("a"))

    def count(self, text: str) -> int:
        """The number of tokens the model gives ``text``.

        Texts with doubled, leading or trailing spaces are encoded whole, as
        their spaces may be tokens of their own.
        """
        if not self.by_word or "  " in text or SPACE in text or text[:1] == " " or text[-1:] == " ":
            return len(self.pieces.encode(text, num_threads=1))
        words = text.split(" ")
        fresh = list({w for w in words if w not in self.known})
        if len(self.known) + len(fresh) > KNOWN_WORDS:
            self.known.clear()
            fresh = list(set(words))
        self.known.update(zip(fresh, map(len, self.pieces.encode(fresh, num_threads=1))))
        return sum(map(self.known.__getitem__, words))


def _encoder(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(model)
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())],
                                             names=["digest", "n_tokens"])
    return encode


def _stored(spark: SparkSession, cache: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def token_counts(docs: DataFrame, model_path: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, without begin, end or other added tokens.

    A null text counts as empty and has no tokens. ``cache`` is a folder of
    Parquet files that is made on first use and only ever appended to.
    ``model_path`` is read once, where the job is started.
    """
    spark = docs.sparkSession
    model = Path(model_path).read_bytes()
    version = hashlib.sha256(model).hexdigest()

    def content(df: DataFrame, column: str):
        return F.coalesce(df[column].cast("string"), F.lit(""))

    def digest(value):
        return F.unhex(F.sha2(value, 256))

    stored = _stored(spark, cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")
    texts = docs.select(digest(content(docs, text)).alias("digest"), content(docs, text).alias("content"))
    missing = texts.join(stored, "digest", "left_anti").groupBy("digest").agg(F.first("content").alias("content"))
    fresh = missing.mapInArrow(_encoder(model), "digest binary, n_tokens long")
    fresh.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    counts = _stored(spark, cache).where(F.col("tokenizer") == version).groupBy("digest").agg(
        F.max("n_tokens").alias("n_tokens"))
    often = 1 + docs.count() // MOST_COMMON
    common = texts.groupBy("digest").count().where(F.col("count") >= often).select("digest").join(counts, "digest").select(
        "digest", F.col("n_tokens").alias("known"))
    # at most MOST_COMMON texts can be that common; their copies are counted where they are, and are then
    # dealt out by a key of their own that no stored digest has
    rows = packed(docs, digest=digest(content(docs, text))).join(F.broadcast(common), "digest", "left")
    apart = F.when(F.col("known").isNull(), F.col("digest")).otherwise(F.xxhash64("row").cast("string").cast("binary"))
    found = rows.withColumn("digest", apart).join(counts, "digest", "left")
    return unpacked(found.withColumn("n_tokens", F.coalesce("known", "n_tokens")), "n_tokens")


def document_token_counts(spark: SparkSession, root: str, model: str = "piece_bpe_32k.model", limit: int = 4096,
                          cache: str | None = None) -> DataFrame:
    """Tokens of every document, and which documents exceed ``limit`` of them.

    ``model`` is a file in the folder named by the environment variable
    ``TOKENIZER_DIR``. Give ``cache`` to keep the counts for later runs.
    """
    content = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counted = token_counts(docs.withColumn("n_bytes", F.octet_length(content).cast("long")),
                           os.path.join(os.environ["TOKENIZER_DIR"], model), cache or scratch_path(spark, "tokens"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
